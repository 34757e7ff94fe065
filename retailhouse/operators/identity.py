"""Product ids linked through shared product names.

The graph has a node per product id and per product name; each silver row
with both joins its id to its name. Connected components are found by
label propagation: every id starts with itself as label, names take the
smallest label of their ids, ids take the smallest label of their names,
and every label is then replaced by that label's own label, until no label
changes: the rounds grow with the logarithm of the longest chain. Each round is two grouped aggregates, which combine
on each task before the shuffle, so a name shared by very many ids (or an
id with very many names) never gathers its edges in one task. Lineage is
cut with ``checkpoint()`` into the cluster's checkpoint folder every round,
so a long chain neither grows the plan nor loses work to a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_identity_clusters(silver: DataFrame) -> DataFrame:
    """(ProductID, ClusterId, ClusterSize): the smallest id of the component and its id count."""
    ids = silver.where(F.col("ProductID").isNotNull()).select("ProductID").distinct()
    edges = (
        silver.where(F.col("ProductID").isNotNull() & F.col("ProductName").isNotNull())
        .select("ProductID", "ProductName")
        .distinct()
        .checkpoint()
    )
    labels = ids.select("ProductID", F.col("ProductID").alias("label")).checkpoint()
    while True:
        name_labels = (
            edges.join(labels, "ProductID")
            .groupBy("ProductName")
            .agg(F.min("label").alias("name_label"))
        )
        offered = (
            edges.join(name_labels, "ProductName")
            .groupBy("ProductID")
            .agg(F.min("name_label").alias("offered"))
        )
        updated = labels.join(offered, "ProductID", "left").select(
            "ProductID",
            F.least(F.col("label"), F.coalesce("offered", F.col("label"))).alias("label"),
            (F.col("offered") < F.col("label")).alias("changed"),
        )
        updated = updated.checkpoint()
        if updated.where(F.col("changed")).isEmpty():
            break
        # A label is an id with a label of its own; taking that one doubles the reach of a round.
        above = updated.select(F.col("ProductID").alias("label"), F.col("label").alias("above"))
        labels = updated.join(above, "label").select("ProductID", F.col("above").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ClusterSize"))
    return labels.join(sizes, "label").select(
        "ProductID", F.col("label").alias("ClusterId"), "ClusterSize"
    )
