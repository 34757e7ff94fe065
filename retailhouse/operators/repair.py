"""Settling dirty silver rows so that a star built from them breaks no constraint.

A row goes on if its row id has no later copy and it has everything a fact row needs.
All others are set aside with the reason. Of the rows that go on, the most recent one
decides what a customer is called and what category a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.operators.bronze import Keep, as_planned
from retailhouse.operators.star import valid_rows
from retailhouse.schemas import LOCATION_COLUMNS

#: What a fact row needs, in the order in which a missing value is reported.
REQUIRED = {
    "OrderID": "no order number",
    "OrderDate": "no order date",
    "CustomerID": "no customer",
    "ProductID": "no product",
    "ShipMode": "no ship mode",
    **{column: "incomplete location" for column in LOCATION_COLUMNS},
}
#: The attributes that belong to an id, and so must be the same on all its rows.
SETTLED = {"CustomerID": ["CustomerName", "Segment"], "ProductID": ["Category", "SubCategory"]}


def judged_rows(silver: DataFrame, keep: Keep = as_planned) -> DataFrame:
    """Valid silver rows with a ``Reason`` for being left out of the star, null for those that go on.

    Of rows that share a row id only the one loaded last goes on.
    """
    rows = valid_rows(silver)
    newest = keep(
        rows.groupBy("RowID")
        .agg(F.max(F.struct("LoadId", "LineNo")).alias("newest"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("RowID", "newest")
    )
    reason = F.when(F.struct("LoadId", "LineNo") < F.col("newest"), F.lit("row id loaded again later"))
    for column, missing in REQUIRED.items():
        reason = reason.when(F.col(column).isNull(), F.lit(missing))
    return rows.join(newest, "RowID", "left").withColumn("Reason", reason).drop("newest").select(*silver.columns, "Reason")


def settled_rows(rows: DataFrame, keep: Keep = as_planned) -> DataFrame:
    """``rows`` with one set of attributes per customer and product id.

    They are those of the id's row with the latest order date, then the highest row id,
    and may be null. The choice is an aggregate, so a customer with very many rows is
    reduced on each task; only ids whose rows differ are joined back.
    """
    settled = rows
    recency = F.struct("OrderDate", "RowID")
    for key, attributes in SETTLED.items():
        own = F.struct(*attributes)
        chosen = keep(
            rows.groupBy(key)
            .agg(F.max_by(own, recency).alias("chosen"), F.min(own).alias("least"), F.max(own).alias("greatest"))
            .where(F.col("least") != F.col("greatest"))
            .select(key, "chosen")
        )
        settled = settled.join(chosen, key, "left").withColumns({
            a: F.when(F.col("chosen").isNotNull(), F.col(f"chosen.{a}")).otherwise(F.col(a)) for a in attributes
        }).drop("chosen")
    return settled.select(*rows.columns)
