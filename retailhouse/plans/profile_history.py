"""The raw fields' profile after every load, kept without reading old loads again.

Each load's records are counted once. Their distinct values go into a sketch, and sketches
can be merged: the profile after a load is the one before it, merged with the load's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailhouse.functions import trim_spaces
from retailhouse.operators.profile import field_values
from retailhouse.plans.store import Manifest, new_id

#: Base-2 logarithm of a sketch's registers. The standard error is 1.04 / sqrt(2 ** SKETCH_SIZE), 0.8 %.
SKETCH_SIZE = 14

_PROFILE = "LoadId bigint, ColumnName string, Records bigint, Nulls bigint, Blanks bigint, Sketch binary"


def load_profiles(records: DataFrame) -> DataFrame:
    """(LoadId, ColumnName, Records, Nulls, Blanks, Sketch) of each load's own records."""
    value = F.col("value")
    return field_values(records, "load_id").groupBy(F.col("load_id").alias("LoadId"), "ColumnName").agg(
        F.count(F.lit(1)).alias("Records"),
        F.count_if(value.isNull()).alias("Nulls"),
        F.count_if(trim_spaces(value) == "").alias("Blanks"),
        # a sketch passes over empty texts, so every text gets a character in front
        F.hll_sketch_agg(F.concat(F.lit("="), value), SKETCH_SIZE).alias("Sketch"),
    )


class ProfileHistory:
    """Profiles below ``<root>/profiles``; ``_manifests/profiles`` names the last load of each run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = Manifest(spark, f"{self.root}/_manifests/profiles", "through_load bigint, path string")

    def apply(self, order_lines: DataFrame) -> None:
        """Add a profile for every load later than the last one seen. Loads come in ascending load_id."""
        runs = self.runs.rows()
        if runs:
            order_lines = order_lines.where(F.col("load_id") > runs[-1].through_load)
        own = load_profiles(order_lines)
        if runs:
            last = self.spark.read.schema(_PROFILE).parquet(runs[-1].path)
            own = own.unionByName(last.where(F.col("LoadId") == runs[-1].through_load))
        so_far = Window.partitionBy("ColumnName").orderBy("LoadId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = own.select(
            "LoadId", "ColumnName",
            *[F.sum(c).over(so_far).alias(c) for c in ("Records", "Nulls", "Blanks")],
            F.hll_union_agg("Sketch").over(so_far).alias("Sketch"),
        )
        if runs:
            merged = merged.where(F.col("LoadId") > runs[-1].through_load)
        path = f"{self.root}/profiles/{new_id()}"
        merged.write.parquet(path)
        newest = self.spark.read.schema(_PROFILE).parquet(path).agg(F.max("LoadId")).first()[0]
        if newest is not None:
            self.runs.commit([(newest, path)])

    def history(self) -> DataFrame:
        """(LoadId, ColumnName, Records, Nulls, Blanks, ApproxDistinctValues) after each load."""
        paths = [r.path for r in self.runs.rows()]
        rows = self.spark.read.schema(_PROFILE).parquet(*paths) if paths else self.spark.createDataFrame([], _PROFILE)
        # two sessions may have profiled the same loads at once
        rows = rows.dropDuplicates(["LoadId", "ColumnName"])
        estimate = F.hll_sketch_estimate("Sketch").cast("double").alias("ApproxDistinctValues")
        return rows.select("LoadId", "ColumnName", "Records", "Nulls", "Blanks", estimate)
