"""The star that readers see while loads keep arriving, some of them breaking constraints.

After each load the star over all loads so far may be published only if it breaks no
constraint. Rebuilding and checking everything for every load is not needed: bronze never
loses a record, so the rows behind a broken key stay, and once a constraint is broken it
stays broken. It is enough to know the first load that breaks one. For that, every key
is stored with the first load of each of its variants; a new load is compared with the
stored keys it touches. When several loads wait, only the last one that passes is built, and
its star still has to pass the full check before it is published. A star that fails it
nonetheless, as two keys with equal hashes would make it, counts as broken like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailhouse.functions import surrogate_key
from retailhouse.operators import silver as silver_ops
from retailhouse.operators.bronze import latest_records, repeated_ids
from retailhouse.operators.star import STAR_ROW_COLUMNS, star_rows
from retailhouse.plans.gold import GoldStore
from retailhouse.plans.store import Manifest, new_id
from retailhouse.plans.warehouse import Warehouse
from retailhouse.schemas import BRONZE_SCHEMA, LOCATION_COLUMNS

_KEYS = "Constraint string, Value string, Variant bigint, LoadId bigint"


def constrained_keys(typed: DataFrame) -> DataFrame:
    """(Constraint, Value, Variant, LoadId) of typed rows: each key with the first load of each variant.

    A key is broken when it has a second variant: another row with the same row id, or
    other attributes of a customer or product. A null value is broken by itself.
    """
    c = F.col
    valid = ~silver_ops.invalid_flag()
    in_fact = valid & c("CustomerID").isNotNull() & c("ProductID").isNotNull() & c("ShipMode").isNotNull()
    for column in LOCATION_COLUMNS:
        in_fact = in_fact & c(column).isNotNull()

    def key(constraint: str, value, *variant):
        return F.struct(F.lit(constraint).alias("Constraint"), value.cast("string").alias("Value"), surrogate_key(*variant).alias("Variant"))

    keys = F.array_compact(F.array(
        F.when(c("RowID").isNotNull(), key("unique row id", c("RowID"), c("LoadId"), c("LineNo"))),
        F.when(valid & c("CustomerID").isNotNull(), key("one customer per id", c("CustomerID"), c("CustomerName"), c("Segment"))),
        F.when(valid & c("ProductID").isNotNull(), key("one product per id", c("ProductID"), c("Category"), c("SubCategory"))),
        F.when(in_fact & c("OrderID").isNull(), key("order number present", c("OrderID"), F.lit(0))),
        F.when(in_fact & c("OrderDate").isNull(), key("order date present", c("OrderDate"), F.lit(0))),
    ))
    return typed.select("LoadId", F.inline(keys)).groupBy("Constraint", "Value", "Variant").agg(F.min("LoadId").alias("LoadId"))


def first_breaks(keys: DataFrame) -> DataFrame:
    """(Constraint, LoadId): the first load after which each constraint is broken, if any."""
    by_load = Window.partitionBy("Constraint", "Value").orderBy("LoadId", "Variant")
    ranked = keys.withColumn("n", F.row_number().over(by_load)).where("n <= 2")
    broken = ranked.where("n = 2 or Value is null")
    return broken.groupBy("Constraint").agg(F.min("LoadId").alias("LoadId"))


class PublishedStar:
    """A warehouse under ``root`` whose star is published load by load.

    ``_manifests/load_gate`` has one row per load: whether the star was fit to publish after
    it, the constraint first broken if not, and the build for loads that were built.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self.root = self.warehouse.root
        self.gold = GoldStore(spark, self.root, "published_gold")
        self.gate = Manifest(
            spark, f"{self.root}/_manifests/load_gate",
            "load_id bigint, passed boolean, broken string, build_id string",
        )
        self.keys = Manifest(spark, f"{self.root}/_manifests/load_keys", "through_load bigint, path string")

    def apply(self, order_lines: DataFrame) -> None:
        """Append every load not applied yet and publish the star of the last one that passes."""
        self.warehouse.append_loads(order_lines)
        judged = {r.load_id: r for r in self.gate.rows()}
        waiting = sorted(r.load_id for r in self.warehouse.bronze_loads.rows() if r.load_id not in judged)
        if not waiting:
            return
        earlier = next((r.broken for r in judged.values() if not r.passed), None)
        breaks = {} if earlier else {r.LoadId: r.Constraint for r in self._breaks(waiting).collect()}
        broken_from = min(breaks, default=None) if not earlier else waiting[0]
        reason = earlier or breaks.get(broken_from)
        passing = [i for i in waiting if broken_from is None or i < broken_from]
        outcome = {i: (i, False, reason, None) for i in waiting[len(passing):]}
        outcome |= {i: (i, True, None, None) for i in passing}
        for load in reversed(passing):
            build = self._build(load)
            outcome[load] = (load, build.published, None if build.published else "full check", build.build_id)
            if build.published:
                break
        self.gate.commit([outcome[i] for i in waiting])

    def _new_typed(self, loads: list[int]) -> DataFrame:
        """Typed rows of some loads. A row id text comes from one load only, so older records play no part."""
        batches = sorted({r.batch_id for r in self.warehouse.bronze_loads.rows() if r.load_id in set(loads)})
        bronze = self.spark.read.schema(BRONZE_SCHEMA).parquet(*[f"{self.root}/bronze/{b}" for b in batches])
        new = bronze.where(F.col("load_id") >= loads[0])
        return silver_ops.clean_types(latest_records(new, repeated=self.warehouse.keep(repeated_ids(new, self.warehouse.keep))))

    def _breaks(self, loads: list[int]) -> DataFrame:
        """First breaks among the keys of new loads, which are stored for later ones."""
        path = f"{self.root}/load_keys/{new_id()}"
        stored = [r.path for r in self.keys.rows() if r.through_load < loads[0]]
        constrained_keys(self._new_typed(loads)).write.parquet(path)
        self.keys.commit([(loads[-1], path)])
        new = self.spark.read.schema(_KEYS).parquet(path)
        if not stored:
            return first_breaks(new)
        old = self.spark.read.schema(_KEYS).parquet(*stored)
        touched = old.join(new.select("Constraint", "Value").distinct(), ["Constraint", "Value"], "left_semi")
        both = touched.unionByName(new).groupBy("Constraint", "Value", "Variant").agg(F.min("LoadId").alias("LoadId"))
        return first_breaks(both)

    def _build(self, load: int):
        bronze = self.warehouse.bronze().where(F.col("load_id") <= load)
        path = f"{self.root}/published_silver/{load:012d}-{new_id()}"
        silver_ops.silver_sales(bronze, keep=self.warehouse.keep).write.parquet(path)
        return self.gold.build(self.spark.read.parquet(path), str(load))

    def rows(self) -> DataFrame:
        """The published star, one row per fact row, with the newest load in it as BuildId; empty if none ever passed."""
        build = self.gold.published()
        if build is None:
            nothing = self.spark.createDataFrame([], silver_ops.SILVER_SCHEMA)
            return nothing.select(F.col("LoadId").alias("BuildId"), *STAR_ROW_COLUMNS)
        source = next(r.source for r in self.gold.builds.rows() if r.build_id == build.build_id)
        return star_rows(build.star).select(F.lit(int(source)).cast("bigint").alias("BuildId"), "*")
