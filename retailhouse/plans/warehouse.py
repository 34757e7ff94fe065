"""The warehouse on storage: bronze history, silver and the gold star.

Layout under a root folder (all writes follow :mod:`retailhouse.plans.store`):

- ``bronze/<batch>``: records appended by one apply of pending loads;
  ``_manifests/bronze_loads`` records each applied load, its batch and counts.
- ``silver/<build>``: a full silver rebuild, with its quality report in
  ``silver_quality/<build>`` and the bronze records it left out in
  ``silver_quarantine/<build>``; ``_manifests/silver_builds``.
- ``side_tables``: row ids that occur several times and names in dispute, as the steps above need them.
- ``gold/<build>/<table>``: the six star tables and ``_checks``, see
  :mod:`retailhouse.plans.gold`.

A run applies every pending load to bronze (in ascending load_id, in one
job, using the closed form in :mod:`retailhouse.operators.bronze`), rebuilds
silver, builds the star, checks its constraints and publishes it only when
nothing is violated. Each step is skipped when its input has not changed,
so running again after a crash resumes where it stopped and running with
no new load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.operators import silver as silver_ops
from retailhouse.operators import star as star_ops
from retailhouse.operators.bronze import landed_records, repeated_ids
from retailhouse.plans.gold import GoldBuild, GoldStore
from retailhouse.plans.store import Manifest, new_id, side_tables, write_table
from retailhouse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        m = f"{self.root}/_manifests"
        self.bronze_loads = Manifest(
            spark, f"{m}/bronze_loads",
            "load_id bigint, batch_id string, loaded_at timestamp, received bigint, appended bigint",
        )
        self.silver_builds = Manifest(spark, f"{m}/silver_builds", "build_id string, through_load bigint")
        self.gold = GoldStore(spark, self.root)
        self.keep = side_tables(f"{self.root}/side_tables")

    # --- bronze ------------------------------------------------------------

    def applied_loads(self) -> DataFrame:
        return self.bronze_loads.read()

    def bronze(self) -> DataFrame:
        """Every record that landed; of a load that two runs applied at once, the first commit counts."""
        owner: dict[int, str] = {}
        for row in self.bronze_loads.rows():
            owner.setdefault(row.load_id, row.batch_id)
        batches = sorted(set(owner.values()))
        if not batches:
            return self.spark.createDataFrame([], BRONZE_SCHEMA)
        rows = self.spark.read.schema(BRONZE_SCHEMA).parquet(*[f"{self.root}/bronze/{b}" for b in batches])
        if all(owner[r.load_id] == r.batch_id for r in self.bronze_loads.rows() if r.batch_id in batches):
            return rows
        owned = self.spark.createDataFrame(list(owner.items()), "load_id bigint, batch_id string")
        batch = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return rows.withColumn("batch_id", batch).join(owned, ["load_id", "batch_id"], "left_semi").select(*BRONZE_COLUMNS)

    def has_newer_loads(self, order_lines: DataFrame) -> bool:
        """Whether a load later than all applied ones has arrived; storage statistics let the scan skip old data."""
        newest = max((r.load_id for r in self.bronze_loads.rows()), default=None)
        newer = order_lines if newest is None else order_lines.where(F.col("load_id") > newest)
        return not newer.select("load_id").isEmpty()

    def append_loads(self, order_lines: DataFrame) -> list[int]:
        """Append every load of ``order_lines`` not applied yet; returns their ids.

        Pending loads are applied together, in ascending load_id, as one batch
        that becomes visible only when its manifest rows are committed. A load
        older than the newest applied one is refused: bronze is first-wins, so
        applying it late would change history.
        """
        applied = self.bronze_loads.rows()
        done = {r.load_id for r in applied}
        newest = max(done) if done else None
        # One pass over the input gives every load id with its size and time.
        arrived = order_lines.groupBy("load_id").agg(
            F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("at")
        ).collect()
        received = sorted((r for r in arrived if r.load_id not in done), key=lambda r: r.load_id)
        pending_ids = [r.load_id for r in received]
        if not pending_ids:
            return []
        if newest is not None and min(pending_ids) < newest:
            raise ValueError(
                f"load {min(pending_ids)} arrived after load {newest} was applied; "
                "loads must be applied in ascending load_id"
            )
        pending = order_lines.where(F.col("load_id").isin(pending_ids)).select(*BRONZE_COLUMNS)
        landed = landed_records(pending, self.bronze() if done else None, self.keep)
        batch = new_id()
        path = f"{self.root}/bronze/{batch}"
        write_table(landed, path)
        written = self.spark.read.schema(BRONZE_SCHEMA).parquet(path)
        appended = {
            r.load_id: r.n
            for r in written.groupBy("load_id").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        self.bronze_loads.commit(
            [(r.load_id, batch, r.at, r.n, appended.get(r.load_id, 0)) for r in received]
        )
        return pending_ids

    # --- silver ------------------------------------------------------------

    def _latest(self, manifest: Manifest):
        rows = manifest.rows()
        return rows[-1] if rows else None

    def silver_path(self, build_id: str) -> str:
        return f"{self.root}/silver/{build_id}"

    def silver(self) -> DataFrame | None:
        latest = self._latest(self.silver_builds)
        if latest is None:
            return None
        return self.spark.read.parquet(self.silver_path(latest.build_id))

    def silver_source(self, build_id: str | None = None) -> str:
        """The newest load in a silver build (the newest build by default): builds with the same one hold the same rows."""
        through = {r.build_id: r.through_load for r in self.silver_builds.rows()}
        return f"through load {through[build_id or list(through)[-1]]}"

    def rebuild_silver(self, force: bool = False) -> str:
        """Overwrite silver in full (as a new build) when bronze has new loads."""
        loads = self.bronze_loads.rows()
        through = max((r.load_id for r in loads), default=-1)
        latest = self._latest(self.silver_builds)
        if latest is not None and latest.through_load == through and not force:
            return latest.build_id
        build = new_id()
        bronze = self.bronze()
        repeated = self.keep(repeated_ids(bronze, self.keep))
        write_table(silver_ops.silver_sales(bronze, repeated, self.keep), self.silver_path(build))
        written = self.spark.read.parquet(self.silver_path(build))
        silver_ops.quality_report(written).write.parquet(f"{self.root}/silver_quality/{build}")
        silver_ops.silver_dropped_records(bronze, repeated).write.parquet(f"{self.root}/silver_quarantine/{build}")
        self.silver_builds.commit([(build, through)])
        return build

    def quality_report(self) -> DataFrame | None:
        """The quality counts written with the newest silver build."""
        latest = self._latest(self.silver_builds)
        if latest is None:
            return None
        return self.spark.read.parquet(f"{self.root}/silver_quality/{latest.build_id}")

    def dropped_records(self) -> DataFrame | None:
        """The bronze records the newest silver build left out, with the reason."""
        latest = self._latest(self.silver_builds)
        if latest is None:
            return None
        return self.spark.read.parquet(f"{self.root}/silver_quarantine/{latest.build_id}")

    # --- gold --------------------------------------------------------------

    def build_gold(self, silver_build: str, force: bool = False) -> GoldBuild:
        """The star of a silver build, checked and published only when valid; built once."""
        source = self.silver_source(silver_build)
        if self.gold.latest_source() == source and not force:
            return self.gold.latest()
        return self.gold.build(self.spark.read.parquet(self.silver_path(silver_build)), source)

    # --- end to end --------------------------------------------------------

    def run(self, order_lines: DataFrame) -> GoldBuild:
        """Apply pending loads, rebuild silver, build, check and maybe publish gold."""
        self.append_loads(order_lines)
        silver_build = self.rebuild_silver()
        return self.build_gold(silver_build)


def build_summary(build: GoldBuild) -> DataFrame:
    """One row per gold table of a build: TableName, Rows and Published."""
    return star_ops.gold_row_counts(build.star).withColumn(
        "Published", F.lit(build.published)
    )
