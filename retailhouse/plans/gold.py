"""Gold stars on storage, each checked before readers may see it.

A build writes its six tables and the outcome of every constraint to a folder of its own,
and one row in a manifest records whether it was published. Readers take the newest
published build, so they keep the old one while a new one runs or when it fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.operators import star as star_ops
from retailhouse.plans.store import Manifest, new_id, side_tables, write_table
from retailhouse.schemas import GOLD_TABLES


class GoldBuild(NamedTuple):
    build_id: str
    star: star_ops.Star
    checks: DataFrame
    violations: int
    published: bool


class GoldStore:
    """Builds below ``<root>/<name>``, recorded in ``<root>/_manifests/<name>_builds``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "gold"):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self.builds = Manifest(
            spark, f"{root.rstrip('/')}/_manifests/{name}_builds",
            "build_id string, source string, violations bigint, published boolean",
        )

    def build(self, silver: DataFrame, source: str) -> GoldBuild:
        """Write the star of ``silver``, check it, and publish it only when nothing is violated.

        Dimensions are written at the same time, as each is too small to keep a cluster busy,
        and before the fact table, which looks up ids in them.
        """
        build = new_id()
        base = f"{self.folder}/{build}"

        def written(name: str, table: DataFrame) -> DataFrame:
            write_table(table, f"{base}/{name}")
            return self.spark.read.schema(table.schema).parquet(f"{base}/{name}")

        dimensions = star_ops.dimensions(silver)
        with ThreadPoolExecutor(len(dimensions)) as pool:
            dimensions = dict(zip(dimensions, pool.map(written, dimensions, dimensions.values()), strict=True))
        fact = star_ops.fact_sales(silver, dimensions["dim_customer"], dimensions["dim_product"], side_tables(f"{base}/_variants"))
        star = star_ops.Star(**dimensions, fact_sales=written("fact_sales", fact))
        star_ops.check_constraints(silver, star).coalesce(1).write.parquet(f"{base}/_checks")
        checks = self.spark.read.parquet(f"{base}/_checks")
        violations = int(checks.agg(F.sum("Violations")).first()[0])
        self.builds.commit([(build, source, violations, violations == 0)])
        return GoldBuild(build, star, checks, violations, violations == 0)

    def _tables(self, build_id: str) -> star_ops.Star:
        return star_ops.Star(*[self.spark.read.parquet(f"{self.folder}/{build_id}/{t}") for t in GOLD_TABLES])

    def _read(self, row) -> GoldBuild:
        checks = self.spark.read.parquet(f"{self.folder}/{row.build_id}/_checks")
        return GoldBuild(row.build_id, self._tables(row.build_id), checks, row.violations, row.published)

    def latest(self) -> GoldBuild | None:
        rows = self.builds.rows()
        return self._read(rows[-1]) if rows else None

    def latest_source(self) -> str | None:
        """What the newest star was made from, as given to ``build``."""
        rows = self.builds.rows()
        return rows[-1].source if rows else None

    def published(self) -> GoldBuild | None:
        """The newest build that passed every constraint, or None."""
        passed = [r for r in self.builds.rows() if r.published]
        return self._read(passed[-1]) if passed else None
