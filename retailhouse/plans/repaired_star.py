"""A star that can be published although its input is dirty.

Each run writes the settled rows and the quarantined ones to folders of its own, then
builds, checks and publishes a star from the settled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailhouse.operators import repair
from retailhouse.plans.gold import GoldBuild, GoldStore
from retailhouse.plans.store import Manifest, new_id, side_tables


class RepairedStar:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/repaired"
        self.gold = GoldStore(spark, self.root)
        self.quarantines = Manifest(spark, f"{self.root}/_manifests/quarantines", "build_id string, path string")

    def build(self, silver: DataFrame, source: str) -> GoldBuild:
        """Settle and quarantine the rows of silver and publish their star; built once per ``source``, which names what silver holds."""
        if self.gold.latest_source() == source:
            return self.gold.latest()
        run = f"{self.root}/rows/{new_id()}"
        keep = side_tables(f"{run}/side_tables")
        repair.judged_rows(silver, keep).write.parquet(f"{run}/judged")
        judged = self.spark.read.parquet(f"{run}/judged")
        repair.settled_rows(judged.where("Reason is null").drop("Reason"), keep).write.parquet(f"{run}/settled")
        judged.where("Reason is not null").write.parquet(f"{run}/quarantine")
        build = self.gold.build(self.spark.read.parquet(f"{run}/settled"), source)
        self.quarantines.commit([(build.build_id, f"{run}/quarantine")])
        return build

    def quarantine(self) -> DataFrame:
        """The valid silver rows that the newest star leaves out, each with its reason."""
        return self.spark.read.parquet(self.quarantines.rows()[-1].path)
