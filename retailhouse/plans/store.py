"""Crash-safe table storage on plain Parquet.

A Parquet overwrite is not atomic and a crashed append leaves partial
files. So every write goes to a fresh folder, and a small manifest table
(one Parquet file per commit) records it once the write has finished.
Readers look only at committed folders, so a half-written table is never
read and a write can simply be retried. Folders are never deleted or
rewritten; retiring old versions is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, the same in every session.

    Spark makes a folder of its own below it for each session. A session that was given
    another folder by ``setCheckpointDir``, as tests are, works in that one.
    """
    shared = (spark.conf.get("spark.checkpoint.dir", None) or "").rstrip("/")
    own = spark.sparkContext.getCheckpointDir()
    if not shared and not own:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if shared and (not own or own.rsplit("/", 1)[0].endswith(shared.removeprefix("file:"))):
        return shared
    return own.rstrip("/")


def new_id() -> str:
    """A sortable, unique folder id: UTC time then a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_table(table: DataFrame, path: str) -> None:
    """Write a table to a new folder, compressed well, its rows in the order they come.

    Sorting whole records first would hold a task's share in memory, or spill it to disk.
    """
    table.write.option("compression", "zstd").parquet(path)


def side_tables(folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table to a folder of its own below ``folder`` and reads it back.

    Spark knows the size of a table that it reads from files. A small one is sent whole to every
    task, so the large table that it is joined to is not shuffled.
    """
    def keep(table: DataFrame) -> DataFrame:
        path = f"{folder.rstrip('/')}/{new_id()}"
        write_table(table, path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    return keep


class Manifest:
    """An append-only log of commits, stored as a Parquet table.

    Each commit adds one small file, in a folder of its own so that two sessions
    can commit at once. ``read`` returns every committed row; a crashed commit leaves no row. A table has
    one writer at a time, so the writer keeps the rows it has read and
    committed in memory instead of listing the folder again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._cached: list | None = None

    def commit(self, rows: list[tuple]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        full = [tuple(r) + (now,) for r in rows]
        df = self.spark.createDataFrame(full, f"{self.schema}, committed_at timestamp")
        df.coalesce(1).write.parquet(f"{self.path}/{new_id()}")
        if self._cached is not None:
            self._cached.extend(df.collect())

    def read(self) -> DataFrame:
        schema = f"{self.schema}, committed_at timestamp"
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.path)
        except Exception as exc:  # the folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def rows(self) -> list:
        """All committed rows, oldest first (manifests are small by design)."""
        if self._cached is None:
            self._cached = self.read().orderBy("committed_at").collect()
        return list(self._cached)
