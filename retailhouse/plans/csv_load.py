"""Loading a folder of CSV export files: from text files to bronze and silver.

Each file is one load. A run stages the files that its ledger does not know yet, gives the
good ones load ids in order of their names, and appends them to bronze; files with a bad
record are reported and give no rows. The ledger is written before bronze is, and bronze
skips loads it holds, so a run that stops anywhere is finished by the next one and no file
is loaded twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.plans.store import Manifest, new_id
from retailhouse.plans.warehouse import Warehouse
from retailhouse.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from retailhouse.sources import csv_files


class CsvLoads:
    """A warehouse under ``root`` that is fed from CSV files.

    Layout: ``csv_records/<run>`` holds the records staged by a run, bad ones included, and
    ``_manifests/csv_files`` one row per file: its name below the folder, its records, its
    load id, and the line of its first bad record. Files without records have no load id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self.root = self.warehouse.root
        self.ledger = Manifest(
            spark, f"{self.root}/_manifests/csv_files",
            "file_name string, load_id bigint, records bigint, first_bad_line bigint",
        )

    def load(self, folder: str) -> list[str]:
        """Load the files of ``folder`` that are not loaded yet and rebuild silver; returns their names.

        Files are found at any depth. They count as new by name: a file that changed after it
        was loaded is not loaded again.
        """
        known = {r.file_name: r.load_id for r in self.ledger.rows()}
        applied = {r.load_id for r in self.warehouse.bronze_loads.rows()}
        waiting = {name for name, load_id in known.items() if load_id is not None and load_id not in applied}
        paths = csv_files.files_below(self.spark, folder)
        found = {name: path for name, path in paths.items() if name not in known or name in waiting}
        if found:
            records = self._staged(folder, found)
            self._register(records, known)
            self._append(records)
        self.warehouse.rebuild_silver()
        return sorted(found)

    def _staged(self, folder: str, found: dict[str, str]) -> DataFrame:
        """Numbered records of the files, as written once: line numbers are counted from what was read."""
        path = f"{self.root}/csv_records/{new_id()}"
        csv_files.read_records(self.spark, folder, list(found.values())).write.parquet(path)
        return csv_files.with_line_numbers(self.spark.read.parquet(path))

    def _register(self, records: DataFrame, known: dict[str, int | None]) -> None:
        """Give each new file its place in the ledger; one row per file comes to the driver."""
        files = csv_files.file_summary(records).collect()
        fresh = sorted((f for f in files if f.file_name not in known), key=lambda f: f.file_name)
        last = max((i for i in known.values() if i is not None), default=0)
        rows = []
        for f in fresh:
            good = f.first_bad_line is None and f.records > 0
            last += good
            rows.append((f.file_name, last if good else None, f.records, f.first_bad_line))
        if rows:
            self.ledger.commit(rows)

    def _append(self, records: DataFrame) -> None:
        loads = self.ledger.read().where("load_id is not null").select("file_name", "load_id")
        now = datetime.now(timezone.utc)
        lines = records.where("line_no > 1").join(loads, "file_name").withColumn("loaded_at", F.lit(now))
        self.warehouse.append_loads(lines.select(*BRONZE_COLUMNS))

    def rejected_files(self) -> DataFrame:
        """(file_name, first_bad_line) of every file that was rejected for a bad record."""
        return self.ledger.read().where("first_bad_line is not null").select("file_name", "first_bad_line")

    def silver(self) -> DataFrame:
        """Silver with the file and line of each record in place of its load: FileName, LineNo, then the other columns."""
        loads = self.ledger.read().select(F.col("file_name").alias("FileName"), F.col("load_id").alias("LoadId"))
        others = [c for c in SILVER_COLUMNS if c not in ("LoadId", "LineNo")]
        return self.warehouse.silver().join(loads, "LoadId").select("FileName", "LineNo", *others)
