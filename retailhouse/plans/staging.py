"""Staging CSV export files into tables, strictly or tolerantly.

Both runs write under ``<out>/<run>/`` and return what they wrote:

- strict: ``staged`` holds the records of files without a bad record and
  ``rejected_files`` names every rejected file with its first bad line;
- tolerant: ``staged`` holds the good records of every file and
  ``quarantine`` every bad record with its reason and text, for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailhouse.plans.store import new_id
from retailhouse.sources import csv_files


def stage_strict(spark: SparkSession, csv_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """(staged records, rejected files) of a strict staging run."""
    base = f"{out.rstrip('/')}/{new_id()}"
    csv_files.stage_csv_strict(csv_lines).write.parquet(f"{base}/staged")
    csv_files.rejected_csv_files(csv_lines).write.parquet(f"{base}/rejected_files")
    return spark.read.parquet(f"{base}/staged"), spark.read.parquet(f"{base}/rejected_files")


def stage_tolerant(spark: SparkSession, csv_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """(staged good records, quarantined bad records) of a tolerant staging run."""
    base = f"{out.rstrip('/')}/{new_id()}"
    csv_files.stage_csv_tolerant(csv_lines).write.parquet(f"{base}/staged")
    csv_files.bad_csv_records(csv_lines).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/staged"), spark.read.parquet(f"{base}/quarantine")
