"""Reading the raw tables of a source folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailhouse.schemas import BRONZE_COLUMNS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-line records of every load: 21 text fields and load bookkeeping."""
    return read_table(spark, source_dir, "order_lines").select(*BRONZE_COLUMNS)


def partner_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-line records of the partner's feed, in the same columns."""
    return read_table(spark, source_dir, "partner_lines").select(*BRONZE_COLUMNS)


def csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical lines of raw CSV export files: (file_name, line_no, line)."""
    return read_table(spark, source_dir, "csv_lines").select("file_name", "line_no", "line")


def period_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls of the period KPI report: (request_id, start_date, end_date)."""
    return read_table(spark, source_dir, "period_requests").select(
        "request_id", "start_date", "end_date"
    )


def top_n_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls of the top products report: (request_id, top_n, category)."""
    return read_table(spark, source_dir, "top_n_requests").select("request_id", "top_n", "category")
