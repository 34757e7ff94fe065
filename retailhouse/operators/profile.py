"""Missing-value and duplicate profile of raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import trim_spaces
from retailhouse.schemas import RAW_FIELDS

RECORD_ROW = "(record)"


def field_values(records: DataFrame, *keep: str) -> DataFrame:
    """(ColumnName, value) of every raw field of every record, with the columns in ``keep``."""
    fields = [F.struct(F.lit(name).alias("ColumnName"), F.col(name).alias("value")) for name in RAW_FIELDS]
    return records.select(*keep, F.inline(F.array(*fields)))


def record_digest() -> Column:
    """SHA-256 of a record's 21 fields, equal only for records with the same ones; each field is led by its length."""
    fields = (F.coalesce(F.concat(F.length(name).cast("string"), F.lit(":"), F.col(name)), F.lit("-")) for name in RAW_FIELDS)
    return F.unhex(F.sha2(F.concat(*fields), 256))


def column_profile(records: DataFrame) -> DataFrame:
    """Per raw field: nulls, blanks and distinct non-null values; plus a whole-record row.

    The fields are unpivoted into (ColumnName, value) pairs and counted per
    pair first, so a frequent value (a segment, a blank) is combined on each
    task before anything is shuffled. The whole-record row counts distinct
    combinations of the 21 fields, with nulls equal to each other, by their digest:
    a task then holds 32 bytes for each record and not all its text.
    """
    pairs = field_values(records)
    per_value = pairs.groupBy("ColumnName", "value").agg(F.count(F.lit(1)).alias("n"))
    fields = per_value.groupBy("ColumnName").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("Nulls"),
        F.sum(
            F.when(trim_spaces(F.col("value")) == "", F.col("n")).otherwise(0)
        ).alias("Blanks"),
        F.count("value").alias("DistinctValues"),
    )
    all_null = F.lit(True)
    for name in RAW_FIELDS:
        all_null = all_null & F.col(name).isNull()
    per_record = records.groupBy(record_digest()).agg(
        F.count(F.lit(1)).alias("n"), F.first(all_null).alias("all_null")
    )
    record_row = per_record.agg(
        F.lit(RECORD_ROW).alias("ColumnName"),
        F.coalesce(F.sum(F.when(F.col("all_null"), F.col("n")).otherwise(0)), F.lit(0)).alias("Nulls"),
        F.lit(0).cast("bigint").alias("Blanks"),
        F.count(F.lit(1)).alias("DistinctValues"),
    )
    # Every field gets its row even when the input is empty.
    names = records.sparkSession.createDataFrame(
        [(name,) for name in RAW_FIELDS], "ColumnName string"
    )
    field_rows = names.join(fields, "ColumnName", "left").select(
        "ColumnName",
        F.coalesce("Nulls", F.lit(0)).cast("bigint").alias("Nulls"),
        F.coalesce("Blanks", F.lit(0)).cast("bigint").alias("Blanks"),
        F.coalesce("DistinctValues", F.lit(0)).cast("bigint").alias("DistinctValues"),
    )
    return field_rows.unionByName(
        record_row.select(
            "ColumnName",
            F.col("Nulls").cast("bigint"),
            "Blanks",
            F.col("DistinctValues").cast("bigint"),
        )
    )
