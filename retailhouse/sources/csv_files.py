"""Staging raw CSV export files, one physical line per input row.

Input rows are (file_name, line_no, line), as stored in a table or read from
text files. Line 1 of a file is its header and is skipped. Every other line is
one record of 21 comma-separated fields. A field that starts with a double
quote runs to the next quote that is not doubled, a doubled quote inside stands
for one quote, and after the closing quote comes a comma or the end of the
line. An empty unquoted field is missing (null); ``""`` is the empty string.
Nothing is trimmed: the carriage return that ends a line of a CRLF file plays
no part in splitting it, and stays as the last character of the last field.

The grammar is checked and split with Java regular expressions inside the
JVM (``rlike`` and ``regexp_extract_all``), so staging stays in whole-stage
code generation and scales with the number of lines. Possessive quantifiers
(``*+``) make a quoted field take every doubled quote it can, exactly as the
grammar reads, and keep matching linear.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailhouse.schemas import RAW_FIELDS

FIELD_COUNT = len(RAW_FIELDS)

# A quoted field, closed.
_QUOTED = r'"(?:[^"]|"")*+"'
# A quoted field whose closing quote is followed by other text up to the next comma.
_QUOTED_TRAILING = _QUOTED + r"[^,]*+"
# An unquoted field (it may be empty).
_UNQUOTED = r'(?:[^,"][^,]*+)?'
# A field as a tolerant reader splits it.
_ANY_FIELD = f"(?:{_QUOTED_TRAILING}|{_UNQUOTED})"

# A line whose last field opens a quote that never closes.
UNCLOSED_QUOTE = rf'(?s)^(?:{_ANY_FIELD},)*+"(?:[^"]|"")*+\z'
# A line where a closing quote is followed by something other than a comma.
TEXT_AFTER_QUOTE = rf"(?s)^(?:(?:{_QUOTED}|{_UNQUOTED}),)*+{_QUOTED}[^,]"
# A separator and the field after it. A well-formed line is split by
# matching this against the line with a comma put in front, so every match
# is non-empty and the fields come out in order, empty ones included.
FIELD_TOKEN = rf"(?s),({_QUOTED}|{_UNQUOTED})"

REASONS = ("unclosed quote", "text after quote", "too many fields", "too few fields")


def _fields(line):
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)


def _ends_in_return(line):
    return F.endswith(line, F.lit("\r"))


def _judged(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (raw field texts) and ``Reason`` (null for a good record)."""
    line = F.when(_ends_in_return(F.col("line")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    reason = (
        F.when(line.rlike(UNCLOSED_QUOTE), F.lit(REASONS[0]))
        .when(line.rlike(TEXT_AFTER_QUOTE), F.lit(REASONS[1]))
        .when(F.size("fields") > FIELD_COUNT, F.lit(REASONS[2]))
        .when(F.size("fields") < FIELD_COUNT, F.lit(REASONS[3]))
    )
    return lines.withColumn("fields", _fields(line)).withColumn("Reason", reason)


def _classify(lines: DataFrame) -> DataFrame:
    return _judged(lines.where(F.col("line_no") != 1))


def _unquote(raw):
    """Raw field text to its value: null if empty, quotes removed and undoubled if quoted."""
    inner = F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(
        F.startswith(raw, F.lit('"')), inner
    ).otherwise(raw)


def _values() -> list:
    """The 21 fields of a judged line."""
    values = [_unquote(F.get(F.col("fields"), i)) for i in range(FIELD_COUNT)]
    with_return = F.concat(F.coalesce(values[-1], F.lit("")), F.lit("\r"))
    values[-1] = F.when(_ends_in_return(F.col("line")), with_return).otherwise(values[-1])
    return [value.alias(name) for value, name in zip(values, RAW_FIELDS, strict=True)]


def _records(classified: DataFrame) -> DataFrame:
    return classified.select(
        F.col("file_name").alias("FileName"), F.col("line_no").alias("LineNo"), *_values()
    )


def bad_csv_records(csv_lines: DataFrame) -> DataFrame:
    """Every bad record with its reason: (FileName, LineNo, Reason, Line)."""
    return (
        _classify(csv_lines)
        .where(F.col("Reason").isNotNull())
        .select(
            F.col("file_name").alias("FileName"),
            F.col("line_no").alias("LineNo"),
            "Reason",
            F.col("line").alias("Line"),
        )
    )


def rejected_csv_files(csv_lines: DataFrame) -> DataFrame:
    """Files holding a bad record, with the line number of the first one."""
    return bad_csv_records(csv_lines).groupBy("FileName").agg(
        F.min("LineNo").alias("FirstBadLine"), F.count(F.lit(1)).alias("BadRecords")
    )


def stage_csv_strict(csv_lines: DataFrame) -> DataFrame:
    """Records of files without any bad record; a file with one yields no rows.

    Rejected files are few and keyed by name, so the anti join reads a
    small side however many lines the files hold.
    """
    classified = _classify(csv_lines)
    bad_files = (
        classified.where(F.col("Reason").isNotNull()).select("file_name").distinct()
    )
    good = classified.where(F.col("Reason").isNull()).join(bad_files, "file_name", "left_anti")
    return _records(good)


def stage_csv_tolerant(csv_lines: DataFrame) -> DataFrame:
    """Good records of every file, bad files included; bad records are left out."""
    return _records(_classify(csv_lines).where(F.col("Reason").isNull()))


def files_below(spark: SparkSession, folder: str) -> dict[str, str]:
    """The files of a folder, at any depth: name below the folder -> path."""
    listed = _text(spark, folder).inputFiles()
    paths = [unquote(path) for path in listed]
    return {path.split(f"{_place(folder)}/", 1)[1]: path for path in paths}


def _place(folder: str) -> str:
    """A folder's path without its file system, as every form of a file's path holds it."""
    return "/" + folder.split("://", 1)[-1].removeprefix("file:").strip("/")


def _text(spark: SparkSession, *paths: str) -> DataFrame:
    # only line feeds end lines, so that carriage returns are kept
    return spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(list(paths))


def read_records(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Every line of the files at ``paths`` below ``folder``, split into the 21 fields, in one pass.

    A large file is read in several splits, and no task knows how many lines come before
    its own. So each row carries its split and its place in the order read; once the rows
    are written, :func:`with_line_numbers` counts them. Header lines are among the rows.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = _text(spark, *paths).select(
        F.element_at(F.split(name, F.concat(F.lit("\\Q"), F.lit(f"{_place(folder)}/"), F.lit("\\E")), 2), 2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    return _judged(lines).select("file_name", "split_start", "place", "Reason", *_values())


def with_line_numbers(records: DataFrame) -> DataFrame:
    """``records`` as written from :func:`read_records`, with each line's number in its file as line_no.

    Lines are counted per split, and the counts of a file's earlier splits are added up.
    """
    splits = records.groupBy("file_name", "split_start").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    splits = splits.select("file_name", "split_start", (before + 1 - F.col("first")).alias("shift"))
    return records.join(splits, ["file_name", "split_start"]).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )


def file_summary(records: DataFrame) -> DataFrame:
    """(file_name, records, first_bad_line) of numbered records; first_bad_line is null for a good file."""
    is_record = F.col("line_no") > 1
    return records.groupBy("file_name").agg(
        F.count_if(is_record).alias("records"),
        F.min(F.when(is_record & F.col("Reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
