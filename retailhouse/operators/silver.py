"""Silver: one typed, trimmed record per raw row id, with quality flags.

The chain is ``latest_records`` (bronze) -> :func:`clean_types` ->
:func:`canonical_product_names` -> :func:`flag_quality`, and silver keeps
the flagged rows whose row id parsed as an integer. Flagged rows stay in
silver so the quality of every load can be audited; the gold star reads
only the rows without an invalid value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.functions import (
    blank_to_null,
    is_blank,
    parse_date,
    parse_decimal,
    parse_integer,
    trim_spaces,
)
from retailhouse.operators.bronze import Keep, as_planned, latest_records, repeated_ids
from retailhouse.schemas import FRACTION, MONEY, SILVER_COLUMNS, SILVER_NAMES

SILVER_SCHEMA = (
    "LoadId bigint, LineNo bigint, RowID bigint, OrderID string, OrderDate date, "
    "ShipDate date, ShipMode string, CustomerID string, CustomerName string, "
    "Segment string, Country string, City string, State string, PostalCode string, "
    "Region string, ProductID string, Category string, SubCategory string, "
    "ProductName string, CanonicalProductName string, Sales decimal(18,4), "
    "Quantity int, Discount decimal(5,2), Profit decimal(18,4), "
    "HasInvalidValue boolean, HasNameMismatch boolean"
)

_TEXT_FIELDS = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name",
]


def clean_types(records: DataFrame) -> DataFrame:
    """Trim every field, turn blanks into null and cast to the silver types.

    One row per input record, keyed by (LoadId, LineNo). Values that do not
    parse become null; nothing is dropped here. Fields that ``records`` lacks are left out.
    """
    t = {name: trim_spaces(F.col(name)) for name in SILVER_NAMES}
    typed = {
        "RowID": parse_integer(t["row_id"], T.LongType()),
        "OrderDate": parse_date(t["order_date"]),
        "ShipDate": parse_date(t["ship_date"]),
        "Sales": parse_decimal(t["sales"], MONEY),
        "Quantity": parse_integer(t["quantity"], T.IntegerType()),
        "Discount": parse_decimal(t["discount"], FRACTION),
        "Profit": parse_decimal(t["profit"], MONEY),
    }
    for raw in _TEXT_FIELDS:
        typed[SILVER_NAMES[raw]] = blank_to_null(F.col(raw))
    order = [
        "RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID",
        "CustomerName", "Segment", "Country", "City", "State", "PostalCode",
        "Region", "ProductID", "Category", "SubCategory", "ProductName",
        "Sales", "Quantity", "Discount", "Profit",
    ]
    present = {SILVER_NAMES[c] for c in records.columns if c in SILVER_NAMES}
    return records.select(
        F.col("load_id").alias("LoadId"),
        F.col("line_no").alias("LineNo"),
        *[typed[name].alias(name) for name in order if name in present],
    )


def canonical_product_names(typed: DataFrame) -> DataFrame:
    """The agreed name of each product id: the name on its most recent order.

    Most recent means the latest OrderDate (null lowest), then the highest
    RowID (null lowest), then the greatest (LoadId, LineNo). Struct ordering
    puts null fields first, which is exactly "null lowest". ``max_by`` is an
    aggregate, so a very popular product is combined on each task before
    the shuffle. The chosen name may be null.
    """
    recency = F.struct("OrderDate", "RowID", "LoadId", "LineNo")
    return (
        typed.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.max_by("ProductName", recency).alias("CanonicalProductName"))
    )


def _naming_fields(bronze: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The latest bronze records, typed, with only the fields that decide a product's name."""
    return clean_types(latest_records(bronze, ["order_date", "product_id", "product_name"], repeated))


def agreed_names(bronze: DataFrame) -> DataFrame:
    """:func:`canonical_product_names` of the latest bronze records, shuffling only the fields that decide a name."""
    return canonical_product_names(_naming_fields(bronze))


def named_differently():
    """Whether a product's records differ in name, by their ``least`` and ``greatest`` name and if one is ``unnamed``."""
    return (F.col("least") != F.col("greatest")) | (F.col("least").isNotNull() & F.col("unnamed"))


def disputed_names(typed: DataFrame, keep: Keep = as_planned) -> DataFrame:
    """:func:`canonical_product_names` of the products that some record names otherwise, or not at all.

    Distinct names are counted first; only records of the products found have their dates read and compared.
    """
    names = typed.where(F.col("ProductID").isNotNull()).select("ProductID", "ProductName").distinct()
    disputed = keep(names.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("ProductID"))
    return canonical_product_names(typed.join(disputed, "ProductID", "left_semi"))


def _holds(condition):
    """A predicate that is false, never null, when its inputs are null."""
    return F.coalesce(condition, F.lit(False))


def invalid_value_rules() -> list[tuple[str, object]]:
    """The validity rules as (name, predicate); a null value meets no rule."""
    return [
        ("quantity not positive", F.col("Quantity") <= 0),
        ("discount below zero", F.col("Discount") < 0),
        ("discount above one", F.col("Discount") > 1),
        ("negative sales", F.col("Sales") < 0),
        ("shipped before ordered", F.col("ShipDate") < F.col("OrderDate")),
    ]


def invalid_flag():
    """HasInvalidValue of a typed row: a validity rule holds, or the row id is null."""
    invalid = F.col("RowID").isNull()
    for _, rule in invalid_value_rules():
        invalid = invalid | _holds(rule)
    return invalid


def flag_quality(typed: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the canonical name and the two never-null quality flags.

    ``names`` holds canonical names; a product that it lacks keeps its own name, so
    :func:`disputed_names` are enough.
    HasNameMismatch: the own name and the canonical name are both present and
    differ code point by code point. HasInvalidValue: any validity rule holds,
    or the row id is null.
    """
    named = names.select("ProductID", F.struct("CanonicalProductName").alias("agreed"))
    own = F.when(F.col("ProductID").isNotNull(), F.col("ProductName"))
    canonical = F.when(F.col("agreed").isNotNull(), F.col("agreed.CanonicalProductName")).otherwise(own)
    joined = typed.join(named, "ProductID", "left").withColumn("CanonicalProductName", canonical)
    invalid = invalid_flag()
    mismatch = _holds(F.col("ProductName") != F.col("CanonicalProductName"))
    return joined.select(
        *[c for c in SILVER_COLUMNS if c not in ("HasInvalidValue", "HasNameMismatch")],
        invalid.alias("HasInvalidValue"),
        mismatch.alias("HasNameMismatch"),
    )


def flagged_records(bronze: DataFrame, repeated: DataFrame | None = None, keep: Keep = as_planned) -> DataFrame:
    """The latest bronze records, typed and flagged; ``repeated`` are the kept :func:`repeated_ids` of ``bronze``, if at hand."""
    if repeated is None:
        repeated = keep(repeated_ids(bronze, keep))
    names = keep(disputed_names(_naming_fields(bronze, repeated), keep))
    return flag_quality(clean_types(latest_records(bronze, repeated=repeated)), names)


def silver_sales(bronze: DataFrame, repeated: DataFrame | None = None, keep: Keep = as_planned) -> DataFrame:
    """Full silver rebuild from bronze.

    Canonical names are chosen from every cleaned record, including ones
    whose row id does not parse and ones later flagged invalid; silver then
    keeps the rows whose row id is an integer. Two texts that cast to the
    same integer ('7' and '07') both stay.
    """
    return flagged_records(bronze, repeated, keep).where(F.col("RowID").isNotNull())


def quality_report(silver: DataFrame) -> DataFrame:
    """One row: total rows, rows with an invalid value, rows with a name mismatch.

    On empty silver the flag counts are null, as a SQL SUM over no rows.
    """
    return silver.agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.sum(F.col("HasInvalidValue").cast("long")).alias("InvalidValueRows"),
        F.sum(F.col("HasNameMismatch").cast("long")).alias("NameMismatchRows"),
    )


def invalid_value_reasons(silver: DataFrame) -> DataFrame:
    """Silver rows per validity rule; always one row per rule, 0 when none."""
    rules = invalid_value_rules()
    counts = silver.agg(
        *[F.count_if(_holds(rule)).alias(f"r{i}") for i, (_, rule) in enumerate(rules)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("Rule"), F.col(f"r{i}").cast("bigint").alias("Rows"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return counts.select(F.inline(pairs))


def silver_dropped_records(bronze: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Bronze records that never reach silver, with the reason.

    'no row id': null or blank row id. 'superseded': a later record of the same
    exact row id text exists. 'row id not an integer': it is the latest
    record of its row id, but the id does not parse.
    """
    newest = repeated_ids(bronze) if repeated is None else repeated
    rowid = parse_integer(trim_spaces(F.col("row_id")), T.LongType())
    reason = (
        F.when(is_blank(F.col("row_id")), F.lit("no row id"))
        .when(F.struct("load_id", "line_no") < F.col("newest"), F.lit("superseded"))
        .when(rowid.isNull(), F.lit("row id not an integer"))
    )
    return (
        bronze.join(newest, "row_id", "left")
        .select("load_id", "line_no", "row_id", reason.alias("Reason"))
        .where(F.col("Reason").isNotNull())
    )


def product_name_conflicts(silver: DataFrame) -> DataFrame:
    """Product ids whose silver rows carry two or more distinct names."""
    return (
        silver.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(
            F.count_distinct("ProductName").alias("NameCount"),
            F.max("CanonicalProductName").alias("CanonicalProductName"),
            F.count_if("HasNameMismatch").alias("MismatchRows"),
        )
        .where(F.col("NameCount") >= 2)
        .select("ProductID", "NameCount", "CanonicalProductName", "MismatchRows")
    )


def duplicate_row_ids(silver: DataFrame) -> DataFrame:
    """Integer row ids held by two or more silver rows."""
    return (
        silver.groupBy("RowID")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .where(F.col("Rows") >= 2)
    )
