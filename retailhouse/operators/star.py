"""Gold: the star schema of sales and its validation.

Dimensions are the distinct natural keys of valid silver rows (rows without
an invalid value; a name mismatch does not exclude a row). Surrogate keys
are hashes of the whole natural key (:func:`retailhouse.functions.surrogate_key`),
so a fact row can compute the key of its own dimension row without a join.

The fact table matches each row to the customer and product dimensions on
the id alone. When an id has a single dimension row (the normal case) that
row is the fact row's own, so only ids with several rows (conflicting names,
segments or categories) need a join; that join reads just the conflicting
ids, which stay a small side while the fact table grows (``keep`` may store them, see
:mod:`retailhouse.operators.bronze`). Location and ship
mode match on their whole natural key, which always has exactly one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import date_key, day_name, is_weekend, month_name, surrogate_key
from retailhouse.operators.bronze import Keep, as_planned
from retailhouse.schemas import LOCATION_COLUMNS

CUSTOMER_KEY = ["CustomerID", "CustomerName", "Segment"]
PRODUCT_KEY = ["ProductID", "Category", "SubCategory", "ProductName"]
STAR_ROW_COLUMNS = [
    "RowID", "OrderID", "OrderDate", "ShipMode", *CUSTOMER_KEY, *LOCATION_COLUMNS,
    *PRODUCT_KEY, "Sales", "Quantity", "Discount", "Profit",
]


class Star(NamedTuple):
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_ship_mode: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame


def valid_rows(silver: DataFrame) -> DataFrame:
    return silver.where(~F.col("HasInvalidValue"))


def _key(names):
    return surrogate_key(*[F.col(n) for n in names])


def dim_customer(silver: DataFrame) -> DataFrame:
    rows = valid_rows(silver).where(F.col("CustomerID").isNotNull())
    distinct = rows.select(*CUSTOMER_KEY).distinct()
    return distinct.select(_key(CUSTOMER_KEY).alias("CustomerKey"), *CUSTOMER_KEY)


def dim_product(silver: DataFrame) -> DataFrame:
    """Products under their canonical name; the row's own recorded name plays no part."""
    rows = valid_rows(silver).where(F.col("ProductID").isNotNull())
    distinct = rows.select(
        "ProductID", "Category", "SubCategory",
        F.col("CanonicalProductName").alias("ProductName"),
    ).distinct()
    return distinct.select(_key(PRODUCT_KEY).alias("ProductKey"), *PRODUCT_KEY)


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct locations; only Country must be present ('04301' and '4301' differ)."""
    rows = valid_rows(silver).where(F.col("Country").isNotNull())
    distinct = rows.select(*LOCATION_COLUMNS).distinct()
    return distinct.select(_key(LOCATION_COLUMNS).alias("LocationKey"), *LOCATION_COLUMNS)


def dim_ship_mode(silver: DataFrame) -> DataFrame:
    rows = valid_rows(silver).where(F.col("ShipMode").isNotNull())
    return rows.select("ShipMode").distinct().select(
        _key(["ShipMode"]).alias("ShipModeKey"), "ShipMode"
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar attributes of each order date that occurs; not a gap-free calendar."""
    rows = valid_rows(silver).where(F.col("OrderDate").isNotNull())
    d = F.col("FullDate")
    return rows.select(F.col("OrderDate").alias("FullDate")).distinct().select(
        date_key(d).alias("DateKey"),
        d,
        F.dayofmonth(d).alias("DayNumber"),
        F.month(d).alias("MonthNumber"),
        month_name(d).alias("MonthName"),
        F.quarter(d).alias("QuarterNumber"),
        F.year(d).alias("YearNumber"),
        day_name(d).alias("DayName"),
        is_weekend(d).alias("IsWeekend"),
    )


def _variant_keys(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """(id, key) pairs of ids that have two or more dimension rows."""
    multi = (
        dim.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return dim.join(multi, id_col, "left_semi").select(
        id_col, F.col(key_col).alias(f"{key_col}_variant")
    )


def fact_sales(silver: DataFrame, customers: DataFrame, products: DataFrame, keep: Keep = as_planned) -> DataFrame:
    """Valid silver rows with natural keys replaced by surrogate keys.

    A row needs a customer id, a product id, all five location parts and a
    ship mode to match (plain equality: null matches nothing). A row whose
    customer or product id has several dimension rows appears once per
    combination. DateKey is computed from OrderDate, null when it is null.
    """
    rows = valid_rows(silver).where(
        F.col("CustomerID").isNotNull()
        & F.col("ProductID").isNotNull()
        & F.col("ShipMode").isNotNull()
    )
    for c in LOCATION_COLUMNS:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.select(
        "RowID", "OrderID", "CustomerID", "ProductID", "OrderDate",
        "Sales", "Quantity", "Discount", "Profit",
        _key(CUSTOMER_KEY).alias("CustomerKey_own"),
        surrogate_key(
            F.col("ProductID"), F.col("Category"), F.col("SubCategory"),
            F.col("CanonicalProductName"),
        ).alias("ProductKey_own"),
        _key(LOCATION_COLUMNS).alias("LocationKey"),
        _key(["ShipMode"]).alias("ShipModeKey"),
    )
    rows = rows.join(keep(_variant_keys(customers, "CustomerID", "CustomerKey")), "CustomerID", "left")
    rows = rows.join(keep(_variant_keys(products, "ProductID", "ProductKey")), "ProductID", "left")
    return rows.select(
        "RowID",
        "OrderID",
        F.coalesce("CustomerKey_variant", "CustomerKey_own").alias("CustomerKey"),
        F.coalesce("ProductKey_variant", "ProductKey_own").alias("ProductKey"),
        "LocationKey",
        "ShipModeKey",
        date_key(F.col("OrderDate")).alias("DateKey"),
        "Sales",
        "Quantity",
        "Discount",
        "Profit",
    )


def dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_customer": dim_customer(silver),
        "dim_product": dim_product(silver),
        "dim_location": dim_location(silver),
        "dim_ship_mode": dim_ship_mode(silver),
        "dim_date": dim_date(silver),
    }


def build_star(silver: DataFrame, keep: Keep = as_planned) -> Star:
    dims = dimensions(silver)
    return Star(**dims, fact_sales=fact_sales(silver, dims["dim_customer"], dims["dim_product"], keep))


def star_rows(star: Star) -> DataFrame:
    """Every fact row with the attributes of its dimension rows in place of the keys."""
    days = star.dim_date.select("DateKey", F.col("FullDate").alias("OrderDate"))
    return (
        star.fact_sales.join(days, "DateKey", "left")
        .join(star.dim_ship_mode, "ShipModeKey", "left")
        .join(star.dim_customer, "CustomerKey", "left")
        .join(star.dim_location, "LocationKey", "left")
        .join(star.dim_product, "ProductKey", "left")
        .select(*STAR_ROW_COLUMNS)
    )


def fact_join_losses(silver: DataFrame) -> DataFrame:
    """Valid silver rows that never reach the fact table, with the first missing key."""
    missing_location = F.lit(False)
    for c in LOCATION_COLUMNS:
        missing_location = missing_location | F.col(c).isNull()
    reason = (
        F.when(F.col("CustomerID").isNull(), F.lit("no customer"))
        .when(F.col("ProductID").isNull(), F.lit("no product"))
        .when(missing_location, F.lit("no location"))
        .when(F.col("ShipMode").isNull(), F.lit("no ship mode"))
    )
    return (
        valid_rows(silver)
        .select("LoadId", "LineNo", "RowID", reason.alias("Reason"))
        .where(F.col("Reason").isNotNull())
    )


def _conflicts(dim: DataFrame, id_col: str, attrs: dict[str, str]) -> DataFrame:
    return (
        dim.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("Variants"),
            *[F.count_distinct(src).alias(name) for name, src in attrs.items()],
        )
        .where(F.col("Variants") >= 2)
    )


def customer_attribute_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one dimension row (another name or segment)."""
    return _conflicts(customers, "CustomerID", {"Names": "CustomerName", "Segments": "Segment"})


def product_attribute_conflicts(products: DataFrame) -> DataFrame:
    """Product ids with more than one dimension row (another category or sub-category)."""
    return _conflicts(
        products, "ProductID", {"Categories": "Category", "SubCategories": "SubCategory"}
    )


def gold_row_counts(star: Star) -> DataFrame:
    """One labelled row count per gold table."""
    parts = [
        getattr(star, name).agg(
            F.lit(name).alias("TableName"), F.count(F.lit(1)).alias("Rows")
        )
        for name in Star._fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Every declared constraint and its column. A pk or uq column must be present and unique,
# an nn column present, and an fk column null or found in the key of the dimension named.
CONSTRAINTS = {
    ("silver_sales", "pk_rowid"): "RowID",
    ("dim_customer", "pk_key"): "CustomerKey",
    ("dim_customer", "uq_customerid"): "CustomerID",
    ("dim_product", "pk_key"): "ProductKey",
    ("dim_product", "uq_productid"): "ProductID",
    ("dim_location", "pk_key"): "LocationKey",
    ("dim_ship_mode", "pk_key"): "ShipModeKey",
    ("dim_ship_mode", "uq_shipmode"): "ShipMode",
    ("dim_date", "pk_key"): "DateKey",
    ("dim_date", "nn_fulldate"): "FullDate",
    ("fact_sales", "pk_rowid"): "RowID",
    ("fact_sales", "nn_orderid"): "OrderID",
    ("fact_sales", "nn_datekey"): "DateKey",
    ("fact_sales", "fk_customer"): "CustomerKey",
    ("fact_sales", "fk_product"): "ProductKey",
    ("fact_sales", "fk_location"): "LocationKey",
    ("fact_sales", "fk_ship_mode"): "ShipModeKey",
    ("fact_sales", "fk_date"): "DateKey",
}


def _constrained_values(table: str, rows: DataFrame) -> DataFrame:
    """(Number, Key, Text, IsTarget): what a table's rows hold for each constraint, numbered as declared.

    Whole numbers stand in Key and other values in Text, as numbers take less room in a shuffle.
    A dimension key is also a target: a value that fact rows may refer to.
    """
    entries = []
    types = dict(rows.dtypes)

    def entry(number: int, column: str, is_target: bool):
        whole = types[column] in ("int", "bigint")
        return F.struct(
            F.lit(number).alias("Number"),
            (F.col(column) if whole else F.lit(None)).cast("bigint").alias("Key"),
            (F.lit(None) if whole else F.col(column)).cast("string").alias("Text"),
            F.lit(is_target).alias("IsTarget"),
        )

    for number, ((owner, name), column) in enumerate(CONSTRAINTS.items()):
        if owner == table:
            value = entry(number, column, False)
            # a present value can break neither of these
            entries.append(F.when(F.col(column).isNull(), value) if name.startswith("nn_") else value)
        elif name.startswith("fk_") and CONSTRAINTS.get((table, "pk_key")) == column:
            entries.append(entry(number, column, True))
    return rows.select(F.inline(F.array_compact(F.array(*entries))))


def check_constraints(silver: DataFrame, star: Star) -> DataFrame:
    """Violations of every declared key, not-null and foreign-key constraint; 18 rows.

    Each table is read once. The values of all constraints are counted in one grouped
    pass, combined on each task first, so a key that most fact rows share costs little.
    """
    values = _constrained_values("silver_sales", silver)
    for name in Star._fields:
        values = values.unionByName(_constrained_values(name, getattr(star, name)))
    per_value = values.groupBy("Number", "Key", "Text").agg(
        F.count_if(~F.col("IsTarget")).alias("n"), F.count_if("IsTarget").alias("targets")
    )
    declared = [(number, *names) for number, names in enumerate(CONSTRAINTS)]
    refers = F.col("Number").isin([number for number, _, name in declared if name.startswith("fk_")])
    missing = F.col("Key").isNull() & F.col("Text").isNull()
    broken = F.when(refers, ~missing & (F.col("targets") == 0)).otherwise(missing | (F.col("n") > 1))
    found = per_value.where(broken).groupBy("Number").agg(F.sum("n").alias("Violations"))
    declared = silver.sparkSession.createDataFrame(declared, "Number int, TableName string, ConstraintName string")
    return declared.join(found, "Number", "left").select(
        "TableName", "ConstraintName", F.coalesce("Violations", F.lit(0)).cast("bigint").alias("Violations")
    )
