"""What the monthly loads brought: how late records came, and which corrections were ignored."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.functions import parse_date, parse_decimal, parse_integer, trim_spaces
from retailhouse.operators.bronze import latest_records
from retailhouse.schemas import MONEY, RAW_FIELDS


def load_lateness(order_lines: DataFrame) -> DataFrame:
    """Per load, the records that arrived over a month and over a year after their order date.

    Months are calendar months that end on the last day where a month is shorter. The
    arrival day is the UTC date of ``loaded_at``, whatever the session's time zone.
    """
    ordered = parse_date(trim_spaces(F.col("order_date")))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return (
        order_lines.select("load_id", ordered.alias("ordered"), arrived.alias("arrived"))
        .groupBy(F.col("load_id").alias("LoadId"))
        .agg(
            F.count(F.lit(1)).alias("Received"),
            F.count_if(F.col("ordered").isNull()).alias("NoOrderDate"),
            F.count_if(F.col("arrived") > F.add_months("ordered", 1)).alias("OverMonthLate"),
            F.count_if(F.col("arrived") > F.add_months("ordered", 12)).alias("OverYearLate"),
        )
    )


def ignored_corrections(order_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Re-sent records that bronze skipped although they differ from the record it kept.

    Bronze holds a row id's records from one load only, so a record of any other load
    was skipped; one join with the kept records finds and compares them. Row ids that
    are no integers are left out, as they need not name the same order line.
    """
    numbered = parse_integer(trim_spaces(F.col("row_id")), T.LongType()).isNotNull()
    fields = [name for name in RAW_FIELDS if name != "row_id"]
    kept = latest_records(bronze.where(numbered)).select(
        "row_id",
        F.col("load_id").alias("KeptLoadId"),
        F.col("line_no").alias("KeptLineNo"),
        *[F.col(name).alias(f"kept_{name}") for name in fields],
    )
    changed = [(~F.col(name).eqNullSafe(F.col(f"kept_{name}"))).cast("int") for name in fields]
    sales, kept_sales = (parse_decimal(trim_spaces(F.col(name)), MONEY) for name in ("sales", "kept_sales"))
    return (
        order_lines.where(numbered)
        .join(kept, "row_id")
        .where(F.col("load_id") != F.col("KeptLoadId"))
        .select(
            "load_id", "line_no", "row_id", "KeptLoadId", "KeptLineNo",
            reduce(add, changed).alias("ChangedFields"),
            (sales - kept_sales).alias("SalesChange"),
        )
        .where("ChangedFields > 0")
    )


def restated_monthly_sales(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Monthly sales and profit of two monthly KPI views side by side, with the change from the first to the second.

    A month that one view lacks has nulls on that side, which count as 0 in the changes.
    """
    month = ["YearNumber", "MonthNumber"]
    sides = [
        view.select(*month, F.col("TotalSales").alias(f"{name}Sales"), F.col("TotalProfit").alias(f"{name}Profit"))
        for name, view in (("Reported", reported), ("Restated", restated))
    ]

    def change(what: str):
        after, before = (F.coalesce(F.col(f"{side}{what}"), F.lit(0)) for side in ("Restated", "Reported"))
        return (after - before).cast("decimal(28,4)").alias(f"{what}Change")

    columns = [c for what in ("Sales", "Profit") for c in (F.col(f"Reported{what}"), F.col(f"Restated{what}"), change(what))]
    return sides[0].join(sides[1], month, "full").select(*month, *columns)
