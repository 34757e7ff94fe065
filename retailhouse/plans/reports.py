"""Publishing the KPI and analytic reports of one star in one run.

All 22 reports read the same star tables, so the star is built once. Each
report is written to ``<out>/<run>/<report>``; the run becomes current only
when the manifest records it after every report has been written with the
columns that its readers rely on, so a reader never sees a half-published
set or one of another form. ``current_report`` reads the newest complete run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailhouse.operators import analytics, kpis
from retailhouse.operators.star import Star
from retailhouse.plans.store import Manifest, new_id
from retailhouse.schemas import REPORT_COLUMNS

REPORTS_AT_ONCE = 4


def report_builders(
    star: Star, period_requests: DataFrame, top_n_requests: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Each report by name, with its default parameters."""
    f = star.fact_sales

    def profitability() -> DataFrame:
        return kpis.customer_profitability(f, star.dim_customer)

    return {
        "monthly_sales_kpi": lambda: kpis.monthly_sales_kpi(f, star.dim_date),
        "customer_profitability": profitability,
        "sales_kpis_by_period": lambda: kpis.sales_kpis_by_period(f, star.dim_date, period_requests),
        "top_products_by_profit": lambda: kpis.top_products_by_profit(f, star.dim_product, top_n_requests),
        "category_profit_health": lambda: analytics.category_profit_health(f, star.dim_product),
        "worst_subcategories": lambda: analytics.worst_subcategories(f, star.dim_product),
        "segment_performance": lambda: analytics.segment_performance(f, star.dim_customer),
        "high_sales_low_profit_states": lambda: analytics.high_sales_low_profit_states(f, star.dim_location),
        "above_average_products": lambda: analytics.above_average_products(f, star.dim_product),
        "above_average_categories": lambda: analytics.above_average_categories(f, star.dim_product),
        "top_products_per_category": lambda: analytics.top_products_per_category(f, star.dim_product),
        "best_margin_product_per_category": lambda: analytics.best_margin_product_per_category(f, star.dim_product),
        "discount_bands": lambda: analytics.discount_bands(f),
        "above_average_segments": lambda: analytics.above_average_segments(f, star.dim_customer),
        "repeat_vs_one_time": lambda: analytics.repeat_vs_one_time(f),
        "top_customers": lambda: analytics.top_customers(profitability()),
        "above_average_customers": lambda: analytics.above_average_customers(f, star.dim_customer),
        "ship_mode_performance": lambda: analytics.ship_mode_performance(f, star.dim_ship_mode),
        "monthly_trend": lambda: analytics.monthly_trend(f, star.dim_date),
        "yearly_growth": lambda: analytics.yearly_growth(f, star.dim_date),
        "state_sales_gap": lambda: analytics.state_sales_gap(f, star.dim_location),
        "quarterly_trend": lambda: analytics.quarterly_trend(f, star.dim_date),
    }


def publish_reports(
    spark: SparkSession,
    star: Star,
    period_requests: DataFrame,
    top_n_requests: DataFrame,
    out: str,
) -> DataFrame:
    """Write every report, commit the run, and return (Report, Rows) per report."""
    run = new_id()
    base = f"{out.rstrip('/')}/{run}"
    builders = report_builders(star, period_requests, top_n_requests)

    def publish(name: str) -> tuple[str, int]:
        path = f"{base}/{name}"
        # A sorted report is range-partitioned, so its numbered part files
        # hold the rows in order.
        builders[name]().write.parquet(path)
        return name, spark.read.parquet(path).count()

    # reports are small, so several at a time keep the cluster busy
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        counts = list(pool.map(publish, builders))
    for report, column, declared, written, agrees in column_agreement(spark, base):
        if not agrees:
            raise TypeError(f"report {report}, column {column}: declared {declared}, written {written}; nothing was published")
    Manifest(spark, f"{out.rstrip('/')}/_manifest", "run string").commit([(run,)])
    return spark.createDataFrame(counts, "Report string, Rows bigint")


def column_agreement(spark: SparkSession, run: str) -> list[tuple[str, str, str | None, str | None, bool]]:
    """(report, column, declared type, written type, agrees) of every column that a run's reports declare or hold."""
    rows = []
    for report, columns in REPORT_COLUMNS.items():
        declared, written = (
            {field.name: field.dataType.simpleString() for field in schema}
            for schema in (StructType.fromDDL(columns), spark.read.parquet(f"{run}/{report}").schema)
        )
        for name in dict.fromkeys([*declared, *written]):
            types = declared.get(name), written.get(name)
            rows.append((report, name, *types, types[0] == types[1]))
    return rows


def published_run(spark: SparkSession, out: str) -> str | None:
    """The folder of the newest fully published run."""
    rows = Manifest(spark, f"{out.rstrip('/')}/_manifest", "run string").rows()
    return f"{out.rstrip('/')}/{rows[-1].run}" if rows else None


def current_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A report from the newest fully published run."""
    run = published_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no published reports under {out}")
    return spark.read.parquet(f"{run}/{name}")
