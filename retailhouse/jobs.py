"""Ready-to-run jobs: each takes a SparkSession and a source folder.

The source folder holds the raw tables as Parquet (``order_lines``,
``csv_lines``, ``period_requests``, ``top_n_requests``). Jobs over the
warehouse share one build per source folder, kept under the cluster's
``spark.checkpoint.dir``: the first job runs the warehouse and later jobs,
also of later sessions, read its tables, so twenty reports do not each repeat
the whole pipeline. Loads that arrive in between are applied by the next job.
The build is as durable as the shared folder: a lost executor costs a
recomputed task, not a rebuild.
"""

from __future__ import annotations

import hashlib
import inspect
import threading
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.functions import calendar, keys, parse, text
from retailhouse.operators import analytics, behaviour, bronze as bronze_ops, identity, kpis, load_history, profile
from retailhouse.operators import silver as silver_ops
from retailhouse.operators import star as star_ops
from retailhouse.plans.store import new_id, work_root
from retailhouse.plans import gold as gold_plan, profile_history, published_star, repaired_star, reports, staging
from retailhouse.plans import warehouse as warehouse_plan
from retailhouse.plans.profile_history import ProfileHistory
from retailhouse.plans.published_star import PublishedStar
from retailhouse.plans.repaired_star import RepairedStar
from retailhouse.plans.warehouse import GoldBuild, Warehouse, build_summary
from retailhouse.sources import csv_files, tables


@dataclass
class Tables:
    warehouse: Warehouse
    bronze: DataFrame
    silver: DataFrame
    silver_build: str

    @cached_property
    def gold(self) -> GoldBuild:
        """The star of this silver, built by the first job that reads it: jobs over bronze and silver do without."""
        with _gold_lock:
            return self.warehouse.build_gold(self.silver_build)

    @property
    def star(self) -> star_ops.Star:
        return self.gold.star


#: The modules that decide what the stored tables hold.
_RULES = (
    schemas, text, parse, keys, calendar, bronze_ops, silver_ops, star_ops,
    profile, profile_history, warehouse_plan, gold_plan, published_star, repaired_star,
)

_lock, _gold_lock = threading.Lock(), threading.Lock()
_built: dict[tuple[str, str], Tables] = {}


def _source_key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]


@cache
def _rules_key() -> str:
    return hashlib.sha1("".join(inspect.getsource(module) for module in _RULES).encode()).hexdigest()[:16]


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the tables made from a source folder are kept between sessions.

    Tables are taken up only by the rules that made them: a library with other rules starts
    anew from the loads in the source folder. A warehouse that must outlive that, or its
    source, is a :class:`Warehouse` with a root of its own.
    """
    return f"{work_root(spark)}/retailhouse/{_rules_key()}/{_source_key(source_dir)}"


def warehouse_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Bronze, silver and, once it is asked for, the gold build of a source folder.

    Tables that an earlier session left are taken up where it stopped, and loads that
    arrived since the last call are applied first.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    lines = tables.order_lines(spark, source_dir)
    with _lock:
        known = _built.get(key)
        if known is None or known.warehouse.has_newer_loads(lines):
            wh = known.warehouse if known else Warehouse(spark, warehouse_root(spark, source_dir))
            wh.append_loads(lines)
            silver_build = wh.rebuild_silver()
            _built[key] = Tables(wh, wh.bronze(), wh.silver(), silver_build)
        return _built[key]


# --- bronze and silver ------------------------------------------------------


def bronze_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze after applying every load in ascending order (first load of a row id wins)."""
    return warehouse_tables(spark, source_dir).bronze


def bronze_latest_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last-loaded bronze record per exact row id text; records without a row id dropped."""
    t = warehouse_tables(spark, source_dir)
    return bronze_ops.latest_records(t.bronze, repeated=t.warehouse.keep(bronze_ops.repeated_ids(t.bronze, t.warehouse.keep)))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: received, appended, skipped as known row ids, and without a row id."""
    t = warehouse_tables(spark, source_dir)
    return bronze_ops.load_audit(tables.order_lines(spark, source_dir), t.bronze)


def load_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load, records that arrived over a month and over a year after their order date."""
    return load_history.load_lateness(tables.order_lines(spark, source_dir))


def ignored_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-sent records that were skipped although they differ from the record that was kept."""
    stored = warehouse_tables(spark, source_dir).bronze
    return load_history.ignored_corrections(tables.order_lines(spark, source_dir), stored)


def clean_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed, typed latest records; values that do not parse are null."""
    return silver_ops.clean_types(bronze_latest_records(spark, source_dir))


def canonical_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product id, the name on its most recent order."""
    return silver_ops.agreed_names(warehouse_tables(spark, source_dir).bronze)


def flag_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records with the canonical name and the two quality flags."""
    t = warehouse_tables(spark, source_dir)
    return silver_ops.flagged_records(t.bronze, keep=t.warehouse.keep)


def silver_sales_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rebuilt in full from bronze, replacing the previous build."""
    warehouse = warehouse_tables(spark, source_dir).warehouse
    warehouse.rebuild_silver(force=True)
    return warehouse.silver()


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality counts written with the silver build."""
    return warehouse_tables(spark, source_dir).warehouse.quality_report()


def invalid_value_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_ops.invalid_value_reasons(warehouse_tables(spark, source_dir).silver)


def silver_dropped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table of bronze records that never reached silver."""
    return warehouse_tables(spark, source_dir).warehouse.dropped_records()


def product_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_ops.product_name_conflicts(warehouse_tables(spark, source_dir).silver)


def duplicate_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_ops.duplicate_row_ids(warehouse_tables(spark, source_dir).silver)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values per raw field over every record of every load."""
    return profile.column_profile(tables.order_lines(spark, source_dir))


def column_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields' profile after every load, with estimated distinct values."""
    profiles = ProfileHistory(spark, warehouse_root(spark, source_dir))
    profiles.apply(tables.order_lines(spark, source_dir))
    return profiles.history()


# --- gold -------------------------------------------------------------------


def _star(spark: SparkSession, source_dir: str) -> star_ops.Star:
    return warehouse_tables(spark, source_dir).star


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_product


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_location


def dim_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_ship_mode


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_date


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_sales


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every key, not-null and foreign-key constraint of silver and gold."""
    return warehouse_tables(spark, source_dir).gold.checks


def gold_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.gold_row_counts(_star(spark, source_dir))


def fact_join_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.fact_join_losses(warehouse_tables(spark, source_dir).silver)


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.customer_attribute_conflicts(_star(spark, source_dir).dim_customer)


def product_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.product_attribute_conflicts(_star(spark, source_dir).dim_product)


def repaired_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of a star that breaks no constraint: conflicts settled, unusable rows quarantined."""
    t = warehouse_tables(spark, source_dir)
    repaired = RepairedStar(spark, t.warehouse.root)
    return star_ops.star_rows(repaired.build(t.silver, t.warehouse.silver_source()).star)


def gold_published_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The partner feed's star as last published, with the newest load in it."""
    published = PublishedStar(spark, f"{warehouse_root(spark, source_dir)}/partner")
    published.apply(tables.partner_lines(spark, source_dir))
    return published.rows()


# --- KPI views and reports ----------------------------------------------------


def monthly_sales_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly KPI view, also registered as the temporary view ``vw_monthly_sales_kpi``."""
    s = _star(spark, source_dir)
    view = kpis.monthly_sales_kpi(s.fact_sales, s.dim_date)
    view.createOrReplaceTempView("vw_monthly_sales_kpi")
    return view


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer view, also registered as the temporary view ``vw_customer_profitability``."""
    s = _star(spark, source_dir)
    view = kpis.customer_profitability(s.fact_sales, s.dim_customer)
    view.createOrReplaceTempView("vw_customer_profitability")
    return view


def sales_kpis_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return kpis.sales_kpis_by_period(
        s.fact_sales, s.dim_date, tables.period_requests(spark, source_dir)
    )


def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return kpis.top_products_by_profit(
        s.fact_sales, s.dim_product, tables.top_n_requests(spark, source_dir)
    )


# --- analytic queries -------------------------------------------------------


def category_profit_health(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.category_profit_health(s.fact_sales, s.dim_product)


def worst_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.worst_subcategories(s.fact_sales, s.dim_product)


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.segment_performance(s.fact_sales, s.dim_customer)


def high_sales_low_profit_states(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.high_sales_low_profit_states(s.fact_sales, s.dim_location)


def above_average_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.above_average_products(s.fact_sales, s.dim_product)


def above_average_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.above_average_categories(s.fact_sales, s.dim_product)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.top_products_per_category(s.fact_sales, s.dim_product)


def best_margin_product_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.best_margin_product_per_category(s.fact_sales, s.dim_product)


def discount_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.discount_bands(_star(spark, source_dir).fact_sales)


def discount_profit_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.discount_profit_correlation(_star(spark, source_dir).fact_sales)


def heavy_discount_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.heavy_discount_loss(_star(spark, source_dir).fact_sales)


def above_average_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.above_average_segments(s.fact_sales, s.dim_customer)


def repeat_vs_one_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_vs_one_time(_star(spark, source_dir).fact_sales)


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_customer_share(_star(spark, source_dir).fact_sales)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers(customer_profitability(spark, source_dir))


def top_customers_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_by_sales(customer_profitability(spark, source_dir))


def above_average_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.above_average_customers(s.fact_sales, s.dim_customer)


def ship_mode_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.ship_mode_performance(s.fact_sales, s.dim_ship_mode)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.monthly_trend(s.fact_sales, s.dim_date)


def yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.yearly_growth(s.fact_sales, s.dim_date)


def state_sales_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.state_sales_gap(s.fact_sales, s.dim_location)


def top_states_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.top_states_sales_share(s.fact_sales, s.dim_location)


def quarterly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.quarterly_trend(s.fact_sales, s.dim_date)


# Reports whose TotalSales covers only fact rows with an order date.
DATED_REPORTS = {"monthly_sales_kpi", "quarterly_trend", "yearly_growth"}


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the sales totals of the main reports add up to the fact table's sales."""
    s = _star(spark, source_dir)
    fact = s.fact_sales
    reports = {
        "monthly_sales_kpi": kpis.monthly_sales_kpi(fact, s.dim_date),
        "quarterly_trend": analytics.quarterly_trend(fact, s.dim_date),
        "yearly_growth": analytics.yearly_growth(fact, s.dim_date),
        "customer_profitability": kpis.customer_profitability(fact, s.dim_customer),
        "category_profit_health": analytics.category_profit_health(fact, s.dim_product),
        "discount_bands": analytics.discount_bands(fact),
        "state_sales_gap": analytics.state_sales_gap(fact, s.dim_location),
    }
    return analytics.report_reconciliation(fact, reports, DATED_REPORTS)


# --- CSV staging ----------------------------------------------------------------


def _staging_root(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse_root(spark, source_dir)}/staging"


def stage_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the CSV files that hold no bad record; rejected files are reported beside them."""
    staged, _ = staging.stage_strict(
        spark, tables.csv_lines(spark, source_dir), f"{_staging_root(spark, source_dir)}/strict"
    )
    return staged


def csv_bad_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bad CSV record with its reason; the good records of every file are staged beside them."""
    _, quarantine = staging.stage_tolerant(
        spark, tables.csv_lines(spark, source_dir), f"{_staging_root(spark, source_dir)}/tolerant"
    )
    return quarantine


# --- approximate aggregates and identity ----------------------------------------


def approx_monthly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.approx_monthly_distinct_orders(s.fact_sales, s.dim_date)


def approx_segment_sale_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return analytics.approx_segment_sale_quantiles(s.fact_sales, s.dim_customer)


def product_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids grouped into components linked by shared product names."""
    return identity.product_identity_clusters(warehouse_tables(spark, source_dir).silver)


# --- end-to-end runs ------------------------------------------------------------------


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the gold tables after applying every load and rebuilding silver and gold."""
    return star_ops.gold_row_counts(_star(spark, source_dir))


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the newest gold build and whether it passed the constraint gate."""
    return build_summary(warehouse_tables(spark, source_dir).gold)


def report_suite_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all 22 KPI and analytic reports from one star, each to its own folder."""
    t = warehouse_tables(spark, source_dir)
    out = f"{t.warehouse.root}/reports"
    return reports.publish_reports(
        spark,
        t.star,
        tables.period_requests(spark, source_dir),
        tables.top_n_requests(spark, source_dir),
        out,
    )


def report_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared and written type of every column of the published reports, which are published first if need be."""
    out = f"{warehouse_tables(spark, source_dir).warehouse.root}/reports"
    if reports.published_run(spark, out) is None:
        report_suite_publish(spark, source_dir)
    rows = reports.column_agreement(spark, reports.published_run(spark, out))
    return spark.createDataFrame(rows, "Report string, ColumnName string, DeclaredType string, WrittenType string, Agrees boolean")


def restated_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and profit as reported, and as they would be had re-sent corrections counted.

    The restated silver takes the last record sent for each row id, also those that bronze
    skipped. It is a table of its own; bronze and the published tables stay as they are.
    """
    t = warehouse_tables(spark, source_dir)
    path = f"{t.warehouse.root}/restated_silver/{new_id()}"
    silver_ops.silver_sales(tables.order_lines(spark, source_dir), keep=t.warehouse.keep).write.parquet(path)
    restated = star_ops.build_star(spark.read.parquet(path), t.warehouse.keep)
    return load_history.restated_monthly_sales(
        kpis.monthly_sales_kpi(t.star.fact_sales, t.star.dim_date),
        kpis.monthly_sales_kpi(restated.fact_sales, restated.dim_date),
    )


# --- behaviour ----------------------------------------------------------------


def yearly_profit_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's change in profit per sub-category, split into a sales and a margin effect."""
    st = _star(spark, source_dir)
    return behaviour.yearly_profit_bridge(st.fact_sales, st.dim_date, st.dim_product)


def customer_first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention and sales of customers by the month of their first order."""
    st = _star(spark, source_dir)
    return behaviour.customer_first_order_cohorts(st.fact_sales, st.dim_date)


def active_customer_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day, customers who bought within a year, and those won, won back and lost."""
    st = _star(spark, source_dir)
    return behaviour.active_customer_flow(st.fact_sales, st.dim_date)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    st = _star(spark, source_dir)
    return behaviour.products_bought_together(st.fact_sales, st.dim_product)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by sales and sorted into classes A, B and C by their share."""
    st = _star(spark, source_dir)
    return behaviour.product_abc_classes(st.fact_sales, st.dim_product)
