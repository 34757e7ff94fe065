"""Each job against the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from retailhouse import jobs
from retailhouse.operators.warehouse_sql import SQL_QUERIES, duckdb_statement
from tests.compare import assert_same_rows

SOURCE_TABLES = ["order_lines", "csv_lines", "period_requests", "top_n_requests"]

# Queries whose row order is part of the result.
ORDERED = {
    "monthly_trend", "quarterly_trend", "yearly_growth", "category_profit_health",
    "worst_subcategories", "segment_performance", "high_sales_low_profit_states",
    "above_average_products", "above_average_categories", "top_products_per_category",
    "best_margin_product_per_category", "discount_bands", "top_customers",
    "top_customers_by_sales", "ship_mode_performance", "state_sales_gap",
}

NAMES = sorted(n for n in SQL_QUERIES if hasattr(jobs, n))


def _duckdb(folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, data_dir, folder, name):
    source = str(data_dir / folder)
    actual = getattr(jobs, name)(spark, source).collect()
    con = _duckdb(source)
    expected = con.execute(duckdb_statement(name)).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
