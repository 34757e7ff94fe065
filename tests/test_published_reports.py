"""Reports as published, and months as restated by re-sent corrections."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from retailhouse import jobs
from retailhouse.operators.warehouse_sql import MONTHLY_SALES_KPI, WAREHOUSE_CHAIN
from retailhouse.plans import reports


def test_reports_keep_their_declared_columns(spark, data_dir, monkeypatch):
    folder = str(data_dir / "odd")
    published = {r.Report: r.Rows for r in jobs.report_suite_publish(spark, folder).collect()}
    found = jobs.report_schema_check(spark, folder).collect()
    assert {r.Report for r in found} == set(published) == set(reports.REPORT_COLUMNS) and all(r.Agrees for r in found)
    out = f"{jobs.warehouse_tables(spark, folder).warehouse.root}/reports"
    assert reports.current_report(spark, out, "discount_bands").count() == published["discount_bands"]

    before = reports.published_run(spark, out)
    monkeypatch.setattr(reports, "REPORT_COLUMNS", {"discount_bands": "discountBand string, LineCount int"})
    rows = {r.ColumnName: (r.DeclaredType, r.WrittenType, r.Agrees) for r in jobs.report_schema_check(spark, folder).collect()}
    assert rows["discountBand"] == ("string", None, False) and rows["DiscountBand"] == (None, "string", False) and rows["LineCount"] == ("int", "bigint", False)
    with pytest.raises(TypeError, match="discount_bands, column discountBand"):
        jobs.report_suite_publish(spark, folder)
    assert reports.published_run(spark, out) == before


def test_restated_months_equal_two_sql_runs(spark, data_dir):
    folder = data_dir / "sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{folder}/order_lines.parquet')")
    # without its filter, the first step of the chain keeps every record that was sent
    first_wins = "WHERE row_id IS NULL OR load_id = first_load"
    assert first_wins in WAREHOUSE_CHAIN
    reported, restated = (
        {(r[0], r[1]): (r[4], r[5]) for r in con.execute(f"{chain}\n{MONTHLY_SALES_KPI}").fetchall()}
        for chain in (WAREHOUSE_CHAIN, WAREHOUSE_CHAIN.replace(first_wins, "")))
    found = {(r.YearNumber, r.MonthNumber): tuple(r)[2:] for r in jobs.restated_monthly_sales(spark, str(folder)).collect()}
    assert found.keys() == reported.keys() | restated.keys() and reported != restated
    for month, row in found.items():
        (sales, profit), (new_sales, new_profit) = (side.get(month, (None, None)) for side in (reported, restated))
        zero = Decimal(0)
        assert row == (sales, new_sales, (new_sales or zero) - (sales or zero), profit, new_profit, (new_profit or zero) - (profit or zero))
