"""Star schema and report semantics on small made-up loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailhouse.operators import analytics, bronze, silver, star
from tests.records import order_lines, record


def _star(spark, records):
    s = silver.silver_sales(bronze.landed_records(order_lines(spark, records)))
    return s, star.build_star(s)


def test_calendar_and_bands_of_the_base_record(spark):
    _, st = _star(spark, [record(1, 1)])
    d = st.dim_date.first()
    assert (d.DateKey, d.DayName, d.MonthName, d.IsWeekend, d.QuarterNumber) == (
        20160103, "Sunday", "January", True, 1)
    health = analytics.category_profit_health(st.fact_sales, st.dim_product).first()
    assert health.ProfitHealth == "Healthy margin"
    band = analytics.discount_bands(st.fact_sales).first()
    assert band.DiscountBand == "Light (up to 20%)"


def test_conflicting_segments_duplicate_fact_rows_and_fail_the_gate(spark):
    s, st = _star(spark, [
        record(1, 1, row_id="1", segment="Retail"),
        record(1, 2, row_id="2", segment="retail", order_id="O-2"),
    ])
    assert st.dim_customer.count() == 2
    assert st.fact_sales.count() == 4
    checks = {(r.TableName, r.ConstraintName): r.Violations for r in star.check_constraints(s, st).collect()}
    assert checks[("dim_customer", "uq_customerid")] == 2
    assert checks[("fact_sales", "pk_rowid")] == 4
    assert checks[("fact_sales", "fk_customer")] == 0
    conflicts = star.customer_attribute_conflicts(st.dim_customer).first()
    assert (conflicts.Variants, conflicts.Names, conflicts.Segments) == (2, 1, 2)


def test_missing_city_keeps_location_but_drops_fact(spark):
    s, st = _star(spark, [record(1, 1, city="")])
    assert st.dim_location.count() == 1 and st.fact_sales.count() == 0
    assert star.fact_join_losses(s).first().Reason == "no location"


def test_null_order_date_stays_in_fact_and_is_reported(spark):
    s, st = _star(spark, [record(1, 1, order_date="soon")])
    assert st.fact_sales.first().DateKey is None
    checks = {(r.TableName, r.ConstraintName): r.Violations for r in star.check_constraints(s, st).collect()}
    assert checks[("fact_sales", "nn_datekey")] == 1


def test_yearly_growth_skips_missing_years_and_state_gap(spark):
    _, st = _star(spark, [
        record(1, 1, row_id="1", order_date="1/3/2014", ship_date="1/3/2014", sales="100", state="A"),
        record(1, 2, row_id="2", order_date="1/3/2016", ship_date="1/3/2016", sales="60", state="B"),
    ])
    years = analytics.yearly_growth(st.fact_sales, st.dim_date).collect()
    assert [(r.YearNumber, r.PriorYearSales) for r in years] == [(2014, None), (2016, Decimal("100.0000"))]
    gap = analytics.state_sales_gap(st.fact_sales, st.dim_location).collect()
    assert gap[1].NextHighestState == Decimal("100.0000") and gap[1].GapToNextHighest == Decimal("-40.0000")


def test_discount_band_edges(spark):
    _, st = _star(spark, [
        record(1, 1, row_id="1", discount="0.50"),
        record(1, 2, row_id="2", discount=""),
        record(1, 3, row_id="3", discount="0"),
    ])
    bands = {r.DiscountBand: r.LineCount for r in analytics.discount_bands(st.fact_sales).collect()}
    assert bands == {"Moderate (21-50%)": 1, "Heavy (over 50%)": 1, "No discount": 1}
