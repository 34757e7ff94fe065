"""Load history, profit bridge, cohorts and baskets against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailhouse.operators import behaviour, bronze, load_history, silver, star
from tests.records import order_lines, record


def _star(spark, records):
    return star.build_star(silver.silver_sales(bronze.landed_records(order_lines(spark, records))))


def _line(n: int, date: str, **fields) -> tuple:
    return record(1, n, row_id=str(n), order_date=date, ship_date=date, **fields)


def test_lateness_counts_calendar_months(spark):
    # load 60 arrives on 2016-03-01
    lines = [record(60, n, order_date=d) for n, d in enumerate(["2/1/2016", "1/31/2016", "1/1/2015", "3/1/2015", "soon", None, "2/1/2016"])]
    found = [tuple(r) for r in load_history.load_lateness(order_lines(spark, lines)).collect()]
    assert found == [(60, 7, 2, 3, 1)]


def test_only_changed_copies_of_later_loads_are_ignored_corrections(spark):
    lines = order_lines(spark, [
        record(1, 1), record(1, 2, sales="90"), record(2, 1, sales="95.5", city=None), record(2, 2, sales="90"),
        record(3, 1, sales="n/a"), record(1, 3, row_id="#N/A"), record(2, 3, row_id="#N/A", city="x"), record(2, 4, row_id=None),
    ])
    found = sorted(tuple(r) for r in load_history.ignored_corrections(lines, bronze.landed_records(lines)).collect())
    assert found == [(2, 1, "1", 1, 2, 2, Decimal("5.5000")), (3, 1, "1", 1, 2, 1, None)]


def test_profit_bridge_skips_missing_years_and_covers_ended_products(spark):
    st = _star(spark, [
        _line(1, "1/3/2016", sales="100", profit="10"),
        _line(2, "1/3/2018", sales="150", profit="30"),
        _line(3, "1/3/2018", sales="20", profit="-5", product_id="P-2", sub_category=None),
    ])
    found = {r.SubCategory: tuple(r)[3:] for r in behaviour.yearly_profit_bridge(st.fact_sales, st.dim_date, st.dim_product).where("YearNumber = 2018").collect()}
    assert found == {"Desks": (Decimal(20), 5.0, 15.0), None: (Decimal(-5), -5.0, 0.0)}
    ended = _star(spark, [_line(1, "1/3/2016", sales="100", profit="10"), _line(2, "1/3/2017", product_id="P-2", sub_category="Lamps")])
    rows = {r.SubCategory: r for r in behaviour.yearly_profit_bridge(ended.fact_sales, ended.dim_date, ended.dim_product).collect()}
    assert set(rows) == {"Desks", "Lamps"} and rows["Desks"].SalesEffect == -10.0 and rows["Desks"].MarginEffect == 0.0


def test_cohorts_follow_customers_from_their_first_month(spark):
    st = _star(spark, [
        _line(1, "11/30/2016", sales="1"), _line(2, "11/1/2016", sales="2", customer_id="C-2"),
        _line(3, "1/5/2017", sales="4"), _line(4, "1/6/2017", sales="8"), _line(5, "1/6/2017", sales="16", customer_id="C-3"), _line(6, "soon"),
    ])
    found = sorted(tuple(r) for r in behaviour.customer_first_order_cohorts(st.fact_sales, st.dim_date).collect())
    assert found == [
        (dt.date(2016, 11, 1), 0, 2, 2, 1.0, Decimal(3)), (dt.date(2016, 11, 1), 2, 2, 1, 0.5, Decimal(12)),
        (dt.date(2017, 1, 1), 0, 1, 1, 1.0, Decimal(16)),
    ]


def test_baskets_count_a_product_once_per_order(spark):
    bought = [("O-1", "P-1"), ("O-1", "P-2"), ("O-1", "P-2"), ("O-2", "P-2"), ("O-2", "P-1"), ("O-3", "P-1"), ("O-4", "P-3"), (None, "P-1"), (None, "P-3")]
    st = _star(spark, [_line(n, "1/3/2016", order_id=o, product_id=p) for n, (o, p) in enumerate(bought)])
    found = [tuple(r) for r in behaviour.products_bought_together(st.fact_sales, st.dim_product).collect()]
    assert found == [("P-1", "P-2", 2, 3, 2, 2 * 4 / 6)]
