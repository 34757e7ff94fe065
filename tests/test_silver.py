"""Bronze and silver semantics on small made-up loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailhouse.operators import bronze, silver
from tests.records import order_lines, record


def _silver(spark, records):
    return silver.silver_sales(bronze.landed_records(order_lines(spark, records)))


def test_unchanged_record_is_clean(spark):
    row = _silver(spark, [record(1, 1)]).first()
    assert row.ProductName == 'Desk, 48" oak'
    assert row.OrderDate == dt.date(2016, 1, 3)
    assert row.Sales == Decimal("100.0000") and row.Discount == Decimal("0.20")
    assert not row.HasInvalidValue and not row.HasNameMismatch


def test_first_load_wins_and_duplicates_within_a_load_land(spark):
    lines = order_lines(spark, [
        record(1, 1, row_id="5", sales="10"),
        record(1, 2, row_id="5", sales="11"),
        record(2, 1, row_id="5", sales="99"),
        record(1, 3, row_id=None),
        record(2, 2, row_id=None),
        record(2, 3, row_id="6"),
        record(3, 1, row_id="6"),
    ])
    landed = bronze.landed_records(lines)
    got = sorted((r.load_id, r.line_no) for r in landed.collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3)]
    latest = {r.row_id: r.sales for r in bronze.latest_records(landed).collect()}
    assert latest["5"] == "11" and set(latest) == {"5", "6"}
    s = silver.silver_sales(landed)
    assert s.count() == 2
    assert {r.Sales for r in s.where(F.col("RowID") == 5).collect()} == {Decimal("11.0000")}


def test_stored_bronze_blocks_resent_rows(spark):
    first = bronze.landed_records(order_lines(spark, [record(1, 1, row_id="5")]))
    again = bronze.landed_records(
        order_lines(spark, [record(2, 1, row_id="5"), record(2, 2, row_id="8")]), first
    )
    assert [r.row_id for r in again.collect()] == ["8"]


def test_parsing_is_strict(spark):
    cases = [
        ("sales", "$12.50", "Sales", None),
        ("sales", "1,204.10", "Sales", None),
        ("sales", "1.5E+02", "Sales", None),
        ("sales", "(12.40)", "Sales", None),
        ("sales", "n/a", "Sales", None),
        ("sales", " 12.34565 ", "Sales", Decimal("12.3457")),
        ("sales", "-1", "Sales", Decimal("-1.0000")),
        ("discount", "0.125", "Discount", Decimal("0.13")),
        ("discount", "20%", "Discount", None),
        ("quantity", "3.0", "Quantity", None),
        ("quantity", "two", "Quantity", None),
        ("quantity", "+3", "Quantity", 3),
        ("quantity", "7\r", "Quantity", None),
        ("order_date", "2021-13-45", "OrderDate", None),
        ("order_date", "31/12/2022", "OrderDate", None),
        ("order_date", "00/00/0000", "OrderDate", None),
        ("order_date", "2/29/2020", "OrderDate", dt.date(2020, 2, 29)),
        ("order_date", "2/29/2021", "OrderDate", None),
        ("order_date", "20210203", "OrderDate", dt.date(2021, 2, 3)),
        ("order_date", "2021-02-03", "OrderDate", dt.date(2021, 2, 3)),
        ("order_date", "soon", "OrderDate", None),
    ]
    records = [record(1, i + 1, row_id=str(i + 1), **{raw: text}) for i, (raw, text, _, _) in enumerate(cases)]
    typed = {r.RowID: r for r in silver.clean_types(order_lines(spark, records)).collect()}
    for i, (_, text, col, expected) in enumerate(cases):
        assert getattr(typed[i + 1], col) == expected, (text, col)


def test_row_ids_that_do_not_parse_leave_silver(spark):
    s = _silver(spark, [
        record(1, 1, row_id="abc"), record(1, 2, row_id=" "), record(1, 3, row_id="7"),
        record(1, 4, row_id="07"),
    ])
    assert sorted(r.RowID for r in s.collect()) == [7, 7]
    assert silver.duplicate_row_ids(s).collect()[0].Rows == 2


def test_validity_rules(spark):
    invalid = [dict(quantity="0"), dict(discount="-0.01"), dict(discount="1.01"), dict(sales="-1"),
               dict(ship_date="1/2/2016")]
    valid = [dict(discount="0"), dict(discount="1"), dict(sales="0"), dict(profit="-5"),
             dict(ship_date="1/3/2016"), dict(sales="n/a"), dict(order_date="soon")]
    records = [record(1, i + 1, row_id=str(i + 1), product_id=f"P-{i}", **f)
               for i, f in enumerate(invalid + valid)]
    flags = {r.RowID: r.HasInvalidValue for r in _silver(spark, records).collect()}
    assert [flags[i + 1] for i in range(len(invalid))] == [True] * len(invalid)
    assert [flags[len(invalid) + i + 1] for i in range(len(valid))] == [False] * len(valid)
    reasons = {r.Rule: r.Rows for r in silver.invalid_value_reasons(_silver(spark, records)).collect()}
    assert reasons == {"quantity not positive": 1, "discount below zero": 1,
                       "discount above one": 1, "negative sales": 1, "shipped before ordered": 1}


def test_later_order_renames_product(spark):
    s = _silver(spark, [
        record(1, 1, row_id="1", order_date="1/3/2016", product_name="Old"),
        record(1, 2, row_id="2", order_date="2/3/2016", product_name="New", quantity="0"),
    ])
    rows = {r.RowID: r for r in s.collect()}
    assert rows[1].CanonicalProductName == "New" and rows[1].HasNameMismatch
    assert rows[2].HasInvalidValue and not rows[2].HasNameMismatch


def test_canonical_ties_go_to_highest_row_id_and_null_date_ranks_lowest(spark):
    typed = silver.clean_types(order_lines(spark, [
        record(1, 1, row_id="1", order_date="1/3/2016", product_name="A"),
        record(1, 2, row_id="2", order_date="1/3/2016", product_name="B"),
        record(1, 3, row_id="3", order_date="soon", product_name="C"),
    ]))
    assert silver.canonical_product_names(typed).first().CanonicalProductName == "B"


def test_quality_report_on_empty_silver(spark):
    empty = _silver(spark, [record(1, 1, row_id="x")])
    row = silver.quality_report(empty).first()
    assert (row.TotalRows, row.InvalidValueRows, row.NameMismatchRows) == (0, None, None)


def test_dropped_records_reasons(spark):
    lines = bronze.landed_records(order_lines(spark, [
        record(1, 1, row_id=None), record(1, 2, row_id="abc"),
        record(1, 3, row_id="5"), record(1, 4, row_id="5"),
    ]))
    got = {(r.line_no, r.Reason) for r in silver.silver_dropped_records(lines).collect()}
    assert got == {(1, "no row id"), (2, "row id not an integer"), (3, "superseded")}


def test_names_are_agreed_from_the_naming_fields_alone(spark):
    landed = bronze.landed_records(order_lines(spark, [
        record(1, 1, row_id="1", product_name="Old"),
        record(1, 2, row_id="1", order_date="1/2/2016", product_name="Corrected"),
        record(1, 3, row_id="x", order_date="2/1/2016", product_id="P-2", product_name=" Lamp "),
    ]))
    names = {r.ProductID: r.CanonicalProductName for r in silver.agreed_names(landed).collect()}
    assert names == {"P-1": "Corrected", "P-2": "Lamp"}
    plan = silver.silver_sales(landed)._jdf.queryExecution().optimizedPlan().toString()
    whole = [line for line in plan.splitlines() if "Aggregate [row_id" in line and "customer_name" in line]
    assert len(whole) == 1, "whole records are shuffled once"
