"""Whole records stay where they are when only a few ids need a second look."""

from __future__ import annotations

import tempfile

from retailhouse.operators import bronze, repair, silver, star
from retailhouse.plans.store import side_tables
from tests.compare import assert_same_rows
from tests.records import order_lines, record


def _keep():
    return side_tables(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _joins_by_shuffle(table) -> int:
    return table._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def _lines(spark):
    return order_lines(spark, [
        record(1, 1, row_id="1"), record(1, 2, row_id="1", sales="11"), record(2, 1, row_id="1", sales="12"),
        record(1, 3, row_id=" "), record(2, 2, row_id=" "), record(1, 4, row_id=None), record(2, 3, row_id=None),
        record(2, 4, row_id="2", order_date="1/9/2016", product_name=None), record(2, 5, row_id="3", customer_name="Other"),
        record(2, 6, row_id="4", product_id="P-2", product_name=None), record(2, 7, row_id="5", product_id=None),
        record(2, 8, row_id="6", product_id="P-2", product_name="Lamp"), record(2, 9, row_id="06", segment=None),
    ])


def test_a_build_joins_without_a_shuffle(spark):
    lines, keep = _lines(spark), _keep()
    landed = bronze.landed_records(lines, keep=keep)
    assert _joins_by_shuffle(landed) == 0
    assert {(r.load_id, r.line_no) for r in landed.collect()} == {
        (1, 1), (1, 2), (1, 3), (1, 4), *((2, n) for n in range(3, 10))
    }
    rows = silver.silver_sales(landed, keep=keep)
    assert _joins_by_shuffle(rows) == 0
    names = {(r.RowID, r.LineNo): (r.ProductName, r.CanonicalProductName) for r in rows.collect()}
    own = 'Desk, 48" oak'
    assert names == {
        (1, 2): (own, None), (2, 4): (None, None), (3, 5): (own, None), (4, 6): (None, "Lamp"),
        (5, 7): (own, None), (6, 8): ("Lamp", "Lamp"), (6, 9): (own, None),
    }
    dims = star.dimensions(rows)
    fact = star.fact_sales(rows, dims["dim_customer"], dims["dim_product"], keep)
    assert _joins_by_shuffle(fact) == 0
    assert_same_rows(fact.collect(), star.build_star(silver.silver_sales(landed)).fact_sales.collect())


def test_flags_and_names_of_a_restated_table_need_no_shuffle_of_rows(spark):
    flagged = silver.flagged_records(_lines(spark), keep=_keep())
    assert _joins_by_shuffle(flagged) == 0
    whole = silver.flag_quality(silver.clean_types(bronze.latest_records(_lines(spark))), silver.agreed_names(_lines(spark)))
    assert_same_rows(flagged.collect(), whole.collect())


def test_only_records_of_ids_in_question_are_sorted(spark):
    counted, keep = [], _keep()

    def noted(table):
        counted.append(table)
        return keep(table)

    newest = bronze.repeated_ids(_lines(spark), noted).collect()
    assert {(r.row_id, tuple(r.newest)) for r in newest} == {("1", (2, 1))}
    typed = silver.clean_types(bronze.latest_records(keep(_lines(spark).where("row_id <> '1'"))))
    names = silver.disputed_names(typed, noted).collect()
    assert {tuple(r) for r in names} == {("P-1", None), ("P-2", "Lamp")}
    assert len(counted) == 2
    assert "SortAggregate" not in counted[0]._jdf.queryExecution().executedPlan().toString()


def test_repair_joins_without_a_shuffle(spark):
    keep = _keep()
    judged = repair.judged_rows(keep(silver.silver_sales(_lines(spark))), keep)
    assert _joins_by_shuffle(judged) == 0
    settled = repair.settled_rows(judged.where("Reason is null").drop("Reason"), keep)
    assert _joins_by_shuffle(settled) == 0
    # row 6 is the newest; its later copy has no segment
    assert {(r.RowID, r.CustomerName, r.Segment) for r in settled.collect()} == {(n, "Sam Lee", None) for n in (1, 3, 4, 6)}
