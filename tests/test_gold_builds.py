"""Publishing stars: repaired from dirty rows, and load by load with a gate."""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from retailhouse.operators import bronze, silver, star
from retailhouse.operators.warehouse_sql import CHECK_CONSTRAINTS, PUBLISHED_STAR_ROWS, over_warehouse
from retailhouse.plans.published_star import PublishedStar, constrained_keys, first_breaks
from retailhouse.plans.repaired_star import RepairedStar
from retailhouse.sources import tables
from tests.compare import assert_same_rows
from tests.records import order_lines, record


@pytest.fixture
def root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_repair_settles_conflicts_and_quarantines_the_rest(spark, root):
    lines = [
        record(1, 1, row_id="1", segment="retail", order_date="1/2/2016", ship_date="1/9/2016"),
        record(1, 2, row_id="2", segment="Retail", sub_category=None),
        record(1, 3, row_id="3", segment="Wholesale", sub_category="Lamps", order_date="1/2/2016"),
        record(1, 4, row_id="02", customer_name=None, segment=None),
        record(1, 5, row_id="4", city=""), record(1, 6, row_id="5", order_id=None, city=None), record(1, 7, row_id="6", order_date="soon"),
        record(1, 8, row_id="7", quantity="0"),
    ]
    clean = silver.silver_sales(bronze.landed_records(order_lines(spark, lines)))
    repaired = RepairedStar(spark, root)
    build = repaired.build(clean, "first")
    assert build.published and build.violations == 0
    rows = {r.RowID: (r.CustomerName, r.Segment, r.SubCategory) for r in star.star_rows(build.star).collect()}
    # row id 2 came again on the latest order, without a name or segment
    assert rows == {1: (None, None, "Desks"), 2: (None, None, "Desks"), 3: (None, None, "Desks")}
    assert {(r.LineNo, r.Reason) for r in repaired.quarantine().collect()} == {
        (2, "row id loaded again later"), (5, "incomplete location"), (6, "no order number"), (7, "no order date")}
    assert repaired.build(clean, "first").build_id == build.build_id


# Made-up records that share no conflict, and one record for each way to break a constraint.
SOUND = [
    record(1, 1), record(1, 2, row_id="2", product_name="Old desk", order_date="1/2/2016"),
    record(2, 1, row_id="3", product_name="New desk", order_date="2/1/2016", ship_date="2/3/2016"), record(2, 2, segment="ignored, as row 1 is known"),
    record(3, 1, row_id="4", category="Toys", quantity="0"), record(3, 2, row_id="5", order_id=None, customer_id=None),
    record(3, 3, row_id="x", segment="none"), record(3, 4, row_id=None, segment="none"), record(3, 5, row_id="6", product_id=None, category=None),
]
BREAKS = {
    "unique row id": record(4, 1, row_id="01"),
    "one customer per id": record(5, 1, row_id="9", customer_name=None),
    "one product per id": record(6, 1, row_id="10", category="Toys"),
    "order number present": record(7, 1, row_id="11", order_id=" "),
    "order date present": record(8, 1, row_id="12", order_date="soon", ship_date="soon"),
}


def test_each_constraint_is_broken_by_its_own_load(spark):
    landed = bronze.landed_records(order_lines(spark, [*SOUND, *BREAKS.values(), record(9, 1, row_id="012")]))
    keys = constrained_keys(silver.clean_types(bronze.latest_records(landed)))
    assert {r.Constraint: r.LoadId for r in first_breaks(keys).collect()} == dict(zip(BREAKS, range(4, 9), strict=True))


def test_readers_stay_on_the_last_star_that_passes(spark, root):
    PublishedStar(spark, root).apply(order_lines(spark, SOUND[:2]))
    published = PublishedStar(spark, root)
    published.apply(order_lines(spark, [*SOUND, BREAKS["one product per id"]]))
    published.apply(order_lines(spark, [*SOUND, BREAKS["one product per id"], record(7, 1, row_id="30")]))
    assert [(r.load_id, r.passed, r.broken) for r in published.gate.rows()] == [
        (1, True, None), (2, True, None), (3, True, None), (6, False, "one product per id"), (7, False, "one product per id")]
    clean = silver.silver_sales(bronze.landed_records(order_lines(spark, SOUND)))
    assert_same_rows(PublishedStar(spark, root).rows().collect(), [(3, *r) for r in star.star_rows(star.build_star(clean)).collect()])


def test_nothing_is_published_before_a_load_passes(spark, root):
    published = PublishedStar(spark, root)
    published.apply(order_lines(spark, [record(1, 1, order_id=None)]))
    assert published.rows().isEmpty() and published.rows().columns == ["BuildId", *star.STAR_ROW_COLUMNS]


def test_partner_star_is_the_last_that_passes_in_sql(spark, data_dir, root):
    folder = "sf0.01"
    published = PublishedStar(spark, root)
    published.apply(tables.partner_lines(spark, str(data_dir / folder)))
    rows = published.rows().collect()
    passed = [r.load_id for r in published.gate.rows() if r.passed]
    broken = [r.load_id for r in published.gate.rows() if not r.passed]
    assert {r.BuildId for r in rows} <= {max(passed, default=None)}

    def run(select: str, upto: int) -> list[tuple]:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{data_dir / folder}/partner_lines.parquet') WHERE load_id <= {upto}")
        return con.execute(over_warehouse(select)).fetchall()

    violations = f"SELECT sum(Violations) FROM ({CHECK_CONSTRAINTS})"
    if passed:
        assert run(violations, max(passed)) == [(0,)]
        assert_same_rows([tuple(r)[1:] for r in rows], run(PUBLISHED_STAR_ROWS, max(passed)))
    if broken:
        assert run(violations, min(broken))[0][0] > 0


def test_constraints_compare_whole_numbers_as_numbers(spark):
    clean = silver.silver_sales(order_lines(spark, [record(1, 1), record(1, 2, row_id="01", customer_name="Other")]))
    built = star.build_star(clean)
    values = star._constrained_values("fact_sales", built.fact_sales)
    assert dict(values.dtypes)["Key"] == "bigint"
    broken = {(r.TableName, r.ConstraintName): r.Violations for r in star.check_constraints(clean, built).collect()}
    assert len(broken) == len(star.CONSTRAINTS)
    # both rows have the id 1, and each matches both rows of its customer
    assert {k: n for k, n in broken.items() if n} == {
        ("silver_sales", "pk_rowid"): 2, ("dim_customer", "uq_customerid"): 2, ("fact_sales", "pk_rowid"): 4
    }
