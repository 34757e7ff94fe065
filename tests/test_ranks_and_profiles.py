"""Ranking in ranges, orders counted in overlapping periods, and profiles kept load by load; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retailhouse.operators import behaviour, bronze, profile, silver, star
from retailhouse.plans.profile_history import ProfileHistory
from retailhouse.operators.ranking import with_ranks
from retailhouse.schemas import RAW_FIELDS
from tests.records import order_lines, record


def _star(spark, records):
    return star.build_star(silver.silver_sales(bronze.landed_records(order_lines(spark, records))))


def test_ranks_and_running_totals_equal_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, *range(50)])) for i in range(2000)]
    ranked = with_ranks(spark.createDataFrame(rows, "g string, id int, n int"), ["g"], [F.desc_nulls_last("n"), F.asc("id")], total="n")
    assert ranked.columns == ["g", "id", "n", "Rank", "Before"]
    found = {r.id: (r.Rank, r.Before) for r in ranked.collect()}
    expected = {}
    for group in ("a", "b", None):
        before = 0
        for rank, (_, i, n) in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (r[2] is None, -(r[2] or 0), r[1])), 1):
            expected[i] = (rank, before)
            before += n or 0
    assert found == expected
    assert with_ranks(spark.createDataFrame([], "g string, id int"), ["g"], [F.asc("id")]).isEmpty()


def test_abc_classes_follow_the_share_of_better_products(spark):
    sales = {"P-1": "80", "P-2": "15", "P-3": "3", "P-4": "2", "P-5": "n/a"}
    st = _star(spark, [record(1, n, row_id=str(n), product_id=p, sales=s) for n, (p, s) in enumerate(sales.items())])
    found = sorted(tuple(r) for r in behaviour.product_abc_classes(st.fact_sales, st.dim_product).collect())
    assert found == [("P-1", Decimal(80), 1, 0.8, "A"), ("P-2", Decimal(15), 2, 0.95, "B"), ("P-3", Decimal(3), 3, 0.98, "C"), ("P-4", Decimal(2), 4, 1.0, "C"), ("P-5", Decimal(0), 5, 1.0, "C")]


def test_profiles_add_up_load_by_load(spark):
    lines = [record(load, n, row_id=str(load * n), city=[None, " ", "x"][n % 3], segment="", state=None) for load in (1, 2, 5, 7) for n in range(1, 300)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for upto in (2, 2, 7):  # the second run finds nothing new
        ProfileHistory(spark, root).apply(order_lines(spark, [r for r in lines if r[-3] <= upto]))
    found = {(r.LoadId, r.ColumnName): tuple(r)[2:] for r in ProfileHistory(spark, root).history().collect()}
    assert len(found) == 4 * 21
    for (load, name), (records, nulls, blanks, distinct) in found.items():
        values = [r[RAW_FIELDS.index(name)] for r in lines if r[-3] <= load]
        assert (records, nulls, blanks) == (len(values), values.count(None), values.count(" ") + values.count(""))
        exact = len(set(values) - {None})
        assert abs(distinct - exact) <= 0.05 * exact


def test_whole_records_are_told_apart_by_digest(spark):
    lines = order_lines(spark, [
        record(1, 1, city="ab", state="c"), record(1, 2, city="a", state="bc"), record(2, 1, city="ab", state="c"),
        record(2, 2, city=None, state="c"), record(2, 3, city="", state="c"), record(2, 4, city="-", state="c"), record(3, 1, city=None, state="c"),
        record(3, 2, **dict.fromkeys(RAW_FIELDS)),
    ])
    assert lines.select(profile.record_digest().alias("digest")).where("length(digest) = 32").distinct().count() == 6
    whole = profile.column_profile(lines).where(F.col("ColumnName") == profile.RECORD_ROW).first()
    assert (whole.Nulls, whole.Blanks, whole.DistinctValues) == (1, 0, 6)
