"""Whole-table jobs over the test tables: identity clusters, estimates, runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from retailhouse import jobs
from retailhouse.operators import identity, star
from retailhouse.plans.warehouse import Warehouse
from retailhouse.sources import tables
from tests.records import order_lines, record


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    silver = jobs.warehouse_tables(spark, str(data_dir / folder)).silver
    rows = silver.select("ProductID", "ProductName").collect()
    ids = {r.ProductID for r in rows if r.ProductID is not None}
    pairs = [(("id", r.ProductID), ("name", r.ProductName)) for r in rows
             if r.ProductID is not None and r.ProductName is not None]
    find = _union_find(pairs)
    members = {}
    for i in ids:
        members.setdefault(find(("id", i)), []).append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.ProductID: (r.ClusterId, r.ClusterSize)
           for r in identity.product_identity_clusters(silver).collect()}
    assert got == expected


def test_estimates_within_stated_error(spark, data_dir):
    source = str(data_dir / "sf0.01")
    exact = {(r.YearNumber, r.MonthNumber): r.OrderCount
             for r in jobs.monthly_sales_kpi(spark, source).collect()}
    approx = {(r.YearNumber, r.MonthNumber): r.ApproxOrderCount
              for r in jobs.approx_monthly_distinct_orders(spark, source).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    fact = jobs.fact_sales(spark, source)
    cust = jobs.dim_customer(spark, source)
    lines = fact.join(cust, "CustomerKey").select("Segment", F.col("Sales").cast("double").alias("s"))
    by_segment = {}
    for r in lines.where(F.col("s").isNotNull()).collect():
        by_segment.setdefault(r.Segment, []).append(r.s)
    for r in jobs.approx_segment_sale_quantiles(spark, source).collect():
        values = sorted(by_segment.get(r.Segment, []))
        assert r.Lines == len(values)
        for q, est in ((0.5, r.MedianSales), (0.9, r.P90Sales)):
            exact_q = next(v for i, v in enumerate(values) if (i + 1) >= q * len(values))
            assert abs(est - exact_q) <= 0.02 * abs(exact_q)


def test_rerun_adds_nothing_and_old_loads_are_refused(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.order_lines(spark, str(data_dir / "sf0.001"))
    wh = Warehouse(spark, root)
    first_loads = lines.where(F.col("load_id") <= 3000)
    wh.run(first_loads)
    build = wh.run(lines)
    counts = {r.TableName: r.Rows for r in star.gold_row_counts(build.star).collect()}
    again = wh.run(lines)
    assert again.build_id == build.build_id
    assert wh.append_loads(lines) == []
    assert wh.bronze().count() == jobs.bronze_append(spark, str(data_dir / "sf0.001")).count()
    assert counts == {r.TableName: r.Rows for r in
                      jobs.gold_row_counts(spark, str(data_dir / "sf0.001")).collect()}
    late = lines.where(F.col("load_id") == 100).withColumn("load_id", F.lit(150).cast("bigint"))
    with pytest.raises(ValueError):
        wh.append_loads(late)


def test_new_loads_show_up_and_a_new_session_resumes(spark):
    # two made-up loads, the second written after the first was read
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order_lines(spark, [record(1, 1)]).write.parquet(f"{source}/order_lines.parquet")
    assert jobs.silver_sales_build(spark, source).count() == 1
    order_lines(spark, [record(2, 1, row_id="2"), record(2, 2, row_id=None)]).write.mode("append").parquet(f"{source}/order_lines.parquet")
    assert jobs.silver_sales_build(spark, source).count() == 2 and jobs.fact_sales(spark, source).count() == 2
    root = jobs.warehouse_tables(spark, source).warehouse.root
    later = Warehouse(spark, root)
    assert later.append_loads(tables.order_lines(spark, source)) == [] and later.silver().count() == 2
    # two sessions that applied the same load at once
    batch = "both"
    later.bronze().where("load_id = 2").write.parquet(f"{root}/bronze/{batch}")
    later.bronze_loads.commit([(2, batch, None, 2, 2), (3, batch, None, 0, 0)])
    assert Warehouse(spark, root).bronze().count() == 3


def test_jobs_over_silver_build_no_star(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order_lines(spark, [record(1, 1), record(1, 2, row_id="2", city=None)]).write.parquet(f"{source}/order_lines.parquet")
    assert [r.Reason for r in jobs.fact_join_losses(spark, source).collect()] == ["no location"]
    gold = jobs.warehouse_tables(spark, source).warehouse.gold
    assert gold.builds.rows() == []
    assert jobs.fact_sales(spark, source).count() == 1 and jobs.dim_date(spark, source).count() == 1
    assert len(gold.builds.rows()) == 1


def test_records_are_stored_in_the_order_they_come(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    warehouse.append_loads(order_lines(spark, [record(1, n, row_id=str(n)) for n in (3, 1, 2)]).coalesce(1))
    assert [r.line_no for r in warehouse.bronze().collect()] == [3, 1, 2]
    assert all(name.endswith(".zstd.parquet") for name in warehouse.bronze().inputFiles())
