"""Loads that land in several files, long identity chains, and the column types of money totals."""

from __future__ import annotations

import tempfile

from retailhouse import jobs
from retailhouse.operators import identity
from tests.records import order_lines, record


def test_a_long_chain_of_products_is_one_cluster(spark):
    chain = [(f"P{i:05d}", f"name {i + k}") for i in range(300) for k in (0, 1)]
    found = identity.product_identity_clusters(spark.createDataFrame(chain, "ProductID string, ProductName string")).collect()
    assert len(found) == 300 and {(r.ClusterId, r.ClusterSize) for r in found} == {("P00000", 300)}


def test_money_totals_have_four_places(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for job, columns in (
        (jobs.sales_kpis_by_period, ("TotalSales", "TotalProfit", "PriorPeriodSales")),
        (jobs.state_sales_gap, ("GapToNextHighest",)),
        (jobs.top_states_sales_share, ("TopSales", "AllSales")),
    ):
        types = dict(job(spark, folder).dtypes)
        assert {types[c] for c in columns} == {"decimal(28,4)"}
