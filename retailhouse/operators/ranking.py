"""Ranks and running totals over any number of rows, without one task that sees them all.

Rows are dealt into ranges of the order. The few totals per range are added up, and each
range then only needs its own rows and the totals of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(rows: DataFrame, groups: list[str], order: list[Column], total: str | None = None) -> DataFrame:
    """``rows`` with Rank, from 1 within each group, and with ``total`` also Before, its sum over better-ranked rows.

    ``order`` must leave no ties. Nulls in ``total`` count as 0. The ranges are drawn by
    sampling, so rows are stored with theirs before anything is counted.
    """
    amount = F.coalesce(F.col(total), F.lit(0)) if total else F.lit(0)
    dealt = rows.repartitionByRange(*groups, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(*groups, "range").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *[F.col(g).alias(f"of_{g}") for g in groups], F.col("range").alias("of_range"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("amount_before"),
    )
    same = F.col("range") == F.col("of_range")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"of_{g}"))
    within = Window.partitionBy(*groups, "range").orderBy(*order)
    ranked = dealt.join(sums, same).withColumn("Rank", F.row_number().over(within) + F.col("rows_before"))
    if total:
        own = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = ranked.withColumn("Before", F.col("amount_before") + own - amount)
    return ranked.select(*rows.columns, "Rank", *(["Before"] if total else []))
