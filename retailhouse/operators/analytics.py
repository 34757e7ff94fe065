"""Analytic queries over the star: profitability, customers and trends.

Each query aggregates the fact table and joins a dimension only for the
attributes it groups by. Windows without a partition run on aggregated rows
only (segments, years, states), never on order lines. "Above the mean"
tests are exact, ``total * count > sum`` on decimals, and read the mean
through an uncorrelated scalar subquery. Thresholds are keyword arguments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.functions import growth_pct, mean, ratio
from retailhouse.operators import kpis


def _with(fact: DataFrame, dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    return fact.join(dim.select(key, *attrs), key, "inner")


_MONEY_SUM = "decimal(28,4)"


def _key_totals(fact: DataFrame, dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Fact totals per dimension key, joined to the dimension's attributes.

    Sums and counts are combined per key before the join, so the join reads
    one row per key instead of one per order line, whatever the size of the
    dimension; grouping the result by an attribute gives the same exact
    totals as grouping the order lines.
    """
    per_key = fact.groupBy(key).agg(
        F.sum("Sales").alias("_sales"),
        F.count("Sales").alias("_n_sales"),
        F.sum("Profit").alias("_profit"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("Discount").alias("_discount"),
        F.count("Discount").alias("_n_discount"),
    )
    return per_key.join(dim.select(key, *attrs), key, "inner")


def _total(col: str):
    return F.sum(col).cast(_MONEY_SUM)


def _mean_of(total: str, count: str):
    n = F.sum(count)
    return F.when(n > 0, F.sum(total).cast("double") / n.cast("double"))


def _above_mean(totals: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` exceeds the mean of its non-null values, compared exactly."""
    total = totals.agg(F.sum(col)).scalar()
    count = totals.agg(F.count(col)).scalar()
    return totals.where(F.col(col) * count > total)


def _ratio_below(numerator, denominator, bound: Decimal):
    """numerator / denominator < bound, decided exactly without dividing."""
    b = F.lit(bound)
    return F.when(denominator > 0, numerator < denominator * b).when(
        denominator < 0, numerator > denominator * b
    )


# --- profitability -----------------------------------------------------------


def category_profit_health(fact: DataFrame, products: DataFrame, low_margin: float = 0.10) -> DataFrame:
    """Sales and profit per category, labelled 'Loss-making', 'Low margin' or 'Healthy margin'.

    Zero or null sales and a null profit fall through to 'Healthy margin'.
    """
    totals = (
        _key_totals(fact, products, "ProductKey", "Category")
        .groupBy("Category")
        .agg(_total("_sales").alias("TotalSales"), _total("_profit").alias("TotalProfit"))
    )
    low = _ratio_below(F.col("TotalProfit"), F.col("TotalSales"), Decimal(str(low_margin)))
    label = (
        F.when(F.col("TotalProfit") < 0, F.lit("Loss-making"))
        .when(F.coalesce(low, F.lit(False)), F.lit("Low margin"))
        .otherwise(F.lit("Healthy margin"))
    )
    return totals.select("Category", "TotalSales", "TotalProfit", label.alias("ProfitHealth")).orderBy(
        F.desc_nulls_last("TotalProfit"), F.asc_nulls_first("Category")
    )


def worst_subcategories(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n sub-categories with the lowest total profit, losing money or not."""
    return (
        _key_totals(fact, products, "ProductKey", "SubCategory")
        .groupBy("SubCategory")
        .agg(_total("_profit").alias("TotalProfit"))
        .orderBy(F.asc_nulls_first("TotalProfit"), F.asc_nulls_first("SubCategory"))
        .limit(n)
    )


def segment_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean sale per order line and total profit per customer segment."""
    return (
        _key_totals(fact, customers, "CustomerKey", "Segment")
        .groupBy("Segment")
        .agg(
            _mean_of("_sales", "_n_sales").alias("AvgSalePerTransaction"),
            _total("_profit").alias("TotalProfit"),
        )
        .orderBy(F.desc_nulls_last("TotalProfit"), F.asc_nulls_first("Segment"))
    )


def _state_totals(fact: DataFrame, locations: DataFrame) -> DataFrame:
    return (
        _key_totals(fact, locations, "LocationKey", "State")
        .groupBy("State")
        .agg(_total("_sales").alias("TotalSales"), _total("_profit").alias("TotalProfit"))
    )


def high_sales_low_profit_states(
    fact: DataFrame, locations: DataFrame, min_sales: float = 50000, max_profit: float = 5000
) -> DataFrame:
    """States with total sales strictly above min_sales and profit strictly below max_profit."""
    return (
        _state_totals(fact, locations)
        .where(
            (F.col("TotalSales") > F.lit(Decimal(str(min_sales))))
            & (F.col("TotalProfit") < F.lit(Decimal(str(max_profit))))
        )
        .orderBy(F.desc_nulls_last("TotalSales"), F.asc_nulls_first("State"))
    )


def above_average_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product names whose sales exceed the mean total per product key.

    The mean is taken over product keys, the totals over names, so ids
    sharing a name are merged before the comparison.
    """
    per_key = fact.groupBy("ProductKey").agg(F.sum("Sales").alias("KeySales"))
    total = per_key.agg(F.sum("KeySales")).scalar()
    count = per_key.agg(F.count("KeySales")).scalar()
    per_name = (
        _key_totals(fact, products, "ProductKey", "ProductName")
        .groupBy("ProductName")
        .agg(_total("_sales").alias("TotalSales"))
    )
    return per_name.where(F.col("TotalSales") * count > total).orderBy(
        F.desc_nulls_last("TotalSales"), F.asc_nulls_first("ProductName")
    )


def above_average_categories(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Categories whose profit exceeds the mean of the category totals."""
    totals = (
        _key_totals(fact, products, "ProductKey", "Category")
        .groupBy("Category")
        .agg(_total("_profit").alias("TotalProfit"))
    )
    return _above_mean(totals, "TotalProfit").orderBy(
        F.desc_nulls_last("TotalProfit"), F.asc_nulls_first("Category")
    )


def _name_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    return (
        _key_totals(fact, products, "ProductKey", "Category", "ProductName")
        .groupBy("Category", "ProductName")
        .agg(_total("_sales").alias("TotalSales"), _total("_profit").alias("TotalProfit"))
    )


def top_products_per_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n best-selling product names per category; ties do not add rows.

    The rank filter uses a literal bound, so Spark limits each category's
    rows on every task before the shuffle (a group limit), which keeps a
    large category from landing whole on one task.
    """
    order = Window.partitionBy("Category").orderBy(
        F.desc_nulls_last("TotalSales"), F.asc_nulls_first("ProductName")
    )
    return (
        _name_totals(fact, products)
        .withColumn("SalesRank", F.row_number().over(order))
        .where(F.col("SalesRank") <= n)
        .select("Category", "ProductName", "TotalSales", F.col("SalesRank").cast("int"))
        .orderBy(F.asc_nulls_first("Category"), "SalesRank")
    )


def best_margin_product_per_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The product name with the highest profit margin in each category."""
    totals = _name_totals(fact, products).withColumn(
        "ProfitMargin", ratio(F.col("TotalProfit"), F.col("TotalSales"))
    )
    order = Window.partitionBy("Category").orderBy(
        F.desc_nulls_last("ProfitMargin"), F.asc_nulls_first("ProductName")
    )
    return (
        totals.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == 1)
        .select("Category", "ProductName", "TotalProfit", "TotalSales", "ProfitMargin")
        .orderBy(F.desc_nulls_last("ProfitMargin"), F.asc_nulls_first("Category"))
    )


DISCOUNT_BANDS = (
    "No discount",
    "Light (up to 20%)",
    "Moderate (21-50%)",
    "Heavy (over 50%)",
)


def discount_band(discount) -> object:
    """Band of a discount: 0, up to 0.20, up to 0.50, the rest (null included)."""
    return (
        F.when(discount == 0, F.lit(DISCOUNT_BANDS[0]))
        .when(discount <= Decimal("0.20"), F.lit(DISCOUNT_BANDS[1]))
        .when(discount <= Decimal("0.50"), F.lit(DISCOUNT_BANDS[2]))
        .otherwise(F.lit(DISCOUNT_BANDS[3]))
    )


def discount_bands(fact: DataFrame) -> DataFrame:
    """Order lines, sales and profit per discount band."""
    return (
        fact.groupBy(discount_band(F.col("Discount")).alias("DiscountBand"))
        .agg(
            F.count(F.lit(1)).alias("LineCount"),
            F.sum("Sales").alias("TotalSales"),
            F.sum("Profit").alias("TotalProfit"),
        )
        .orderBy(F.asc_nulls_first("TotalProfit"), F.asc("DiscountBand"))
    )


def discount_profit_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of discount and profit over lines that have both.

    Null with fewer than two lines or when either column is constant.
    """
    pairs = fact.where(F.col("Discount").isNotNull() & F.col("Profit").isNotNull()).select(
        F.col("Discount").cast("double").alias("d"), F.col("Profit").cast("double").alias("p")
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("Lines"),
        F.when(
            (F.count(F.lit(1)) >= 2)
            & (F.min("d") != F.max("d"))
            & (F.min("p") != F.max("p")),
            F.corr("d", "p"),
        ).alias("Correlation"),
    )


def heavy_discount_loss(fact: DataFrame, min_discount: float = 0.50) -> DataFrame:
    """Lines, sales and profit of lines discounted at min_discount or more."""
    heavy = fact.where(F.col("Discount") >= F.lit(Decimal(str(min_discount))))
    return heavy.agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Sales").alias("TotalSales"),
        F.sum("Profit").alias("TotalProfit"),
    )


# --- customers ---------------------------------------------------------------


def above_average_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Segments whose profit exceeds the mean of the segment totals, with that mean."""
    totals = (
        _key_totals(fact, customers, "CustomerKey", "Segment")
        .groupBy("Segment")
        .agg(_total("_profit").alias("TotalProfit"))
    )
    total = totals.agg(F.sum("TotalProfit")).scalar()
    count = totals.agg(F.count("TotalProfit")).scalar()
    return totals.where(F.col("TotalProfit") * count > total).select(
        "Segment",
        "TotalProfit",
        F.when(count > 0, total.cast("double") / count.cast("double")).alias("AvgAcrossSegments"),
    )


def _customer_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("CustomerKey").agg(
        F.count_distinct("OrderID").alias("OrderCount"),
        F.sum("Sales").alias("TotalSales"),
        F.sum("Profit").alias("TotalProfit"),
    )


def repeat_vs_one_time(fact: DataFrame) -> DataFrame:
    """Repeat (more than one distinct order) versus one-time customers."""
    kind = F.when(F.col("OrderCount") > 1, F.lit("Repeat customer")).otherwise(
        F.lit("One-time customer")
    )
    return (
        _customer_totals(fact)
        .groupBy(kind.alias("CustomerType"))
        .agg(
            F.count(F.lit(1)).alias("NumCustomers"),
            mean(F.col("TotalSales")).alias("AvgSalesPerCustomer"),
            mean(F.col("TotalProfit")).alias("AvgProfitPerCustomer"),
        )
    )


def repeat_customer_share(fact: DataFrame) -> DataFrame:
    """Customers, repeat customers and the repeat share."""
    return (
        _customer_totals(fact)
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            F.count_if(F.col("OrderCount") > 1).alias("RepeatCustomers"),
        )
        .withColumn("RepeatShare", ratio(F.col("RepeatCustomers"), F.col("Customers")))
    )


def _top_customers(profitability: DataFrame, by: str, n: int) -> DataFrame:
    ordering = [
        F.desc_nulls_last(by),
        F.asc_nulls_first("CustomerName"),
        F.asc_nulls_first("Segment"),
        F.asc_nulls_first("CustomerID"),
    ]
    top = profitability.orderBy(*ordering).limit(n)
    return (
        top.withColumn("Rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
        .select(
            "Rank", "CustomerID", "CustomerName", "Segment", "OrderCount",
            "TotalSales", "TotalProfit",
        )
        .orderBy("Rank")
    )


def top_customers(profitability: DataFrame, n: int = 10) -> DataFrame:
    """The n most profitable rows of the customer profitability view, ranked."""
    return _top_customers(profitability, "TotalProfit", n)


def top_customers_by_sales(profitability: DataFrame, n: int = 10) -> DataFrame:
    """The n rows of the customer profitability view with the highest sales, ranked."""
    return _top_customers(profitability, "TotalSales", n)


def above_average_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (name, segment) of customer keys whose sales exceed the mean per key."""
    per_key = fact.groupBy("CustomerKey").agg(F.sum("Sales").alias("TotalSales"))
    winners = _above_mean(per_key, "TotalSales")
    return (
        customers.join(winners, "CustomerKey", "left_semi")
        .select("CustomerName", "Segment")
        .distinct()
    )


def ship_mode_performance(fact: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Order lines, mean discount and total profit per ship mode."""
    return (
        _key_totals(fact, ship_modes, "ShipModeKey", "ShipMode")
        .groupBy("ShipMode")
        .agg(
            F.sum("_lines").alias("LineCount"),
            _mean_of("_discount", "_n_discount").alias("AvgDiscount"),
            _total("_profit").alias("TotalProfit"),
        )
        .orderBy(F.desc_nulls_last("TotalProfit"), F.asc("ShipMode"))
    )


# --- trends --------------------------------------------------------------------


def monthly_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """The monthly KPI view in calendar order."""
    return kpis.monthly_sales_kpi(fact, dates).orderBy("YearNumber", "MonthNumber")


def yearly_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Yearly totals with sales growth over the previous year present (gaps are skipped)."""
    years = (
        kpis._dated_facts(fact, dates, "YearNumber")
        .groupBy("YearNumber")
        .agg(F.sum("Sales").alias("TotalSales"), F.sum("Profit").alias("TotalProfit"))
    )
    prior = F.lag("TotalSales").over(Window.orderBy("YearNumber"))
    return (
        years.withColumn("PriorYearSales", prior)
        .withColumn("SalesGrowthPct", growth_pct(F.col("TotalSales"), F.col("PriorYearSales")))
        .orderBy("YearNumber")
    )


def state_sales_gap(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """States by sales, with the sales amount of the state above and the gap to it."""
    ordering = [F.desc_nulls_last("TotalSales"), F.asc_nulls_first("State")]
    above = F.lag("TotalSales").over(Window.orderBy(*ordering))
    return (
        _state_totals(fact, locations)
        .select("State", "TotalSales")
        .withColumn("NextHighestState", above)
        .withColumn("GapToNextHighest", (F.col("TotalSales") - F.col("NextHighestState")).cast("decimal(28,4)"))
        .orderBy(*ordering)
    )


def top_states_sales_share(fact: DataFrame, locations: DataFrame, n: int = 2) -> DataFrame:
    """Share of all sales made in the n highest-selling states."""
    ranked = _state_totals(fact, locations).withColumn(
        "rn",
        F.row_number().over(
            Window.orderBy(F.desc_nulls_last("TotalSales"), F.asc_nulls_first("State"))
        ),
    )
    return ranked.agg(
        F.sum(F.when(F.col("rn") <= n, F.col("TotalSales"))).cast("decimal(28,4)").alias("TopSales"),
        F.sum("TotalSales").cast("decimal(28,4)").alias("AllSales"),
    ).withColumn("TopShare", ratio(F.col("TopSales"), F.col("AllSales")))


def quarterly_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales and profit per calendar quarter, in calendar order."""
    return (
        kpis._dated_facts(fact, dates, "YearNumber", "QuarterNumber")
        .groupBy("YearNumber", "QuarterNumber")
        .agg(F.sum("Sales").alias("TotalSales"), F.sum("Profit").alias("TotalProfit"))
        .orderBy("YearNumber", "QuarterNumber")
    )


def report_reconciliation(fact: DataFrame, reports: dict[str, DataFrame], dated: set[str]) -> DataFrame:
    """Whether each report's TotalSales adds up to the fact table's sales.

    ``dated`` names the reports built from dated facts only; their expected
    total counts fact rows with a DateKey.
    """
    expected_all = fact.agg(F.sum("Sales")).scalar()
    expected_dated = fact.where(F.col("DateKey").isNotNull()).agg(F.sum("Sales")).scalar()
    parts = []
    for name, report in reports.items():
        expected = expected_dated if name in dated else expected_all
        parts.append(
            report.agg(F.sum("TotalSales").alias("ReportSales")).select(
                F.lit(name).alias("Report"),
                F.col("ReportSales").cast("decimal(28,4)").alias("ReportSales"),
                expected.cast("decimal(28,4)").alias("ExpectedSales"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("Agrees", F.col("ReportSales").eqNullSafe(F.col("ExpectedSales")))


# --- approximate aggregates -------------------------------------------------------


def approx_monthly_distinct_orders(fact: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per month with a HyperLogLog++ sketch.

    The sketch is merged across tasks in constant memory per month, so it
    costs the same whatever the number of orders. With ``rsd=0.01`` the
    standard error is 1%, far inside a 5% tolerance; the set of months is exact.
    """
    return (
        kpis._dated_facts(fact, dates, "YearNumber", "MonthNumber")
        .groupBy("YearNumber", "MonthNumber")
        .agg(F.approx_count_distinct("OrderID", rsd).cast("double").alias("ApproxOrderCount"))
    )


def approx_segment_sale_quantiles(
    fact: DataFrame, customers: DataFrame, accuracy: int = 100000
) -> DataFrame:
    """Estimated median and 90th percentile of line sales per segment.

    ``percentile_approx`` keeps a mergeable quantile summary per segment whose
    rank error is at most 1/accuracy; the exact line count rides along.
    """
    sales = F.col("Sales").cast("double")
    q = F.percentile_approx(sales, [0.5, 0.9], accuracy)
    return (
        _with(fact, customers, "CustomerKey", "Segment")
        .groupBy("Segment")
        .agg(F.count("Sales").alias("Lines"), q.alias("q"))
        .select(
            "Segment",
            "Lines",
            F.col("q").getItem(0).alias("MedianSales"),
            F.col("q").getItem(1).alias("P90Sales"),
        )
    )
