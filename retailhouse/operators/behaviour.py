"""Reports on why profit moved, who came back and what was bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.functions import ratio
from retailhouse.operators.ranking import with_ranks

_MONEY_SUM = "decimal(28,4)"


def yearly_profit_bridge(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Each year's change in profit per sub-category, split into a sales and a margin effect.

    A year is compared with the next lower year that has sales. The sales effect is the
    profit that the change in sales would have brought at the prior year's margin, or all
    of the change where there were no prior sales; the margin effect is the rest.
    """
    totals = (
        fact.join(dates.select("DateKey", "YearNumber"), "DateKey")
        .groupBy("YearNumber", "ProductKey").agg(F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"))
        .join(products.select("ProductKey", "Category", "SubCategory"), "ProductKey")
        .groupBy("YearNumber", "Category", "SubCategory")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(_MONEY_SUM).alias(c) for c in ("sales", "profit")])
    )
    in_order = Window.orderBy("YearNumber")
    years = totals.select("YearNumber").distinct().select(
        "YearNumber", F.lag("YearNumber").over(in_order).alias("prior"), F.lead("YearNumber").over(in_order).alias("next"))
    placed = totals.join(years, "YearNumber")
    none = F.lit(0).cast(_MONEY_SUM)
    own = placed.where("prior is not null").select(
        "YearNumber", "Category", "SubCategory", "sales", "profit", none.alias("prior_sales"), none.alias("prior_profit"))
    before = placed.where("next is not null").select(
        F.col("next").alias("YearNumber"), "Category", "SubCategory", none.alias("sales"), none.alias("profit"),
        F.col("sales").alias("prior_sales"), F.col("profit").alias("prior_profit"))
    change = (F.col("profit") - F.col("prior_profit")).cast(_MONEY_SUM)
    at_old_margin = ratio((F.col("sales") - F.col("prior_sales")).cast("double") * F.col("prior_profit").cast("double"), F.col("prior_sales"))
    return (
        own.unionByName(before)
        .groupBy("YearNumber", "Category", "SubCategory")
        .agg(*[F.sum(c).alias(c) for c in ("sales", "profit", "prior_sales", "prior_profit")])
        .withColumn("ProfitChange", change)
        .withColumn("effect", F.coalesce(at_old_margin, F.col("ProfitChange").cast("double")))
        .select(
            "YearNumber", "Category", "SubCategory", "ProfitChange",
            F.round("effect", 4).alias("SalesEffect"),
            F.round(F.col("ProfitChange").cast("double") - F.col("effect"), 4).alias("MarginEffect"),
        )
    )


def customer_first_order_cohorts(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many bought in each later month, and for how much.

    Order lines are first totalled per customer and month, so a customer has at most a
    row a month when the first month is looked up.
    """
    monthly = (
        fact.join(dates.select("DateKey", F.trunc("FullDate", "month").alias("month")), "DateKey")
        .groupBy("CustomerKey", "month").agg(F.sum("Sales").alias("sales"))
    )
    first = F.min("month").over(Window.partitionBy("CustomerKey"))
    after = (F.year("month") - F.year("CohortMonth")) * 12 + F.month("month") - F.month("CohortMonth")
    active = (
        monthly.withColumn("CohortMonth", first)
        .groupBy("CohortMonth", after.cast("int").alias("MonthsAfter"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("sales").cast(_MONEY_SUM).alias("TotalSales"))
    )
    members = F.max(F.when(F.col("MonthsAfter") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return active.withColumn("CohortCustomers", members).select(
        "CohortMonth", "MonthsAfter", "CohortCustomers", "ActiveCustomers",
        ratio(F.col("ActiveCustomers"), F.col("CohortCustomers")).alias("RetentionRate"), "TotalSales")


def active_customer_flow(fact: DataFrame, dates: DataFrame, window: int = 365) -> DataFrame:
    """Customers active on each calendar day, and how many were won, won back and lost on it.

    A customer is active on a day that is one of the ``window`` days from an order on. Each
    customer's order days become the few days on which that state changes, so customers are
    never spread over the days in between; only the sums per day are added up in order.
    """
    days = fact.join(dates.select("DateKey", F.col("FullDate").alias("day")), "DateKey").where("day is not null").select("CustomerKey", "day").distinct()
    each = Window.partitionBy("CustomerKey").orderBy("day")
    visits = days.withColumn("before", F.lag("day").over(each)).withColumn("next", F.lead("day").over(each))
    lapse = F.date_add("day", window)
    won_back = F.date_diff("day", "before") > window
    begun = visits.where(F.col("before").isNull() | won_back).select("day", F.col("before").isNull().cast("int").alias("new"), won_back.cast("int").alias("back"), F.lit(0).alias("lost"))
    ended = visits.where(F.col("next").isNull() | (F.col("next") > lapse)).select(lapse.alias("day"), F.lit(0).alias("new"), F.lit(0).alias("back"), F.lit(1).alias("lost"))
    changes = begun.unionByName(ended).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("new", "back", "lost")])
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = calendar.join(changes, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new", "back", "lost")])
    active = F.sum(F.col("new") + F.col("back") - F.col("lost")).over(Window.orderBy("day"))
    return counts.select(
        F.col("day").alias("Day"), active.alias("ActiveCustomers"), F.col("new").alias("NewCustomers"),
        F.col("back").alias("ReturningCustomers"), F.col("lost").alias("LostCustomers"))


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often they do than by chance.

    A basket is the set of distinct product ids on an order; orders without a number are
    left out. Lift is 1 for products that meet as often as independent ones would.
    """
    baskets = (
        fact.where(F.col("OrderID").isNotNull()).select("OrderID", "ProductKey")
        .join(products.select("ProductKey", "ProductID"), "ProductKey").select("OrderID", "ProductID").distinct()
    )
    pairs = (
        baskets.withColumnRenamed("ProductID", "ProductA").join(baskets.withColumnRenamed("ProductID", "ProductB"), "OrderID")
        .where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("OrdersTogether"))
    )
    single = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("orders"))
    n = baskets.agg(F.count_distinct("OrderID")).scalar().cast("double")
    return (
        pairs.join(single.select(F.col("ProductID").alias("ProductA"), F.col("orders").alias("OrdersA")), "ProductA")
        .join(single.select(F.col("ProductID").alias("ProductB"), F.col("orders").alias("OrdersB")), "ProductB")
        .select(
            "ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB",
            (F.col("OrdersTogether") * n / (F.col("OrdersA").cast("double") * F.col("OrdersB"))).alias("Lift"))
    )


def product_abc_classes(fact: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products ranked by sales, with the share that they and all better ones make, and a class by that share.

    A product is A while the better-ranked ones make less than ``a_percent`` of all sales,
    B while they make less than ``b_percent``, and C after that. Shares are compared exactly.
    """
    per_key = fact.groupBy("ProductKey").agg(F.sum("Sales").alias("sales"))
    totals = per_key.join(products.select("ProductKey", "ProductID"), "ProductKey").groupBy("ProductID").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("TotalSales")
    )
    ranked = with_ranks(totals, [], [F.desc("TotalSales"), F.asc("ProductID")], total="TotalSales")
    all_sales = F.lit(ranked.agg(F.sum("TotalSales")).first()[0]).cast("decimal(28,4)")
    before = F.col("Before").cast("decimal(28,4)")
    return ranked.select(
        "ProductID", "TotalSales", F.col("Rank").cast("bigint").alias("SalesRank"),
        ratio(before + F.col("TotalSales"), all_sales).alias("CumulativeShare"),
        F.when(before * 100 < all_sales * a_percent, "A").when(before * 100 < all_sales * b_percent, "B").otherwise("C").alias("AbcClass"),
    )
