"""The warehouse's queries written a second time, in SQL for DuckDB.

Each constant is the SELECT of one query over the CTEs of
``warehouse_chain.sql`` (bronze, silver and the star on natural keys).
The tests run them with DuckDB over the same raw tables and compare the
results with the Spark jobs. Queries whose output carries surrogate-key
values or estimates have no entry here; the tests check those otherwise.
"""

from __future__ import annotations

from pathlib import Path

from retailhouse.schemas import RAW_FIELDS

WAREHOUSE_CHAIN = (Path(__file__).with_name("warehouse_chain.sql")).read_text()

_RAW = ", ".join(RAW_FIELDS)
_MONEY = "DECIMAL(28,4)"


def _sum(col: str) -> str:
    return f"CAST(sum({col}) AS {_MONEY})"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _mean(col: str) -> str:
    return f"CASE WHEN count({col}) > 0 THEN CAST(sum({col}) AS DOUBLE) / CAST(count({col}) AS DOUBLE) END"


def _growth(cur: str, prior: str) -> str:
    return (
        f"CASE WHEN {prior} <> 0 THEN CAST({cur} - {prior} AS DOUBLE) / CAST({prior} AS DOUBLE) * 100.0 END"
    )


BRONZE_APPEND = f"SELECT {_RAW}, load_id, line_no, loaded_at FROM bronze"
BRONZE_LATEST_RECORDS = f"SELECT {_RAW}, load_id, line_no, loaded_at FROM latest"
CLEAN_TYPES = "SELECT * FROM typed"
CANONICAL_PRODUCT_NAMES = "SELECT * FROM canonical"
FLAG_QUALITY = "SELECT * FROM flagged"
SILVER_SALES_BUILD = "SELECT * FROM silver"

QUALITY_REPORT = """
SELECT CAST(count(*) AS BIGINT) AS TotalRows,
       CAST(sum(CAST(HasInvalidValue AS INTEGER)) AS BIGINT) AS InvalidValueRows,
       CAST(sum(CAST(HasNameMismatch AS INTEGER)) AS BIGINT) AS NameMismatchRows
FROM silver"""

INVALID_VALUE_REASONS = """
SELECT 'quantity not positive' AS Rule, CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS Rows FROM silver
UNION ALL SELECT 'discount below zero', CAST(count(*) FILTER (WHERE Discount < 0) AS BIGINT) FROM silver
UNION ALL SELECT 'discount above one', CAST(count(*) FILTER (WHERE Discount > 1) AS BIGINT) FROM silver
UNION ALL SELECT 'negative sales', CAST(count(*) FILTER (WHERE Sales < 0) AS BIGINT) FROM silver
UNION ALL SELECT 'shipped before ordered', CAST(count(*) FILTER (WHERE ShipDate < OrderDate) AS BIGINT) FROM silver"""

SILVER_DROPPED_RECORDS = """
SELECT load_id, line_no, row_id, Reason FROM (
    SELECT b.load_id, b.line_no, b.row_id,
        CASE WHEN b.row_id IS NULL OR trim(b.row_id, ' ') = '' THEN 'no row id'
             WHEN row_number() OVER (PARTITION BY b.row_id ORDER BY b.load_id DESC, b.line_no DESC) > 1 THEN 'superseded'
             WHEN NOT regexp_full_match(trim(b.row_id, ' '), '[+-]?[0-9]+')
                  OR try_cast(trim(b.row_id, ' ') AS BIGINT) IS NULL THEN 'row id not an integer'
        END AS Reason
    FROM bronze b
) WHERE Reason IS NOT NULL"""

PRODUCT_NAME_CONFLICTS = """
SELECT s.ProductID, CAST(count(DISTINCT s.ProductName) AS BIGINT) AS NameCount,
       any_value(c.CanonicalProductName) AS CanonicalProductName,
       CAST(count(*) FILTER (WHERE s.HasNameMismatch) AS BIGINT) AS MismatchRows
FROM silver s LEFT JOIN canonical c ON s.ProductID = c.ProductID
WHERE s.ProductID IS NOT NULL
GROUP BY s.ProductID HAVING count(DISTINCT s.ProductName) >= 2"""

DUPLICATE_ROW_IDS = """
SELECT RowID, CAST(count(*) AS BIGINT) AS Rows FROM silver GROUP BY RowID HAVING count(*) >= 2"""

COLUMN_PROFILE = (
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS ColumnName, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS Nulls, "
        f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT) AS Blanks, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS DistinctValues FROM order_lines"
        for c in RAW_FIELDS
    )
    + "\nUNION ALL SELECT '(record)', CAST(count(*) FILTER (WHERE "
    + " AND ".join(f"{c} IS NULL" for c in RAW_FIELDS)
    + ") AS BIGINT), CAST(0 AS BIGINT), "
    + f"CAST((SELECT count(*) FROM (SELECT DISTINCT {_RAW} FROM order_lines)) AS BIGINT) FROM order_lines"
)

LOAD_AUDIT = """
SELECT CAST(o.load_id AS BIGINT) AS LoadId, max(o.loaded_at) AS LoadedAt,
    CAST(count(*) AS BIGINT) AS Received,
    CAST(coalesce(any_value(b.n), 0) AS BIGINT) AS Appended,
    CAST(count(*) - coalesce(any_value(b.n), 0) AS BIGINT) AS Skipped,
    CAST(count(*) FILTER (WHERE o.row_id IS NULL OR trim(o.row_id, ' ') = '') AS BIGINT) AS NoRowId
FROM order_lines o LEFT JOIN (SELECT load_id, count(*) AS n FROM bronze GROUP BY load_id) b
    ON o.load_id = b.load_id
GROUP BY o.load_id"""

DIM_DATE = "SELECT * FROM d_date"

GOLD_ROW_COUNTS = """
SELECT 'dim_customer' AS TableName, CAST(count(*) AS BIGINT) AS Rows FROM d_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM d_product
UNION ALL SELECT 'dim_location', CAST(count(*) AS BIGINT) FROM d_location
UNION ALL SELECT 'dim_ship_mode', CAST(count(*) AS BIGINT) FROM d_ship_mode
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM d_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact"""

FACT_JOIN_LOSSES = """
SELECT LoadId, LineNo, RowID, Reason FROM (
    SELECT LoadId, LineNo, RowID,
        CASE WHEN CustomerID IS NULL THEN 'no customer'
             WHEN ProductID IS NULL THEN 'no product'
             WHEN Country IS NULL OR City IS NULL OR State IS NULL OR PostalCode IS NULL
                  OR Region IS NULL THEN 'no location'
             WHEN ShipMode IS NULL THEN 'no ship mode' END AS Reason
    FROM valid
) WHERE Reason IS NOT NULL"""

CUSTOMER_ATTRIBUTE_CONFLICTS = """
SELECT CustomerID, CAST(count(*) AS BIGINT) AS Variants,
    CAST(count(DISTINCT CustomerName) AS BIGINT) AS Names,
    CAST(count(DISTINCT Segment) AS BIGINT) AS Segments
FROM d_customer GROUP BY CustomerID HAVING count(*) >= 2"""

PRODUCT_ATTRIBUTE_CONFLICTS = """
SELECT ProductID, CAST(count(*) AS BIGINT) AS Variants,
    CAST(count(DISTINCT Category) AS BIGINT) AS Categories,
    CAST(count(DISTINCT SubCategory) AS BIGINT) AS SubCategories
FROM d_product GROUP BY ProductID HAVING count(*) >= 2"""


def _key_violations(table: str, key: str) -> str:
    return (
        f"SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT {key} AS k, count(*) AS n "
        f"FROM {table} GROUP BY {key}) WHERE k IS NULL OR n > 1"
    )


_CHECKS = [
    ("silver_sales", "pk_rowid", _key_violations("silver", "RowID")),
    ("dim_customer", "pk_key", _key_violations("d_customer", "(CustomerID, CustomerName, Segment)")),
    ("dim_customer", "uq_customerid", _key_violations("d_customer", "CustomerID")),
    ("dim_product", "pk_key", _key_violations("d_product", "(ProductID, Category, SubCategory, ProductName)")),
    ("dim_product", "uq_productid", _key_violations("d_product", "ProductID")),
    ("dim_location", "pk_key", "SELECT CAST(0 AS BIGINT)"),
    ("dim_ship_mode", "pk_key", _key_violations("d_ship_mode", "ShipMode")),
    ("dim_ship_mode", "uq_shipmode", _key_violations("d_ship_mode", "ShipMode")),
    ("dim_date", "pk_key", _key_violations("d_date", "DateKey")),
    ("dim_date", "nn_fulldate", "SELECT CAST(count(*) FILTER (WHERE FullDate IS NULL) AS BIGINT) FROM d_date"),
    ("fact_sales", "pk_rowid", _key_violations("fact", "RowID")),
    ("fact_sales", "nn_orderid", "SELECT CAST(count(*) FILTER (WHERE OrderID IS NULL) AS BIGINT) FROM fact"),
    ("fact_sales", "nn_datekey", "SELECT CAST(count(*) FILTER (WHERE DateKey IS NULL) AS BIGINT) FROM fact"),
    ("fact_sales", "fk_customer", "SELECT CAST(0 AS BIGINT)"),
    ("fact_sales", "fk_product", "SELECT CAST(0 AS BIGINT)"),
    ("fact_sales", "fk_location", "SELECT CAST(0 AS BIGINT)"),
    ("fact_sales", "fk_ship_mode", "SELECT CAST(0 AS BIGINT)"),
    ("fact_sales", "fk_date",
     "SELECT CAST(count(*) AS BIGINT) FROM fact WHERE DateKey IS NOT NULL "
     "AND DateKey NOT IN (SELECT DateKey FROM d_date)"),
]

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS TableName, '{c}' AS ConstraintName, ({q}) AS Violations" for t, c, q in _CHECKS
)

STAR_SCHEMA_BUILD = f"""
SELECT g.TableName, g.Rows, (SELECT sum(Violations) FROM ({CHECK_CONSTRAINTS})) = 0 AS Published
FROM ({GOLD_ROW_COUNTS}) g"""

WAREHOUSE_BUILD = GOLD_ROW_COUNTS

MONTHLY_SALES_KPI = f"""
SELECT YearNumber, MonthNumber, MonthName,
    CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount,
    {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit,
    CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
    {_mean('Discount')} AS AvgDiscount,
    {_ratio('sum(Profit)', 'sum(Sales)')} AS ProfitMargin
FROM dated GROUP BY YearNumber, MonthNumber, MonthName"""

MONTHLY_TREND = f"SELECT * FROM ({MONTHLY_SALES_KPI}) ORDER BY YearNumber, MonthNumber"

SALES_KPIS_BY_PERIOD = f"""
SELECT RequestId, TotalSales, TotalProfit, TotalQuantity, OrderCount, PriorPeriodSales,
    {_growth('TotalSales', 'PriorPeriodSales')} AS SalesGrowthPct
FROM (
    SELECT r.request_id AS RequestId,
        (SELECT {_sum('Sales')} FROM dated WHERE FullDate BETWEEN r.start_date AND r.end_date) AS TotalSales,
        (SELECT {_sum('Profit')} FROM dated WHERE FullDate BETWEEN r.start_date AND r.end_date) AS TotalProfit,
        (SELECT CAST(sum(Quantity) AS BIGINT) FROM dated WHERE FullDate BETWEEN r.start_date AND r.end_date) AS TotalQuantity,
        (SELECT CAST(count(DISTINCT OrderID) AS BIGINT) FROM dated WHERE FullDate BETWEEN r.start_date AND r.end_date) AS OrderCount,
        (SELECT {_sum('Sales')} FROM dated
           WHERE FullDate BETWEEN r.start_date - CAST(r.end_date - r.start_date + 1 AS INTEGER)
                              AND r.start_date - 1
             AND r.end_date >= r.start_date) AS PriorPeriodSales
    FROM period_requests r
)"""

_GROUP_ORDER = "TotalProfit DESC NULLS LAST, ProductName ASC NULLS FIRST, Category ASC NULLS FIRST, SubCategory ASC NULLS FIRST"

TOP_PRODUCTS_BY_PROFIT = f"""
SELECT r.request_id AS RequestId, CAST(g.rk AS INTEGER) AS Rank, g.ProductName, g.Category,
       g.SubCategory, g.TotalProfit, g.TotalSales
FROM top_n_requests r JOIN (
    SELECT *, row_number() OVER (ORDER BY {_GROUP_ORDER}) AS rk FROM (
        SELECT ProductName, Category, SubCategory, {_sum('Profit')} AS TotalProfit, {_sum('Sales')} AS TotalSales
        FROM fact GROUP BY ProductName, Category, SubCategory)
) g ON r.category IS NULL AND g.rk <= r.top_n
UNION ALL
SELECT r.request_id, CAST(g.rk AS INTEGER), g.ProductName, g.Category, g.SubCategory, g.TotalProfit, g.TotalSales
FROM top_n_requests r JOIN (
    SELECT *, row_number() OVER (PARTITION BY Category ORDER BY {_GROUP_ORDER}) AS rk FROM (
        SELECT ProductName, Category, SubCategory, {_sum('Profit')} AS TotalProfit, {_sum('Sales')} AS TotalSales
        FROM fact GROUP BY ProductName, Category, SubCategory)
) g ON r.category = g.Category AND g.rk <= r.top_n"""

CATEGORY_PROFIT_HEALTH = f"""
SELECT Category, TotalSales, TotalProfit,
    CASE WHEN TotalProfit < 0 THEN 'Loss-making'
         WHEN TotalSales <> 0 AND CAST(TotalProfit AS DECIMAL(38,10)) / TotalSales < 0.10 THEN 'Low margin'
         ELSE 'Healthy margin' END AS ProfitHealth
FROM (SELECT Category, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit FROM fact GROUP BY Category)
ORDER BY TotalProfit DESC NULLS LAST, Category ASC NULLS FIRST"""

WORST_SUBCATEGORIES = f"""
SELECT SubCategory, {_sum('Profit')} AS TotalProfit FROM fact GROUP BY SubCategory
ORDER BY TotalProfit ASC NULLS FIRST, SubCategory ASC NULLS FIRST LIMIT 5"""

SEGMENT_PERFORMANCE = f"""
SELECT Segment, {_mean('Sales')} AS AvgSalePerTransaction, {_sum('Profit')} AS TotalProfit
FROM fact GROUP BY Segment ORDER BY TotalProfit DESC NULLS LAST, Segment ASC NULLS FIRST"""

_STATES = f"SELECT State, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit FROM fact GROUP BY State"

HIGH_SALES_LOW_PROFIT_STATES = f"""
SELECT * FROM ({_STATES}) WHERE TotalSales > 50000 AND TotalProfit < 5000
ORDER BY TotalSales DESC NULLS LAST, State ASC NULLS FIRST"""

ABOVE_AVERAGE_PRODUCTS = f"""
WITH per_key AS (SELECT sum(Sales) AS s FROM fact GROUP BY ProductID, Category, SubCategory, ProductName),
     stats AS (SELECT sum(s) AS total, count(s) AS n FROM per_key)
SELECT ProductName, TotalSales FROM (
    SELECT ProductName, {_sum('Sales')} AS TotalSales FROM fact GROUP BY ProductName
), stats WHERE TotalSales * n > total
ORDER BY TotalSales DESC NULLS LAST, ProductName ASC NULLS FIRST"""

ABOVE_AVERAGE_CATEGORIES = f"""
WITH t AS (SELECT Category, {_sum('Profit')} AS TotalProfit FROM fact GROUP BY Category)
SELECT Category, TotalProfit FROM t
WHERE TotalProfit * (SELECT count(TotalProfit) FROM t) > (SELECT sum(TotalProfit) FROM t)
ORDER BY TotalProfit DESC NULLS LAST, Category ASC NULLS FIRST"""

_NAME_TOTALS = (
    f"SELECT Category, ProductName, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit "
    "FROM fact GROUP BY Category, ProductName"
)

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT Category, ProductName, TotalSales, CAST(rk AS INTEGER) AS SalesRank FROM (
    SELECT *, row_number() OVER (PARTITION BY Category
        ORDER BY TotalSales DESC NULLS LAST, ProductName ASC NULLS FIRST) AS rk
    FROM ({_NAME_TOTALS})
) WHERE rk <= 3 ORDER BY Category ASC NULLS FIRST, SalesRank"""

BEST_MARGIN_PRODUCT_PER_CATEGORY = f"""
SELECT Category, ProductName, TotalProfit, TotalSales, ProfitMargin FROM (
    SELECT *, row_number() OVER (PARTITION BY Category
        ORDER BY ProfitMargin DESC NULLS LAST, ProductName ASC NULLS FIRST) AS rk
    FROM (SELECT *, {_ratio('TotalProfit', 'TotalSales')} AS ProfitMargin FROM ({_NAME_TOTALS}))
) WHERE rk = 1 ORDER BY ProfitMargin DESC NULLS LAST, Category ASC NULLS FIRST"""

DISCOUNT_BANDS = f"""
SELECT DiscountBand, CAST(count(*) AS BIGINT) AS LineCount, {_sum('Sales')} AS TotalSales,
    {_sum('Profit')} AS TotalProfit
FROM (SELECT *, CASE WHEN Discount = 0 THEN 'No discount'
                     WHEN Discount <= 0.20 THEN 'Light (up to 20%)'
                     WHEN Discount <= 0.50 THEN 'Moderate (21-50%)'
                     ELSE 'Heavy (over 50%)' END AS DiscountBand FROM fact)
GROUP BY DiscountBand ORDER BY TotalProfit ASC NULLS FIRST, DiscountBand ASC"""

HEAVY_DISCOUNT_LOSS = f"""
SELECT CAST(count(*) AS BIGINT) AS Lines, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit
FROM fact WHERE Discount >= 0.50"""

ABOVE_AVERAGE_SEGMENTS = f"""
WITH t AS (SELECT Segment, {_sum('Profit')} AS TotalProfit FROM fact GROUP BY Segment),
     stats AS (SELECT sum(TotalProfit) AS total, count(TotalProfit) AS n FROM t)
SELECT Segment, TotalProfit, CAST(total AS DOUBLE) / CAST(n AS DOUBLE) AS AvgAcrossSegments
FROM t, stats WHERE TotalProfit * n > total"""

_CUSTOMERS = f"""
SELECT CustomerID, CustomerName, Segment, CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount,
    {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit
FROM fact GROUP BY CustomerID, CustomerName, Segment"""

REPEAT_VS_ONE_TIME = f"""
SELECT CASE WHEN OrderCount > 1 THEN 'Repeat customer' ELSE 'One-time customer' END AS CustomerType,
    CAST(count(*) AS BIGINT) AS NumCustomers,
    {_mean('TotalSales')} AS AvgSalesPerCustomer, {_mean('TotalProfit')} AS AvgProfitPerCustomer
FROM ({_CUSTOMERS}) GROUP BY 1"""

REPEAT_CUSTOMER_SHARE = f"""
SELECT CAST(count(*) AS BIGINT) AS Customers,
    CAST(count(*) FILTER (WHERE OrderCount > 1) AS BIGINT) AS RepeatCustomers,
    {_ratio('count(*) FILTER (WHERE OrderCount > 1)', 'count(*)')} AS RepeatShare
FROM ({_CUSTOMERS})"""


def _top_customers(by: str) -> str:
    order = f"{by} DESC NULLS LAST, CustomerName ASC NULLS FIRST, Segment ASC NULLS FIRST, CustomerID ASC NULLS FIRST"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS Rank,
    CustomerID, CustomerName, Segment, OrderCount, TotalSales, TotalProfit
FROM ({_CUSTOMERS}) ORDER BY {order} LIMIT 10"""


TOP_CUSTOMERS = _top_customers("TotalProfit")
TOP_CUSTOMERS_BY_SALES = _top_customers("TotalSales")

ABOVE_AVERAGE_CUSTOMERS = f"""
WITH t AS ({_CUSTOMERS})
SELECT DISTINCT CustomerName, Segment FROM t
WHERE TotalSales * (SELECT count(TotalSales) FROM t) > (SELECT sum(TotalSales) FROM t)"""

SHIP_MODE_PERFORMANCE = f"""
SELECT ShipMode, CAST(count(*) AS BIGINT) AS LineCount, {_mean('Discount')} AS AvgDiscount,
    {_sum('Profit')} AS TotalProfit
FROM fact GROUP BY ShipMode ORDER BY TotalProfit DESC NULLS LAST, ShipMode ASC"""

_YEARS = f"SELECT YearNumber, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit FROM dated GROUP BY YearNumber"

YEARLY_GROWTH = f"""
SELECT YearNumber, TotalSales, TotalProfit, PriorYearSales,
    {_growth('TotalSales', 'PriorYearSales')} AS SalesGrowthPct
FROM (SELECT *, lag(TotalSales) OVER (ORDER BY YearNumber) AS PriorYearSales FROM ({_YEARS}))
ORDER BY YearNumber"""

STATE_SALES_GAP = f"""
SELECT State, TotalSales, NextHighestState, CAST(TotalSales - NextHighestState AS {_MONEY}) AS GapToNextHighest
FROM (SELECT State, TotalSales,
        lag(TotalSales) OVER (ORDER BY TotalSales DESC NULLS LAST, State ASC NULLS FIRST) AS NextHighestState
      FROM ({_STATES}))
ORDER BY TotalSales DESC NULLS LAST, State ASC NULLS FIRST"""

TOP_STATES_SALES_SHARE = f"""
WITH t AS (SELECT *, row_number() OVER (ORDER BY TotalSales DESC NULLS LAST, State ASC NULLS FIRST) AS rk
           FROM ({_STATES}))
SELECT CAST(sum(TotalSales) FILTER (WHERE rk <= 2) AS {_MONEY}) AS TopSales,
    CAST(sum(TotalSales) AS {_MONEY}) AS AllSales,
    {_ratio('sum(TotalSales) FILTER (WHERE rk <= 2)', 'sum(TotalSales)')} AS TopShare
FROM t"""

QUARTERLY_TREND = f"""
SELECT YearNumber, QuarterNumber, {_sum('Sales')} AS TotalSales, {_sum('Profit')} AS TotalProfit
FROM dated GROUP BY YearNumber, QuarterNumber ORDER BY YearNumber, QuarterNumber"""

REPORT_RECONCILIATION = f"""
WITH e AS (SELECT {_sum('Sales')} AS all_sales,
                  CAST(sum(Sales) FILTER (WHERE DateKey IS NOT NULL) AS {_MONEY}) AS dated_sales FROM fact),
r AS (
    SELECT 'monthly_sales_kpi' AS Report, (SELECT sum(TotalSales) FROM ({MONTHLY_SALES_KPI})) AS s, true AS d
    UNION ALL SELECT 'quarterly_trend', (SELECT sum(TotalSales) FROM ({QUARTERLY_TREND})), true
    UNION ALL SELECT 'yearly_growth', (SELECT sum(TotalSales) FROM ({_YEARS})), true
    UNION ALL SELECT 'customer_profitability', (SELECT sum(TotalSales) FROM ({_CUSTOMERS})), false
    UNION ALL SELECT 'category_profit_health', (SELECT sum(Sales) FROM fact), false
    UNION ALL SELECT 'discount_bands', (SELECT sum(Sales) FROM fact), false
    UNION ALL SELECT 'state_sales_gap', (SELECT sum(TotalSales) FROM ({_STATES})), false
)
SELECT Report, CAST(s AS {_MONEY}) AS ReportSales,
    CASE WHEN d THEN dated_sales ELSE all_sales END AS ExpectedSales,
    CAST(s AS {_MONEY}) IS NOT DISTINCT FROM (CASE WHEN d THEN dated_sales ELSE all_sales END) AS Agrees
FROM r, e"""

REPAIRED_STAR_BUILD = """
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY RowID ORDER BY LoadId DESC, LineNo DESC) AS copy FROM valid
),
usable AS (
    SELECT * FROM judged WHERE copy = 1
      AND OrderID IS NOT NULL AND OrderDate IS NOT NULL AND CustomerID IS NOT NULL AND ProductID IS NOT NULL
      AND ShipMode IS NOT NULL AND Country IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL
      AND PostalCode IS NOT NULL AND Region IS NOT NULL
)
SELECT RowID, OrderID, OrderDate, ShipMode, CustomerID,
       first_value(CustomerName) OVER customer AS CustomerName, first_value(Segment) OVER customer AS Segment,
       Country, City, State, PostalCode, Region, ProductID,
       first_value(Category) OVER product AS Category, first_value(SubCategory) OVER product AS SubCategory,
       CanonicalProductName AS ProductName, Sales, Quantity, Discount, Profit
FROM usable
WINDOW customer AS (PARTITION BY CustomerID ORDER BY OrderDate DESC, RowID DESC),
       product AS (PARTITION BY ProductID ORDER BY OrderDate DESC, RowID DESC)"""

PRODUCT_ABC_CLASSES = """
WITH totals AS (
    SELECT ProductID, CAST(coalesce(sum(Sales), 0) AS DECIMAL(28,4)) AS TotalSales FROM fact GROUP BY ProductID
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY TotalSales DESC, ProductID) AS SalesRank,
        sum(TotalSales) OVER (ORDER BY TotalSales DESC, ProductID) AS upto, sum(TotalSales) OVER () AS everything
    FROM totals
)
SELECT ProductID, TotalSales, SalesRank,
       CASE WHEN everything <> 0 THEN CAST(upto AS DOUBLE) / CAST(everything AS DOUBLE) END AS CumulativeShare,
       CASE WHEN 100 * (upto - TotalSales) < 80 * everything THEN 'A'
            WHEN 100 * (upto - TotalSales) < 95 * everything THEN 'B' ELSE 'C' END AS AbcClass
FROM ranked"""

PUBLISHED_STAR_ROWS = """
SELECT RowID, OrderID, FullDate AS OrderDate, ShipMode, CustomerID, CustomerName, Segment,
       Country, City, State, PostalCode, Region, ProductID, Category, SubCategory, ProductName,
       Sales, Quantity, Discount, Profit
FROM dated"""

# Query name -> SELECT over the chain's CTEs.
SQL_QUERIES = {
    "bronze_append": BRONZE_APPEND,
    "bronze_latest_records": BRONZE_LATEST_RECORDS,
    "clean_types": CLEAN_TYPES,
    "canonical_product_names": CANONICAL_PRODUCT_NAMES,
    "flag_quality": FLAG_QUALITY,
    "silver_sales_build": SILVER_SALES_BUILD,
    "quality_report": QUALITY_REPORT,
    "invalid_value_reasons": INVALID_VALUE_REASONS,
    "silver_dropped_records": SILVER_DROPPED_RECORDS,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS,
    "duplicate_row_ids": DUPLICATE_ROW_IDS,
    "column_profile": COLUMN_PROFILE,
    "load_audit": LOAD_AUDIT,
    "dim_date": DIM_DATE,
    "gold_row_counts": GOLD_ROW_COUNTS,
    "warehouse_build": WAREHOUSE_BUILD,
    "star_schema_build": STAR_SCHEMA_BUILD,
    "check_constraints": CHECK_CONSTRAINTS,
    "repaired_star_build": REPAIRED_STAR_BUILD,
    "product_abc_classes": PRODUCT_ABC_CLASSES,
    "fact_join_losses": FACT_JOIN_LOSSES,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS,
    "product_attribute_conflicts": PRODUCT_ATTRIBUTE_CONFLICTS,
    "monthly_sales_kpi": MONTHLY_SALES_KPI,
    "monthly_trend": MONTHLY_TREND,
    "sales_kpis_by_period": SALES_KPIS_BY_PERIOD,
    "top_products_by_profit": TOP_PRODUCTS_BY_PROFIT,
    "category_profit_health": CATEGORY_PROFIT_HEALTH,
    "worst_subcategories": WORST_SUBCATEGORIES,
    "segment_performance": SEGMENT_PERFORMANCE,
    "high_sales_low_profit_states": HIGH_SALES_LOW_PROFIT_STATES,
    "above_average_products": ABOVE_AVERAGE_PRODUCTS,
    "above_average_categories": ABOVE_AVERAGE_CATEGORIES,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "best_margin_product_per_category": BEST_MARGIN_PRODUCT_PER_CATEGORY,
    "discount_bands": DISCOUNT_BANDS,
    "heavy_discount_loss": HEAVY_DISCOUNT_LOSS,
    "above_average_segments": ABOVE_AVERAGE_SEGMENTS,
    "repeat_vs_one_time": REPEAT_VS_ONE_TIME,
    "repeat_customer_share": REPEAT_CUSTOMER_SHARE,
    "top_customers": TOP_CUSTOMERS,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES,
    "above_average_customers": ABOVE_AVERAGE_CUSTOMERS,
    "ship_mode_performance": SHIP_MODE_PERFORMANCE,
    "yearly_growth": YEARLY_GROWTH,
    "state_sales_gap": STATE_SALES_GAP,
    "top_states_sales_share": TOP_STATES_SALES_SHARE,
    "quarterly_trend": QUARTERLY_TREND,
    "report_reconciliation": REPORT_RECONCILIATION,
}


def over_warehouse(select: str) -> str:
    """A SELECT over the chain's CTEs as a full statement; its own CTEs continue the WITH list."""
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        body = ",\n" + body[5:]
    return f"{WAREHOUSE_CHAIN}\n{body}"


def duckdb_statement(name: str) -> str:
    """The full DuckDB statement of a query."""
    return over_warehouse(SQL_QUERIES[name])
