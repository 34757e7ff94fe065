"""Column names and types of the raw, bronze, silver and gold tables."""

from pyspark.sql import types as T

# The 21 text fields of a raw order-line record, in export order.
RAW_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]

# Load bookkeeping carried by every raw record.
LOAD_FIELDS = ["load_id", "line_no", "loaded_at"]

BRONZE_COLUMNS = RAW_FIELDS + LOAD_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
)

BRONZE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

# Silver name of each raw field.
SILVER_NAMES = {
    "row_id": "RowID", "order_id": "OrderID", "order_date": "OrderDate",
    "ship_date": "ShipDate", "ship_mode": "ShipMode",
    "customer_id": "CustomerID", "customer_name": "CustomerName",
    "segment": "Segment", "country": "Country", "city": "City",
    "state": "State", "postal_code": "PostalCode", "region": "Region",
    "product_id": "ProductID", "category": "Category",
    "sub_category": "SubCategory", "product_name": "ProductName",
    "sales": "Sales", "quantity": "Quantity", "discount": "Discount",
    "profit": "Profit",
}

MONEY = T.DecimalType(18, 4)
FRACTION = T.DecimalType(5, 2)

# Typed columns of clean_types, in output order.
TYPED_COLUMNS = [
    "LoadId", "LineNo", "RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode",
    "CustomerID", "CustomerName", "Segment", "Country", "City", "State",
    "PostalCode", "Region", "ProductID", "Category", "SubCategory",
    "ProductName", "Sales", "Quantity", "Discount", "Profit",
]

SILVER_COLUMNS = (
    TYPED_COLUMNS[:19]
    + ["CanonicalProductName", "Sales", "Quantity", "Discount", "Profit",
       "HasInvalidValue", "HasNameMismatch"]
)

LOCATION_COLUMNS = ["Country", "City", "State", "PostalCode", "Region"]

GOLD_TABLES = [
    "dim_customer", "dim_product", "dim_location", "dim_ship_mode",
    "dim_date", "fact_sales",
]

# Columns that readers of each published report rely on.
REPORT_COLUMNS = {
    "monthly_sales_kpi":
        "YearNumber int, MonthNumber int, MonthName string, OrderCount bigint, "
        "TotalSales decimal(28,4), TotalProfit decimal(28,4), TotalQuantity bigint, "
        "AvgDiscount double, ProfitMargin double",
    "customer_profitability":
        "CustomerKey bigint, CustomerID string, CustomerName string, Segment string, "
        "OrderCount bigint, TotalSales decimal(28,4), TotalProfit decimal(28,4), "
        "ProfitMargin double",
    "sales_kpis_by_period":
        "RequestId bigint, TotalSales decimal(28,4), TotalProfit decimal(28,4), "
        "TotalQuantity bigint, OrderCount bigint, PriorPeriodSales decimal(28,4), "
        "SalesGrowthPct double",
    "top_products_by_profit":
        "RequestId bigint, Rank int, ProductName string, Category string, SubCategory string, "
        "TotalProfit decimal(28,4), TotalSales decimal(28,4)",
    "category_profit_health":
        "Category string, TotalSales decimal(28,4), TotalProfit decimal(28,4), ProfitHealth string",
    "worst_subcategories": "SubCategory string, TotalProfit decimal(28,4)",
    "segment_performance": "Segment string, AvgSalePerTransaction double, TotalProfit decimal(28,4)",
    "high_sales_low_profit_states": "State string, TotalSales decimal(28,4), TotalProfit decimal(28,4)",
    "above_average_products": "ProductName string, TotalSales decimal(28,4)",
    "above_average_categories": "Category string, TotalProfit decimal(28,4)",
    "top_products_per_category":
        "Category string, ProductName string, TotalSales decimal(28,4), SalesRank int",
    "best_margin_product_per_category":
        "Category string, ProductName string, TotalProfit decimal(28,4), TotalSales decimal(28,4), "
        "ProfitMargin double",
    "discount_bands":
        "DiscountBand string, LineCount bigint, TotalSales decimal(28,4), TotalProfit decimal(28,4)",
    "above_average_segments": "Segment string, TotalProfit decimal(28,4), AvgAcrossSegments double",
    "repeat_vs_one_time":
        "CustomerType string, NumCustomers bigint, AvgSalesPerCustomer double, "
        "AvgProfitPerCustomer double",
    "top_customers":
        "Rank int, CustomerID string, CustomerName string, Segment string, OrderCount bigint, "
        "TotalSales decimal(28,4), TotalProfit decimal(28,4)",
    "above_average_customers": "CustomerName string, Segment string",
    "ship_mode_performance":
        "ShipMode string, LineCount bigint, AvgDiscount double, TotalProfit decimal(28,4)",
    "monthly_trend":
        "YearNumber int, MonthNumber int, MonthName string, OrderCount bigint, "
        "TotalSales decimal(28,4), TotalProfit decimal(28,4), TotalQuantity bigint, "
        "AvgDiscount double, ProfitMargin double",
    "yearly_growth":
        "YearNumber int, TotalSales decimal(28,4), TotalProfit decimal(28,4), "
        "PriorYearSales decimal(28,4), SalesGrowthPct double",
    "state_sales_gap":
        "State string, TotalSales decimal(28,4), NextHighestState decimal(28,4), "
        "GapToNextHighest decimal(28,4)",
    "quarterly_trend":
        "YearNumber int, QuarterNumber int, TotalSales decimal(28,4), TotalProfit decimal(28,4)",
}
