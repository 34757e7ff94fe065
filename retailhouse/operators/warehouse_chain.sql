-- Bronze, silver and the star on natural keys, written independently in SQL
-- (DuckDB dialect) over the raw table order_lines. Used by the tests as a
-- second formulation of the warehouse; each report query appends its
-- SELECT to this WITH list.
WITH
bronze AS (
    SELECT * FROM (
        SELECT o.*, min(load_id) OVER (PARTITION BY row_id) AS first_load
        FROM order_lines o
    ) WHERE row_id IS NULL OR load_id = first_load
),
latest AS (
    SELECT * FROM (
        SELECT b.*, row_number() OVER (PARTITION BY row_id ORDER BY load_id DESC, line_no DESC) AS rn
        FROM bronze b
        WHERE row_id IS NOT NULL AND trim(row_id, ' ') <> ''
    ) WHERE rn = 1
),
trimmed AS (
    SELECT load_id, line_no,
        trim(row_id, ' ') AS t_row_id, trim(order_date, ' ') AS t_order_date,
        trim(ship_date, ' ') AS t_ship_date, trim(sales, ' ') AS t_sales,
        trim(quantity, ' ') AS t_quantity, trim(discount, ' ') AS t_discount,
        trim(profit, ' ') AS t_profit,
        nullif(trim(order_id, ' '), '') AS OrderID,
        nullif(trim(ship_mode, ' '), '') AS ShipMode,
        nullif(trim(customer_id, ' '), '') AS CustomerID,
        nullif(trim(customer_name, ' '), '') AS CustomerName,
        nullif(trim(segment, ' '), '') AS Segment,
        nullif(trim(country, ' '), '') AS Country,
        nullif(trim(city, ' '), '') AS City,
        nullif(trim(state, ' '), '') AS State,
        nullif(trim(postal_code, ' '), '') AS PostalCode,
        nullif(trim(region, ' '), '') AS Region,
        nullif(trim(product_id, ' '), '') AS ProductID,
        nullif(trim(category, ' '), '') AS Category,
        nullif(trim(sub_category, ' '), '') AS SubCategory,
        nullif(trim(product_name, ' '), '') AS ProductName
    FROM latest
),
typed AS (
    SELECT
        CAST(load_id AS BIGINT) AS LoadId, CAST(line_no AS BIGINT) AS LineNo,
        CASE WHEN regexp_full_match(t_row_id, '[+-]?[0-9]+') THEN try_cast(t_row_id AS BIGINT) END AS RowID,
        OrderID,
        CASE WHEN regexp_full_match(t_order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t_order_date, '%m/%d/%Y') AS DATE)
             WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_order_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(t_order_date, '[0-9]{8}') THEN CAST(try_strptime(t_order_date, '%Y%m%d') AS DATE) END AS OrderDate,
        CASE WHEN regexp_full_match(t_ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t_ship_date, '%m/%d/%Y') AS DATE)
             WHEN regexp_full_match(t_ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_ship_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(t_ship_date, '[0-9]{8}') THEN CAST(try_strptime(t_ship_date, '%Y%m%d') AS DATE) END AS ShipDate,
        ShipMode, CustomerID, CustomerName, Segment, Country, City, State, PostalCode, Region,
        ProductID, Category, SubCategory, ProductName,
        CASE WHEN regexp_full_match(t_sales, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(t_sales AS DECIMAL(18,4)) END AS Sales,
        CASE WHEN regexp_full_match(t_quantity, '[+-]?[0-9]+') THEN try_cast(t_quantity AS INTEGER) END AS Quantity,
        CASE WHEN regexp_full_match(t_discount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(t_discount AS DECIMAL(5,2)) END AS Discount,
        CASE WHEN regexp_full_match(t_profit, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(t_profit AS DECIMAL(18,4)) END AS Profit
    FROM trimmed
),
canonical AS (
    SELECT ProductID, ProductName AS CanonicalProductName FROM (
        SELECT ProductID, ProductName, row_number() OVER (
            PARTITION BY ProductID
            ORDER BY OrderDate DESC NULLS LAST, RowID DESC NULLS LAST, LoadId DESC, LineNo DESC) AS rn
        FROM typed WHERE ProductID IS NOT NULL
    ) WHERE rn = 1
),
flagged AS (
    SELECT t.LoadId, t.LineNo, t.RowID, t.OrderID, t.OrderDate, t.ShipDate, t.ShipMode,
        t.CustomerID, t.CustomerName, t.Segment, t.Country, t.City, t.State, t.PostalCode,
        t.Region, t.ProductID, t.Category, t.SubCategory, t.ProductName, c.CanonicalProductName,
        t.Sales, t.Quantity, t.Discount, t.Profit,
        (t.RowID IS NULL
         OR coalesce(t.Quantity <= 0, false) OR coalesce(t.Discount < 0, false)
         OR coalesce(t.Discount > 1, false) OR coalesce(t.Sales < 0, false)
         OR coalesce(t.ShipDate < t.OrderDate, false)) AS HasInvalidValue,
        coalesce(t.ProductName <> c.CanonicalProductName, false) AS HasNameMismatch
    FROM typed t LEFT JOIN canonical c ON t.ProductID = c.ProductID
),
silver AS (SELECT * FROM flagged WHERE RowID IS NOT NULL),
valid AS (SELECT * FROM silver WHERE NOT HasInvalidValue),
d_customer AS (
    SELECT DISTINCT CustomerID, CustomerName, Segment FROM valid WHERE CustomerID IS NOT NULL
),
d_product AS (
    SELECT DISTINCT ProductID, Category, SubCategory, CanonicalProductName AS ProductName
    FROM valid WHERE ProductID IS NOT NULL
),
d_location AS (
    SELECT DISTINCT Country, City, State, PostalCode, Region FROM valid WHERE Country IS NOT NULL
),
d_ship_mode AS (SELECT DISTINCT ShipMode FROM valid WHERE ShipMode IS NOT NULL),
d_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS FullDate,
        CAST(day(d) AS INTEGER) AS DayNumber, CAST(month(d) AS INTEGER) AS MonthNumber,
        monthname(d) AS MonthName, CAST(quarter(d) AS INTEGER) AS QuarterNumber,
        CAST(year(d) AS INTEGER) AS YearNumber, dayname(d) AS DayName,
        dayofweek(d) IN (0, 6) AS IsWeekend
    FROM (SELECT DISTINCT OrderDate AS d FROM valid WHERE OrderDate IS NOT NULL)
),
fact AS (
    SELECT v.RowID, v.OrderID,
        c.CustomerID, c.CustomerName, c.Segment,
        p.ProductID, p.Category, p.SubCategory, p.ProductName,
        l.Country, l.City, l.State, l.PostalCode, l.Region, s.ShipMode,
        CAST(year(v.OrderDate) * 10000 + month(v.OrderDate) * 100 + day(v.OrderDate) AS INTEGER) AS DateKey,
        v.Sales, v.Quantity, v.Discount, v.Profit
    FROM valid v
    JOIN d_customer c ON v.CustomerID = c.CustomerID
    JOIN d_product p ON v.ProductID = p.ProductID
    JOIN d_location l ON v.Country = l.Country AND v.City = l.City AND v.State = l.State
        AND v.PostalCode = l.PostalCode AND v.Region = l.Region
    JOIN d_ship_mode s ON v.ShipMode = s.ShipMode
),
dated AS (SELECT f.*, d.* EXCLUDE (DateKey) FROM fact f JOIN d_date d ON f.DateKey = d.DateKey)
