-- Yearly category sales against the previous calendar year.
WITH g AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, sum(f.sales_amount) AS total
    FROM dated_fact f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2),
j AS (
    SELECT a.category, a.order_year, a.total, b.total AS prev
    FROM g a LEFT JOIN g b ON b.category IS NOT DISTINCT FROM a.category AND b.order_year = a.order_year - 1)
SELECT category, order_year, CAST(total AS BIGINT) AS total_sales, CAST(prev AS BIGINT) AS prev_year_sales,
       CASE WHEN prev IS NULL OR prev = 0 OR total IS NULL THEN NULL
            ELSE CAST(CAST(sign(total - prev) * sign(prev) * ((2 * abs(CAST(total - prev AS HUGEINT)) * 1000000 + abs(prev)) // (2 * abs(prev))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) END AS growth_pct
FROM j ORDER BY category ASC NULLS FIRST, order_year
