-- Yearly sales per product against its mean year and previous year with sales.
WITH g AS (
    SELECT f.product_key, strftime(date_trunc('year', f.order_date), '%Y-%m-%d') AS year_bucket,
           sum(f.sales_amount) AS total
    FROM dated_fact f GROUP BY 1, 2),
h AS (
    SELECT g.*, p.product_name,
           sum(total) OVER (PARTITION BY g.product_key) AS s, count(total) OVER (PARTITION BY g.product_key) AS n,
           lag(total) OVER (PARTITION BY g.product_key ORDER BY year_bucket) AS py
    FROM g LEFT JOIN dim_products p ON p.product_key = g.product_key),
k AS (SELECT *, CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(CAST(s AS HUGEINT)) * 10000 + (n)) // (2 * (n))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS avg_sales FROM h)
SELECT year_bucket, product_key, product_name, CAST(total AS BIGINT) AS total_sales_per_product_per_year,
       avg_sales, CAST(total - avg_sales AS DECIMAL(21,4)) AS avg_comparision,
       CASE WHEN total - avg_sales > 0 THEN 'Above_average' WHEN total - avg_sales < 0 THEN 'Below_average' ELSE 'No change' END AS average_change,
       CAST(py AS BIGINT) AS py_sales, CAST(total - py AS BIGINT) AS py_comparision,
       CASE WHEN total - py > 0 THEN 'Increase' WHEN total - py < 0 THEN 'Decrease' ELSE 'No change' END AS py_change
FROM k ORDER BY product_key ASC NULLS FIRST, year_bucket
