-- Order-to-ship days per category and year.
WITH f AS (SELECT f.*, p.category, CAST(f.shipping_date - f.order_date AS BIGINT) AS d
           FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
           WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL)
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(CAST(sign(sum(d)) * ((2 * abs(CAST(sum(d) AS HUGEINT)) * 10000 + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) AS avg_ship_days, CAST(max(d) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE due_date < shipping_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_ship_lines
FROM f GROUP BY 1, 2 ORDER BY category ASC NULLS FIRST, order_year
