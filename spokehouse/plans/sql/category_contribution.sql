-- Category share of all sales as percentage text.
WITH g AS (
    SELECT p.category, sum(f.sales_amount) AS total
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category),
t AS (SELECT sum(total) AS all_sales FROM g),
s AS (SELECT g.category, g.total,
             CAST(CAST(sign(g.total) * ((2 * abs(CAST(g.total AS HUGEINT)) * 10000 + t.all_sales) // (2 * t.all_sales)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,4)) AS share
      FROM g, t)
SELECT category, CAST(total AS BIGINT) AS total_sales_per_category, CAST(share AS VARCHAR) || '%' AS category_percentage
FROM s ORDER BY share DESC NULLS LAST, category ASC NULLS FIRST
