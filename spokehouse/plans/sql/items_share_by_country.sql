-- Units per country and share of all units.
WITH g AS (
    SELECT c.country, sum(f.quantity) AS items
    FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.country),
t AS (SELECT sum(items) AS total FROM g)
SELECT g.country, CAST(g.items AS BIGINT) AS items_per_country,
       CAST(CAST(sign(g.items) * ((2 * abs(CAST(g.items AS HUGEINT)) * 10000 + t.total) // (2 * t.total)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,4)) AS percentage_of_distribution
FROM g, t ORDER BY items_per_country DESC NULLS LAST, country ASC NULLS FIRST
