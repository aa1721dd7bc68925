-- Three buying customers with the fewest order lines (ties open).
WITH g AS (SELECT customer_key, count(*) AS n FROM fact_sales GROUP BY customer_key)
SELECT g.customer_key, c.first_name || ' ' || c.last_name AS full_name,
       row_number() OVER (ORDER BY g.n, g.customer_key NULLS FIRST) AS rank_customers
FROM g LEFT JOIN dim_customers c ON c.customer_key = g.customer_key
ORDER BY g.n, g.customer_key NULLS FIRST LIMIT 3
