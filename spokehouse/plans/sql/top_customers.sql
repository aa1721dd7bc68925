-- Ten customers with the highest revenue (ties open).
WITH g AS (SELECT customer_key, sum(sales_amount) AS rev FROM fact_sales GROUP BY customer_key)
SELECT g.customer_key, c.first_name || ' ' || c.last_name AS full_name, CAST(g.rev AS BIGINT) AS revenue_by_customer,
       row_number() OVER (ORDER BY g.rev DESC NULLS LAST, g.customer_key NULLS FIRST) AS rank_customers
FROM g LEFT JOIN dim_customers c ON c.customer_key = g.customer_key
ORDER BY g.rev DESC NULLS LAST, g.customer_key NULLS FIRST LIMIT 10
