-- Revenue per customer key, unmatched sales as one group.
SELECT f.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS full_name,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue_by_customer
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.customer_number, c.first_name, c.last_name
ORDER BY revenue_by_customer DESC NULLS LAST, customer_key ASC NULLS FIRST
