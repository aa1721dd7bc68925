-- Repeated non-NULL keys in gold tables.
SELECT 'gold_dim_customers' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS cnt
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_products', 'product_key', CAST(product_key AS VARCHAR), count(*)
FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_products', 'product_number', product_number, count(*)
FROM dim_products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
UNION ALL SELECT 'gold_fact_sales', 'order_number', order_number, count(*)
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
