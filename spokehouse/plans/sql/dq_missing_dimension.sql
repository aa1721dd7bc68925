-- Fact rows without a dimension row, NULL keys included.
SELECT 'customer' AS dimension, order_number, order_date, sales_amount FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT 'product', order_number, order_date, sales_amount FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
