-- One row per order number.
SELECT order_number, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT customer_key) AS distinct_customers, count(DISTINCT product_key) AS distinct_products
FROM fact_sales GROUP BY order_number
