-- Headline measures as name and value rows.
WITH k AS (
    SELECT sum(sales_amount) AS total_sales, count(DISTINCT customer_key) AS buyers, sum(quantity) AS total_items,
           sum(price) AS price_sum, count(price) AS price_n, count(order_number) AS no_orders,
           (SELECT count(*) FROM dim_products) AS no_products, (SELECT count(*) FROM dim_customers) AS no_customers
    FROM fact_sales)
SELECT 'Total_sales' AS measure_name, CAST(total_sales AS DECIMAL(24,4)) AS measure_value FROM k
UNION ALL SELECT 'Number_of_customers_in_sales', CAST(buyers AS DECIMAL(24,4)) FROM k
UNION ALL SELECT 'Total_items', CAST(total_items AS DECIMAL(24,4)) FROM k
UNION ALL SELECT 'Average_price', CAST(CASE WHEN price_n > 0 THEN CAST(CAST(sign(price_sum) * ((2 * abs(CAST(price_sum AS HUGEINT)) * 10000 + (price_n)) // (2 * (price_n))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS DECIMAL(24,4)) FROM k
UNION ALL SELECT 'Number_of_orders', CAST(no_orders AS DECIMAL(24,4)) FROM k
UNION ALL SELECT 'Number_of_products', CAST(no_products AS DECIMAL(24,4)) FROM k
UNION ALL SELECT 'Number_of_customers', CAST(no_customers AS DECIMAL(24,4)) FROM k
