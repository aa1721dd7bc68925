-- Headline measures in one row.
SELECT CAST(f.total_sales AS BIGINT) AS total_sales, CAST(f.total_items AS BIGINT) AS total_items,
       CASE WHEN f.price_n > 0 THEN CAST(CAST(sign(f.price_sum) * ((2 * abs(CAST(f.price_sum AS HUGEINT)) * 10000 + (f.price_n)) // (2 * (f.price_n))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS average_price,
       f.no_orders, p.no_products, c.no_customers
FROM (SELECT sum(sales_amount) AS total_sales, sum(quantity) AS total_items, sum(price) AS price_sum,
             count(price) AS price_n, count(order_number) AS no_orders FROM fact_sales) f,
     (SELECT count(*) AS no_products FROM dim_products) p,
     (SELECT count(*) AS no_customers FROM dim_customers) c
