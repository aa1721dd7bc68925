-- First and last order date with complete years and months between them.
SELECT first_order_date, last_order_date,
       CAST(((year(last_order_date) - year(first_order_date)) * 12 + month(last_order_date) - month(first_order_date) - CASE WHEN day(last_order_date) < day(first_order_date) THEN 1 ELSE 0 END) // 12 AS BIGINT) AS years_of_sales,
       CAST(((year(last_order_date) - year(first_order_date)) * 12 + month(last_order_date) - month(first_order_date) - CASE WHEN day(last_order_date) < day(first_order_date) THEN 1 ELSE 0 END) AS BIGINT) AS months_of_sales
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM dated_fact)
