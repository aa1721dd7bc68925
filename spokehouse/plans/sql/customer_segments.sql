-- Customers per segment by lifespan and spend.
WITH c AS (
    SELECT customer_key, min(order_date) AS first_date, max(order_date) AS last_date, sum(sales_amount) AS spend
    FROM dated_fact GROUP BY customer_key)
SELECT CASE WHEN ((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) - CASE WHEN day(last_date) < day(first_date) THEN 1 ELSE 0 END) < 12 THEN 'New' WHEN spend > 5000 THEN 'VIP' WHEN spend <= 5000 THEN 'Regular' END AS customer_category, count(CASE WHEN ((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) - CASE WHEN day(last_date) < day(first_date) THEN 1 ELSE 0 END) < 12 THEN 'New' WHEN spend > 5000 THEN 'VIP' WHEN spend <= 5000 THEN 'Regular' END) AS number_of_customers
FROM c GROUP BY 1 ORDER BY number_of_customers DESC, customer_category ASC NULLS FIRST
