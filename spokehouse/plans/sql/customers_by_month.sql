-- Distinct buying customer keys per month of the year.
SELECT CAST(month(order_date) AS INTEGER) AS order_month, count(DISTINCT customer_key) AS customers_per_month
FROM dated_fact GROUP BY 1 ORDER BY 1
