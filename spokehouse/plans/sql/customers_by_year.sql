-- Distinct buying customer keys per year.
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_key) AS customers_per_year
FROM dated_fact GROUP BY 1 ORDER BY 1
