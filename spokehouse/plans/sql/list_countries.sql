-- Distinct customer countries, NULL first.
SELECT DISTINCT country FROM dim_customers ORDER BY country ASC NULLS FIRST
