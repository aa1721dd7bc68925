-- Dimension rows per gender.
SELECT gender, count(*) AS number_of_customers FROM dim_customers GROUP BY gender
ORDER BY number_of_customers DESC, gender ASC NULLS FIRST
