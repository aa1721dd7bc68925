-- Current products per category.
SELECT category, count(*) AS number_of_products FROM dim_products GROUP BY category
ORDER BY number_of_products DESC, category ASC NULLS FIRST
