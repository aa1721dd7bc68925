-- Mean cost of current products per category.
SELECT category, CASE WHEN count(cost) > 0 THEN CAST(CAST(sign(sum(cost)) * ((2 * abs(CAST(sum(cost) AS HUGEINT)) * 10000 + (count(cost))) // (2 * (count(cost)))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS average_cost_by_category
FROM dim_products GROUP BY category ORDER BY average_cost_by_category DESC NULLS LAST, category ASC NULLS FIRST
