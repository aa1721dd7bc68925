-- Revenue per category driven from the product dimension.
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue_by_category
FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY p.category ORDER BY revenue_by_category DESC NULLS LAST, category ASC NULLS FIRST
