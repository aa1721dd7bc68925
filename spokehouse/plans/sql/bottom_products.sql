-- Five sold product names with the lowest revenue.
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue_by_product
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name ORDER BY revenue_by_product ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
