-- Sales by country, category and year with all subtotals.
SELECT CAST(grouping(c.country, p.category, year(f.order_date)) AS INTEGER) AS level_mask,
       c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM dated_fact f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY CUBE (c.country, p.category, year(f.order_date))
ORDER BY level_mask, country ASC NULLS FIRST, category ASC NULLS FIRST, order_year
