-- Distinct categories of current products, NULL first.
SELECT DISTINCT category FROM dim_products ORDER BY category ASC NULLS FIRST
