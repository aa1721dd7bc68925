-- Pairs of known products that share an order, with the lift over independent purchases.
WITH items AS (
    SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS product
    FROM crm_sales_details
    WHERE sls_prd_key IN (SELECT prd_key FROM silver_products)
),
per_product AS (SELECT product, count(*) AS orders FROM items GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM items a JOIN items b ON a.ord = b.ord AND a.product < b.product
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT ord) FROM items)
           / (CAST(pa.orders AS DOUBLE) * pb.orders) AS lift
FROM pairs
JOIN per_product pa ON pa.product = product_a
JOIN per_product pb ON pb.product = product_b
