-- One row per customer key with a dated sale.
WITH g AS (
    SELECT customer_key, min(order_date) AS first_date, max(order_date) AS last_date,
           count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS spend, sum(quantity) AS qty,
           count(DISTINCT product_key) AS total_products
    FROM dated_fact GROUP BY customer_key),
j AS (
    SELECT g.*, c.customer_number, c.first_name || ' ' || c.last_name AS full_name,
           ((year(DATE '2027-01-01') - year(c.birth_date)) * 12 + month(DATE '2027-01-01') - month(c.birth_date) - CASE WHEN day(DATE '2027-01-01') < day(c.birth_date) THEN 1 ELSE 0 END) // 12 AS age,
           ((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) - CASE WHEN day(last_date) < day(first_date) THEN 1 ELSE 0 END) AS lifespan
    FROM g LEFT JOIN dim_customers c ON c.customer_key = g.customer_key)
SELECT customer_key, customer_number, full_name, CAST(age AS BIGINT) AS age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan < 12 THEN 'New' WHEN spend > 5000 THEN 'VIP' WHEN spend <= 5000 THEN 'Regular' END AS customer_segment,
       last_date AS last_order_date,
       CAST(((year(DATE '2027-01-01') - year(last_date)) * 12 + month(DATE '2027-01-01') - month(last_date) - CASE WHEN day(DATE '2027-01-01') < day(last_date) THEN 1 ELSE 0 END) AS BIGINT) AS recency,
       total_orders, CAST(spend AS BIGINT) AS total_sales, CAST(qty AS BIGINT) AS total_quantity, total_products,
       CAST(lifespan AS BIGINT) AS lifespan,
       CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(20,4)) ELSE CAST(CAST(sign(spend) * ((2 * abs(CAST(spend AS HUGEINT)) * 10000 + (total_orders)) // (2 * (total_orders))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN CAST(spend AS DECIMAL(20,4)) ELSE CAST(CAST(sign(spend) * ((2 * abs(CAST(spend AS HUGEINT)) * 10000 + (lifespan)) // (2 * (lifespan))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END AS avg_monthly_spend
FROM j
