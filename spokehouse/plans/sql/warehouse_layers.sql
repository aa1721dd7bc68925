-- Silver and gold layers over the bronze source tables, as DuckDB CTEs.
-- Reference definitions used to test the Spark jobs; as_of is 2027-01-01.
WITH
silver_customers AS (
    SELECT c.cst_id,
           c.cst_key,
           trim(c.cst_firstname, ' ') AS cst_firstname,
           trim(c.cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(c.cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(c.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
           c.cst_create_date
    FROM crm_cust_info c
    JOIN (SELECT cst_id, max(cst_create_date) AS latest
          FROM crm_cust_info
          WHERE cst_id IS NOT NULL AND cst_id <> 0
          GROUP BY cst_id) m ON m.cst_id = c.cst_id
    WHERE c.cst_create_date = m.latest OR m.latest IS NULL
),
silver_products AS (
    SELECT prd_id,
           replace(substr(src_key, 1, 5), '-', '_') AS cat_id,
           substr(src_key, 7) AS prd_key,
           prd_nm,
           prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
                WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           prd_start_dt,
           CAST(lead(prd_start_dt) OVER (PARTITION BY src_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) - 1 AS DATE) AS prd_end_dt
    FROM (SELECT *, prd_key AS src_key FROM crm_prd_info) p
),
sales_raw AS (
    SELECT *,
           CASE WHEN sls_price IS NULL OR sls_price = 0
                THEN CASE WHEN sls_quantity <> 0 THEN (CAST(sls_quantity AS BIGINT) * abs(sls_sales)) // abs(sls_quantity) END
                ELSE CAST(sls_quantity AS BIGINT) * abs(sls_price) END AS rec_sales
    FROM crm_sales_details
),
silver_sales AS (
    SELECT sls_ord_num,
           sls_prd_key,
           sls_cust_id,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> rec_sales THEN rec_sales ELSE sls_sales END AS INTEGER) AS sls_sales,
           nullif(sls_quantity, 0) AS sls_quantity,
           CAST(CASE WHEN sls_price IS NULL OR sls_price = 0
                     THEN CASE WHEN sls_quantity <> 0 AND sls_sales IS NOT NULL
                               THEN sign(sls_sales) * sign(sls_quantity) * ((2 * abs(CAST(sls_sales AS BIGINT)) + abs(sls_quantity)) // (2 * abs(sls_quantity))) END
                     WHEN sls_price < 0 THEN -sls_price
                     ELSE sls_price END AS INTEGER) AS sls_price
    FROM sales_raw
),
silver_demographics AS (
    SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > DATE '2027-01-01' THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
                WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                WHEN cntry IS NULL OR cntry = '' THEN 'n/a'
                ELSE trim(cntry, ' ') END AS cntry
    FROM erp_loc_a101
),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY c.cst_id, c.cst_key) AS customer_key,
           c.cst_id AS customer_id,
           c.cst_key AS customer_number,
           c.cst_firstname AS first_name,
           c.cst_lastname AS last_name,
           l.cntry AS country,
           c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birth_date,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON d.cid = c.cst_key
    LEFT JOIN silver_locations l ON l.cid = c.cst_key
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST, p.prd_id) AS product_key,
           p.prd_id AS product_id,
           p.prd_key AS product_number,
           p.prd_nm AS product_name,
           p.cat_id AS category_id,
           c.cat AS category,
           c.subcat AS subcategory,
           c.maintenance,
           p.prd_cost AS cost,
           p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN erp_px_cat_g1v2 c ON c.id = p.cat_id
    WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number,
           p.product_key,
           c.customer_key,
           s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date,
           s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity,
           s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
),
dated_fact AS (
    SELECT * FROM fact_sales WHERE order_date IS NOT NULL
)
