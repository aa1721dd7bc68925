-- Customer dimension with every validity interval and its own surrogate keys.
WITH versions AS (
    SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_id <> 0 AND cst_create_date IS NOT NULL
),
intervals AS (
    SELECT cst_id, cst_create_date,
           CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to
    FROM (SELECT DISTINCT cst_id, cst_create_date FROM versions)
)
SELECT row_number() OVER (ORDER BY v.cst_id, v.cst_create_date) AS customer_key,
       v.cst_id AS customer_id,
       v.cst_key AS customer_number,
       trim(v.cst_firstname, ' ') AS first_name,
       trim(v.cst_lastname, ' ') AS last_name,
       l.cntry AS country,
       CASE upper(trim(v.cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS marital_status,
       CASE upper(trim(v.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birth_date,
       v.cst_create_date AS valid_from,
       i.valid_to,
       i.valid_to IS NULL AS is_current
FROM versions v
JOIN intervals i ON i.cst_id = v.cst_id AND i.cst_create_date = v.cst_create_date
LEFT JOIN silver_demographics d ON d.cid = v.cst_key
LEFT JOIN silver_locations l ON l.cid = v.cst_key
