-- Validity intervals of every CRM customer record version.
WITH r AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_id <> 0 AND cst_create_date IS NOT NULL),
d AS (SELECT cst_id, cst_create_date, CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to
      FROM (SELECT DISTINCT cst_id, cst_create_date FROM r))
SELECT r.cst_id, r.cst_key, trim(r.cst_firstname, ' ') AS cst_firstname, trim(r.cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(r.cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(r.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       r.cst_create_date AS valid_from, d.valid_to, d.valid_to IS NULL AS is_current
FROM r JOIN d USING (cst_id, cst_create_date)
