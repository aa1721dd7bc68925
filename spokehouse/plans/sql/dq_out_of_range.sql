-- Order dates and birth dates outside plausible bounds.
SELECT 'order_date' AS check_name, sls_ord_num, CAST(sls_order_dt AS VARCHAR) AS value FROM crm_sales_details
WHERE sls_order_dt < 19000101 OR sls_order_dt > 20500101
UNION ALL
SELECT DISTINCT 'birth_date', CAST(NULL AS VARCHAR), strftime(bdate, '%Y-%m-%d') FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2027-01-01'
