-- Order lines whose product or customer is unknown to silver.
SELECT sls_ord_num, 'product' AS check_name, sls_prd_key AS key_value FROM crm_sales_details s
WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
UNION ALL
SELECT sls_ord_num, 'customer', CAST(sls_cust_id AS VARCHAR) FROM crm_sales_details s
WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
