-- Bronze key candidates that repeat or are NULL.
SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), count(*) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL SELECT 'crm_sales_details', sls_ord_num, count(*) FROM crm_sales_details GROUP BY sls_ord_num HAVING count(*) > 1 OR sls_ord_num IS NULL
