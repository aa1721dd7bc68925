-- Missing, zero or negative measures.
SELECT sls_ord_num, 'sls_quantity' AS column_name, sls_quantity AS raw_value FROM crm_sales_details WHERE sls_quantity IS NULL OR sls_quantity <= 0
UNION ALL SELECT sls_ord_num, 'sls_price', sls_price FROM crm_sales_details WHERE sls_price IS NULL OR sls_price <= 0
UNION ALL SELECT sls_ord_num, 'sls_sales', sls_sales FROM crm_sales_details WHERE sls_sales IS NULL OR sls_sales <= 0
