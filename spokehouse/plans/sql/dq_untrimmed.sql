-- Values with leading or trailing spaces.
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value, count(*) AS occurrences FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ') GROUP BY cst_firstname
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value, count(*) AS occurrences FROM crm_cust_info WHERE cst_lastname <> trim(cst_lastname, ' ') GROUP BY cst_lastname
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value, count(*) AS occurrences FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, sls_ord_num AS value, count(*) AS occurrences FROM crm_sales_details WHERE sls_ord_num <> trim(sls_ord_num, ' ') GROUP BY sls_ord_num
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value, count(*) AS occurrences FROM erp_px_cat_g1v2 WHERE cat <> trim(cat, ' ') GROUP BY cat
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value, count(*) AS occurrences FROM erp_px_cat_g1v2 WHERE subcat <> trim(subcat, ' ') GROUP BY subcat
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value, count(*) AS occurrences FROM erp_px_cat_g1v2 WHERE maintenance <> trim(maintenance, ' ') GROUP BY maintenance
