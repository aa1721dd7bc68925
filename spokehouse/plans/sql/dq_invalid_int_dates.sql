-- Non-positive or malformed integer dates.
SELECT sls_ord_num, 'sls_order_dt' AS column_name, nullif(sls_order_dt, 0) AS raw_value FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
UNION ALL SELECT sls_ord_num, 'sls_ship_dt', nullif(sls_ship_dt, 0) FROM crm_sales_details WHERE sls_ship_dt <= 0
UNION ALL SELECT sls_ord_num, 'sls_due_dt', nullif(sls_due_dt, 0) FROM crm_sales_details WHERE sls_due_dt <= 0
