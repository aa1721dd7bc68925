-- Lines ordered after they shipped or fell due.
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
