-- Product versions whose number appears on no order line.
SELECT prd_id, prd_key, substr(prd_key, 7) AS product_number FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key = substr(p.prd_key, 7))
