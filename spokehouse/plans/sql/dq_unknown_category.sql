-- Products whose derived category id is not in the list.
SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS prd_cat FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE c.id = replace(substr(p.prd_key, 1, 5), '-', '_'))
