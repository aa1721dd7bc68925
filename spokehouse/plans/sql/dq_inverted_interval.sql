-- Product versions starting after they end.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_start_dt > prd_end_dt
