-- Product versions with a missing start or end date.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_start_dt IS NULL OR prd_end_dt IS NULL
