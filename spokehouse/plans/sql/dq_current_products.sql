-- Current silver product versions with start date.
SELECT prd_id, prd_start_dt AS start_date FROM silver_products WHERE prd_end_dt IS NULL
