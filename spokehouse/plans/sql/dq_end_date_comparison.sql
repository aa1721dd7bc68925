-- Source and rebuilt end dates for keys with several versions.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) - 1 AS DATE) AS prd_end_dt_test
FROM crm_prd_info WHERE prd_key IN (SELECT prd_key FROM crm_prd_info GROUP BY prd_key HAVING count(*) > 1)
