-- ERP ids matching no silver customer number after repair.
WITH r AS (
    SELECT 'erp_cust_az12' AS table_name, cid, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS repaired_cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101)
SELECT table_name, cid, repaired_cid, count(*) AS occurrences FROM r
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = r.repaired_cid)
GROUP BY table_name, cid, repaired_cid
