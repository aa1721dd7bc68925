-- Lines whose sales differ from quantity times price.
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price FROM crm_sales_details
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
