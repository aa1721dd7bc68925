-- CRM and ERP gender pairs with the dimension's choice.
SELECT DISTINCT c.cst_gndr, d.gen, CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS test
FROM silver_customers c LEFT JOIN silver_demographics d ON d.cid = c.cst_key
ORDER BY cst_gndr ASC NULLS FIRST, gen ASC NULLS FIRST
