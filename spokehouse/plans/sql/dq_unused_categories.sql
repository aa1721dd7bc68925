-- Categories no silver product uses.
SELECT id FROM erp_px_cat_g1v2 c WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.cat_id = c.id)
