-- Product dimension of current versions.
SELECT * FROM dim_products
