-- Fact rows without a customer or product key.
SELECT * FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL
