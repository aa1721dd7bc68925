-- Standardised gender and country values.
SELECT 'gen' AS column_name, gen AS value, count(*) AS occurrences FROM silver_demographics GROUP BY gen
UNION ALL SELECT 'cntry', cntry, count(*) FROM silver_locations GROUP BY cntry
