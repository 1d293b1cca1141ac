-- The cells of the categorical columns that have 2 to 15 values.
SELECT * FROM (${shipment_categories})
WHERE category IS NOT NULL
QUALIFY count(DISTINCT category) OVER (PARTITION BY column_name) BETWEEN 2 AND 15
