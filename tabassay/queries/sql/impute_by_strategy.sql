-- What each strategy puts in each missing cell.
WITH numbers AS (SELECT * FROM (${shipment_numbers}) WHERE is_measure),
categories AS (SELECT * FROM (${shipment_categories}) WHERE column_name NOT IN ('tariff', 'is_late', 'outcome')),
centers AS (SELECT column_name, avg(x) AS fill_mean, median(x) AS fill_median FROM numbers GROUP BY ALL),
number_modes AS (
    SELECT column_name, x AS commonest FROM numbers WHERE x IS NOT NULL GROUP BY column_name, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1
), text_modes AS (
    SELECT column_name, category AS commonest FROM categories WHERE category IS NOT NULL
    GROUP BY column_name, number, category
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, category) = 1
)
SELECT shipment_id, column_name, fill_mean, fill_median, coalesce(commonest, 0) AS fill_mode, NULL AS fill_text
FROM numbers JOIN centers USING (column_name) LEFT JOIN number_modes USING (column_name) WHERE x IS NULL
UNION ALL
SELECT shipment_id, column_name, NULL, NULL, NULL, coalesce(commonest, 'Unknown')
FROM categories LEFT JOIN text_modes USING (column_name) WHERE category IS NULL
