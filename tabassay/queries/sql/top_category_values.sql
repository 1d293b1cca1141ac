-- The five most frequent values of each categorical column.
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS rank,
       category, count(*) AS n
FROM (${shipment_categories})
WHERE category IS NOT NULL AND column_name NOT IN ('fragile', 'insured')
GROUP BY column_name, category
QUALIFY rank <= 5
