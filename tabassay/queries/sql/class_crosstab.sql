-- The share of each outcome within each category.
WITH counts AS (
    SELECT column_name, category, class_name, count(*) AS size FROM (${shipment_groups})
    WHERE class_name IS NOT NULL AND column_name != 'outcome' GROUP BY ALL
)
SELECT column_name, category, class_name, coalesce(size, 0) AS n, n / total AS share
FROM (SELECT column_name, category, sum(size) AS total FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT column_name, class_name FROM counts) USING (column_name)
LEFT JOIN counts USING (column_name, category, class_name)
