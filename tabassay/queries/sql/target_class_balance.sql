-- The size of every class of the two class targets.
SELECT column_name AS target, category AS class_name, n, count(*) OVER classes AS n_classes,
       min(n) OVER classes / max(n) OVER classes AS balance_ratio
FROM (
    SELECT column_name, category, count(*) AS n FROM (${shipment_categories})
    WHERE category IS NOT NULL AND column_name IN ('is_late', 'outcome') GROUP BY ALL
)
WINDOW classes AS (PARTITION BY column_name)
