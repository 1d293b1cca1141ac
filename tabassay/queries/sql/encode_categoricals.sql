-- The code of every category.
WITH cells AS (SELECT * FROM (${shipment_categories}) WHERE column_name != 'is_late'),
methods AS (
    SELECT column_name,
           CASE WHEN column_name = 'outcome' THEN 'label'
                WHEN count(number) + count(*) FILTER (category NOT IN ('True', 'False', 'true', 'false', '0', '1')) = 0
                    THEN 'boolean'
                WHEN count(DISTINCT category) <= 15 THEN 'one_hot' ELSE 'label' END AS method
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, method, coalesce(category, 'nan') AS label, CASE WHEN method != 'label' THEN number END AS size,
           count(*) AS n
    FROM cells JOIN methods USING (column_name) WHERE category IS NOT NULL OR method = 'label' GROUP BY ALL
), placed AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY size, label) - 1 AS place FROM counts)
SELECT column_name, label AS category, method,
       CASE WHEN method != 'one_hot' THEN column_name WHEN place > 0 THEN column_name || '_' || label END AS output_column,
       CASE method WHEN 'boolean' THEN (label IN ('True', 'true', '1'))::INT WHEN 'one_hot' THEN (place > 0)::INT
                   ELSE place::INT END AS code,
       n
FROM placed
