-- The frequent combinations of quarters of the engine measures.
WITH numbers AS (${engine_numbers}),
cuts AS (SELECT column_name, quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS edges FROM numbers GROUP BY ALL),
items AS (
    SELECT check_id AS id,
           column_name || CASE WHEN x <= edges[2] THEN '_low' WHEN x <= edges[3] THEN '_med_low'
                               WHEN x <= edges[4] THEN '_med_high' WHEN x <= edges[5] THEN '_high' END AS item
    FROM numbers JOIN cuts USING (column_name) WHERE list_unique(edges) = 5
), total AS (SELECT count(*) AS transactions FROM engine_checks)
${itemset_table}
