-- The measures that are extreme against the complete checks before 2024.
WITH numbers AS (SELECT * FROM (${engine_numbers}) WHERE is_complete),
profile AS (
    SELECT column_name, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM numbers WHERE checked_at < TIMESTAMP '2024-01-01' GROUP BY ALL
)
SELECT check_id, column_name, x AS reading, (x - mean) / deviation AS z,
       greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9 AS by_iqr, abs(z) > 3 AS by_zscore
FROM numbers JOIN profile USING (column_name) WHERE by_iqr OR by_zscore
