-- Complete checks that are extreme in any measure.
WITH centered AS (
    SELECT check_id, column_name, abs(x - median(x) OVER measure) AS gap,
           coalesce(abs(x - avg(x) OVER measure) / nullif(stddev_pop(x) OVER measure, 0), 0) AS z,
           quantile_cont(x, 0.25) OVER measure AS q1, quantile_cont(x, 0.75) OVER measure AS q3,
           greatest(q1 - x, x - q3) - 1e-9 AS beyond
    FROM (${engine_numbers}) WHERE is_complete
    WINDOW measure AS (PARTITION BY column_name)
)
SELECT check_id, bool_or(beyond > 1.5 * (q3 - q1)) AS iqr_15, bool_or(beyond > 2 * (q3 - q1)) AS iqr_20,
       max(z) > 3 AS z_30, max(z) > 2.5 AS z_25, coalesce(bool_or(0.6745 * gap / nullif(mad, 0) > 3.5), false) AS modified_z,
       max(z) AS max_abs_z
FROM (SELECT *, median(gap) OVER (PARTITION BY column_name) AS mad FROM centered) GROUP BY check_id
