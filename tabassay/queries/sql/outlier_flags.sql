-- The cells outside their column's quartile or z-score bounds.
WITH numbers AS (SELECT * FROM (${shipment_numbers}) WHERE is_measure),
spreads AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_samp(x) AS std
    FROM numbers GROUP BY ALL
), bounds AS (
    SELECT 'iqr' AS method, column_name, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM spreads
    UNION ALL SELECT 'zscore', column_name, mean - 3 * std, mean + 3 * std FROM spreads WHERE std > 0
)
SELECT method, column_name, shipment_id, x AS original, lower_bound, upper_bound,
       least(greatest(x, lower_bound), upper_bound) AS clipped
FROM numbers JOIN bounds USING (column_name)
WHERE x < lower_bound - 1e-9 OR x > upper_bound + 1e-9
