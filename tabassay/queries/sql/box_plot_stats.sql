-- Quartiles, whiskers and far points of every measurement.
WITH numbers AS (${battery_numbers}),
boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75,
           q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM numbers GROUP BY feature
)
SELECT feature AS column_name, count(x) AS n, q25, q50, q75,
       least(min(x) FILTER (x >= low), q25) AS whisker_low, greatest(max(x) FILTER (x <= high), q75) AS whisker_high,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM numbers JOIN boxes USING (feature) GROUP BY feature, q25, q50, q75
