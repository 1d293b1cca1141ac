-- Every measure on three scales.
WITH numbers AS (SELECT * FROM (${shipment_numbers}) WHERE is_measure),
scales AS (
    SELECT column_name, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS low, max(x) - min(x) AS width,
           median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM numbers GROUP BY ALL
)
SELECT shipment_id, column_name, (x - mean) / coalesce(nullif(std, 0), 1) AS standard,
       (x - low) / coalesce(nullif(width, 0), 1) AS minmax, (x - middle) / coalesce(nullif(iqr, 0), 1) AS robust
FROM numbers JOIN scales USING (column_name)
