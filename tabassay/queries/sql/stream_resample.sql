-- Every meter's daily mean.
SELECT meter_id, read_at::DATE AS read_on, count(*) AS n_readings, avg(kwh) AS mean_kwh
FROM meter_readings WHERE read_at IS NOT NULL AND isfinite(kwh) GROUP BY ALL
