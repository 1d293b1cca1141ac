-- Every meter resampled to the frequency that its median gap implies.
WITH readings AS (
    SELECT *, epoch_us(read_at) - lag(epoch_us(read_at)) OVER (PARTITION BY meter_id ORDER BY read_at) AS gap
    FROM meter_readings WHERE read_at IS NOT NULL AND isfinite(kwh)
), frequencies AS (
    SELECT meter_id, median(gap) / 3600e6 AS gap_hours,
           CASE WHEN count(*) < 3 THEN 'day' WHEN gap_hours <= 2 THEN 'hour' WHEN gap_hours <= 48 THEN 'day'
                WHEN gap_hours <= 840 THEN 'month' ELSE 'year' END AS frequency
    FROM readings GROUP BY meter_id
), points AS (
    SELECT meter_id, date_trunc(frequency, read_at) AS period_start, frequency, count(*) AS n_readings,
           avg(kwh) AS mean_kwh, CASE frequency WHEN 'hour' THEN 24 WHEN 'month' THEN 12 ELSE 7 END AS cycle
    FROM readings JOIN frequencies USING (meter_id) GROUP BY ALL
)
SELECT * EXCLUDE (cycle, n), point_no > 4 * n // 5 AS is_test, CASE WHEN n >= 2 * cycle THEN cycle END AS season
FROM (
    SELECT *, (row_number() OVER (PARTITION BY meter_id ORDER BY period_start))::INT AS point_no,
           count(*) OVER (PARTITION BY meter_id) AS n
    FROM points
)
