-- Lags, rolling statistics and differences of every meter.
SELECT meter_id, period_start, mean_kwh,
       CASE WHEN n_lags >= 1 THEN lag(mean_kwh, 1) OVER past END AS lag_1,
       CASE WHEN n_lags >= 2 THEN lag(mean_kwh, 2) OVER past END AS lag_2,
       CASE WHEN n_lags >= 3 THEN lag(mean_kwh, 3) OVER past END AS lag_3,
       CASE WHEN n_lags >= 4 THEN lag(mean_kwh, 4) OVER past END AS lag_4,
       CASE WHEN n_lags >= 5 THEN lag(mean_kwh, 5) OVER past END AS lag_5,
       CASE WHEN n_lags >= 6 THEN lag(mean_kwh, 6) OVER past END AS lag_6,
       CASE WHEN n_lags >= 7 THEN lag(mean_kwh, 7) OVER past END AS lag_7,
       CASE WHEN n_lags >= 8 THEN lag(mean_kwh, 8) OVER past END AS lag_8,
       CASE WHEN n_lags >= 9 THEN lag(mean_kwh, 9) OVER past END AS lag_9,
       CASE WHEN n_lags >= 10 THEN lag(mean_kwh, 10) OVER past END AS lag_10,
       avg(mean_kwh) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
       stddev_samp(mean_kwh) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3,
       avg(mean_kwh) OVER (past ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_mean_5,
       stddev_samp(mean_kwh) OVER (past ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_std_5,
       avg(mean_kwh) OVER (past ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       stddev_samp(mean_kwh) OVER (past ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
       mean_kwh - lag_1 AS diff_1, mean_kwh - lag_2 AS diff_2
FROM (
    SELECT *, least(10, count(*) FILTER (NOT is_test) OVER (PARTITION BY meter_id) // 3) AS n_lags
    FROM (${series_prepare})
)
WINDOW past AS (PARTITION BY meter_id ORDER BY point_no)
QUALIFY n_lags >= 3 AND point_no > greatest(n_lags, 7)
