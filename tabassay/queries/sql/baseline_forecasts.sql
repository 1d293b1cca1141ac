-- Flat forecasts from the last training values, and their errors.
WITH points AS (${series_prepare}),
levels AS (
    SELECT meter_id, unnest(['naive', 'mean_3', 'mean_5', 'mean_7']) AS model,
           unnest([list_avg(latest[:size]) FOR size IN [1, 3, 5, 7]]) AS forecast
    FROM (SELECT meter_id, list(mean_kwh ORDER BY point_no DESC) AS latest FROM points WHERE NOT is_test GROUP BY ALL)
)
SELECT meter_id, model, count(*) AS n_test, forecast, avg(abs(mean_kwh - forecast)) AS mae,
       avg((mean_kwh - forecast) ^ 2) AS mse, sqrt(mse) AS rmse,
       100 * avg(abs((mean_kwh - forecast) / nullif(mean_kwh, 0))) AS mape
FROM points JOIN levels USING (meter_id) WHERE is_test GROUP BY meter_id, model, forecast
