-- The errors of every regression model of every run.
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY round(r2, 6) DESC NULLS LAST, model))::INT AS rank
FROM (
    SELECT run_id, model, count(*) AS n,
           CASE WHEN n = 1 THEN NULL WHEN min(actual) = max(actual) THEN (avg(e * e) = 0)::DOUBLE
                ELSE 1 - avg(e * e) / var_pop(actual) END AS r2,
           1 - (1 - r2) * (n - 1) / greatest(n - 11, 1) AS adjusted_r2,
           avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e) / greatest(abs(actual), 2 ^ (-52))) AS mape
    FROM (SELECT DISTINCT *, actual - predicted AS e FROM holdout_values WHERE isfinite(actual) AND isfinite(predicted))
    GROUP BY run_id, model
)
