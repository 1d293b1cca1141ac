-- The phases of each run, compared.
SELECT *, best_score IS NOT NULL
          AND row_number() OVER (PARTITION BY run_id ORDER BY best_score DESC NULLS LAST, phase) = 1 AS is_winner
FROM (
    SELECT run_id, phase, count(*) AS n_models, count(*) - count(score) AS n_failed,
           first(model ORDER BY score DESC, model) FILTER (score IS NOT NULL) AS best_model,
           max(score) AS best_score, min(score) AS worst_score, quantile_cont(score, 0.25) AS q25,
           median(score) AS q50, quantile_cont(score, 0.75) AS q75
    FROM (${latest_results}) GROUP BY ALL
)
