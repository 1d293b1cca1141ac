-- The latest results of each phase, each once, with a null score for a failed model.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score)
FROM (
    SELECT *, CASE problem_type WHEN 'regression' THEN r2 WHEN 'classification' THEN f1_score END AS score
    FROM model_results QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, phase)
)
