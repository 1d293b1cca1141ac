-- Square confusion matrices of each run's three best classifiers.
WITH best AS (${best_class_scores})
SELECT run_id, model, actual, predicted, coalesce(size, 0) AS n
FROM (SELECT run_id, model, class AS actual FROM best)
JOIN (SELECT run_id, model, class AS predicted FROM best) USING (run_id, model)
LEFT JOIN (
    SELECT run_id, model, actual, predicted, count(*) AS size FROM (${class_predictions}) GROUP BY ALL
) USING (run_id, model, actual, predicted)
