-- Plain and skill-weighted means of the five base regression models.
WITH votes AS (
    SELECT DISTINCT *,
           list_position(['random_forest', 'gradient_boosting', 'extra_trees', 'knn_5', 'decision_tree'], model) AS member
    FROM holdout_values WHERE member > 0 AND isfinite(actual) AND isfinite(predicted)
), skills AS (
    SELECT run_id, model, greatest(1 - avg((actual - predicted) ^ 2) / nullif(var_pop(actual), 0), 0.01) AS weight
    FROM votes GROUP BY ALL
)
SELECT run_id, row_id, count(*)::INT AS n_members, avg(predicted) AS voting,
       avg(predicted) FILTER (member <= 3) AS voting_top3, sum(predicted * weight) / sum(weight) AS weighted
FROM votes JOIN skills USING (run_id, model) GROUP BY ALL
