-- Per-class scores of each run's three best classifiers, with their averages.
WITH best AS (SELECT *, sum(hits) OVER (PARTITION BY run_id, model) / n AS accuracy FROM (${best_class_scores}))
SELECT run_id, model, class::VARCHAR AS entry, precision_score, recall_score, f1_score, support, accuracy FROM best
UNION ALL
SELECT run_id, model, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), n, accuracy
FROM best GROUP BY run_id, model, n, accuracy
UNION ALL
SELECT run_id, model, 'weighted avg', sum(precision_score * support) / n, sum(recall_score * support) / n,
       sum(f1_score * support) / n, n, accuracy
FROM best GROUP BY run_id, model, n, accuracy
