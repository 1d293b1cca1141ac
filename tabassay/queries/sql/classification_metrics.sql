-- The scores of every classifier of every run, with the area under the ROC curve from mean ranks.
WITH scores AS (${class_scores}),
log AS (${class_predictions}),
usable AS (
    SELECT run_id, model, row_id FROM log JOIN scores USING (run_id, model) WHERE support > 0
    GROUP BY ALL HAVING bool_and(coalesce(isfinite(probs[class + 1]), false))
), ranks AS (
    SELECT run_id, model, class, actual = class AS is_positive, (rank() OVER curve + count(*) OVER curve) / 2 AS rank
    FROM log JOIN usable USING (run_id, model, row_id) JOIN scores USING (run_id, model)
    WHERE support > 0 AND (class = 1 OR NOT is_binary)
    WINDOW curve AS (PARTITION BY run_id, model, class ORDER BY probs[class + 1])
), areas AS (
    SELECT run_id, model, count(*) FILTER (is_positive) AS p,
           (sum(rank) FILTER (is_positive) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS area
    FROM ranks GROUP BY run_id, model, class
)
SELECT * FROM (
    SELECT run_id, model, max(n) AS n, sum(hits) / max(n) AS accuracy, sum(precision_score * weight) AS precision_score,
           sum(recall_score * weight) AS recall_score, sum(f1_score * weight) AS f1_score
    FROM scores GROUP BY run_id, model
) LEFT JOIN (SELECT run_id, model, sum(area * p) / nullif(sum(p), 0) AS auc_roc FROM areas GROUP BY ALL) USING (run_id, model)
