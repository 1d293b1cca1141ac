-- One-against-rest scores of every class of every logged classifier, and the class's weight in the model's scores.
WITH log AS (${class_predictions}),
counts AS (
    SELECT run_id, model, class, count(*) AS n, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS calls, count(*) FILTER (actual = class AND predicted = class) AS hits
    FROM log JOIN (SELECT DISTINCT run_id, model, unnest([actual, predicted]) AS class FROM log) USING (run_id, model)
    GROUP BY ALL
)
SELECT *, hits / greatest(calls, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
       2 * hits / (support + calls) AS f1_score, bool_and(class IN (0, 1)) OVER (PARTITION BY run_id, model) AS is_binary,
       CASE WHEN is_binary THEN (class = 1)::INT ELSE support / n END AS weight
FROM counts
