-- Hard, soft and accuracy-weighted votes of the five base classifiers.
WITH votes AS (
    SELECT *, list_position(['random_forest', 'gradient_boosting', 'extra_trees', 'knn_5', 'decision_tree'], model) AS member,
           greatest(avg((actual = predicted)::INT) OVER (PARTITION BY run_id, model), 0.01) AS weight
    FROM (${class_predictions}) WHERE member > 0
), backing AS (
    SELECT run_id, row_id, predicted, count(*) AS n, min(member) AS earliest,
           sum(weight) >= max(sum(weight)) OVER (PARTITION BY run_id, row_id) - 1e-9 AS is_heaviest
    FROM votes GROUP BY run_id, row_id, predicted
), chances AS (
    SELECT run_id, row_id, class, sum(p) >= max(sum(p)) OVER one_row - 1e-9 AS is_likeliest,
           sum(p) FILTER (member <= 3) >= max(sum(p) FILTER (member <= 3)) OVER one_row - 1e-9 AS is_likeliest_of_3
    FROM (SELECT *, unnest(probs) AS p, unnest(range(len(probs)))::INT AS class FROM votes)
    WHERE isfinite(p) GROUP BY run_id, row_id, class
    WINDOW one_row AS (PARTITION BY run_id, row_id)
)
SELECT run_id, row_id, n_members, hard_vote, soft_vote, soft_vote_top3, weighted_vote
FROM (
    SELECT run_id, row_id, sum(n)::INT AS n_members, first(predicted ORDER BY n DESC, predicted) AS hard_vote,
           arg_min(predicted, earliest) FILTER (is_heaviest) AS weighted_vote
    FROM backing GROUP BY ALL
) LEFT JOIN (
    SELECT run_id, row_id, min(class) FILTER (is_likeliest) AS soft_vote,
           min(class) FILTER (is_likeliest_of_3) AS soft_vote_top3
    FROM chances GROUP BY ALL
) USING (run_id, row_id)
