-- The class scores of each run's three best classifiers.
WITH scores AS (${class_scores})
SELECT * FROM scores SEMI JOIN (
    SELECT run_id, model FROM scores GROUP BY run_id, model
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(sum(f1_score * weight), 6) DESC, model) <= 3
) USING (run_id, model)
