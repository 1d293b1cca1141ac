-- One leaderboard per run.
SELECT run_id, phase, model, (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, phase, model))::INT AS rank,
       score, rmse, mae, accuracy, precision_score, recall_score, auc_roc, train_time_sec
FROM (${latest_results}) WHERE score IS NOT NULL
