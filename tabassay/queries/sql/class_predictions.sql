-- The logged class predictions, each once.
SELECT DISTINCT * FROM holdout_classes WHERE predicted IS NOT NULL
