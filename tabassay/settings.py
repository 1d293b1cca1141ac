"""Default settings shared across jobs."""

SEED = 42

# One row in this many is held out for testing.
HOLDOUT_EVERY = 5

# Maximum distinct values for a column to be one-hot encoded, used as a grouping key or converted to itemset items.
LOW_CARDINALITY_THRESHOLD = 15

# A string column is inferred as a date column if its first N values are dates.
DATE_INFERENCE_SAMPLE_SIZE = 20

# Values within this tolerance of a bound count as in range, so floating-point error never produces an outlier.
BOUND_TOLERANCE = 1e-9

# The base models of every ensemble, in tie-breaking order.
ENSEMBLE_MEMBERS = (
    "random_forest",
    "gradient_boosting",
    "extra_trees",
    "knn_5",
    "decision_tree",
)
