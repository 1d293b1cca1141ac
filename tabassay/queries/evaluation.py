"""Queries that evaluate, ensemble and rank models from the logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.frames import with_rank
from tabassay.operators import metrics, voting
from tabassay.operators.leaderboard import compare_phases, current_results
from tabassay.plans.ranking import rank_logged_runs
from tabassay.session import materialize
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table

MODEL_KEY_COLUMNS = ["run_id", "model"]
# The logs do not record each model's feature count, so adjusted r2 assumes this value.
N_LOGGED_FEATURES = 10


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error metrics and r2 for each regression model, ranked by r2 within each run."""
    scores = metrics.score_regression(
        _read_deduplicated_predictions(spark, sf_dir, "holdout_values"),
        MODEL_KEY_COLUMNS,
        N_LOGGED_FEATURES,
    )
    return with_rank(scores, "round(r2, 6) DESC, model", ["run_id"])


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC for each classifier in each run."""
    return metrics.score_classification(
        materialize(
            _read_deduplicated_predictions(spark, sf_dir, "holdout_classes", "probs")
        ),
        MODEL_KEY_COLUMNS,
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build full confusion matrices for each run's top three classifiers by F1."""
    return metrics.build_confusion_matrices(
        _select_best_classifiers(spark, sf_dir), MODEL_KEY_COLUMNS
    )


def per_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-class and average precision, recall and F1 for each run's top three classifiers by F1."""
    return metrics.build_classification_reports(
        _select_best_classifiers(spark, sf_dir), MODEL_KEY_COLUMNS
    )


def vote_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ensemble the base classifiers by hard, soft and accuracy-weighted voting on each holdout row."""
    return voting.vote_on_classes(read_table(spark, sf_dir, "holdout_classes"))


def average_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ensemble the base regressors by simple and performance-weighted averaging on each holdout row."""
    return voting.average_predictions(read_table(spark, sf_dir, "holdout_values"))


def blend_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a ridge regression per run that blends the predictions of its base models."""
    return voting.fit_blends(read_table(spark, sf_dir, "holdout_values"))


def grand_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one leaderboard per run from the latest results of all its phases, and save it with a per-run report."""
    return rank_logged_runs(
        read_table(spark, sf_dir, "model_results"),
        OutputFolder.for_job(spark, "grand_ranking"),
    )


def phase_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the phases of each run by model count, best model and score distribution."""
    return compare_phases(current_results(read_table(spark, sf_dir, "model_results")))


def _read_deduplicated_predictions(
    spark: SparkSession, sf_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read a prediction log and drop duplicate rows caused by repeated writes."""
    return (
        read_table(spark, sf_dir, table)
        .select(*MODEL_KEY_COLUMNS, "row_id", "actual", "predicted", *extra_columns)
        .distinct()
    )


def _select_best_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    counts = metrics.compute_confusion_counts(
        _read_deduplicated_predictions(spark, sf_dir, "holdout_classes"),
        MODEL_KEY_COLUMNS,
    )
    return metrics.select_top_models_by_f1(counts, ["run_id"])
