"""Evaluation metrics. Each function evaluates all groups of `keys`, such as runs and models, in one job.

Predictions have the columns `actual` and `predicted`. Classes are integer labels, and the optional array `probs`
holds each class's probability, or any score that increases monotonically with it.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabassay.functions.frames import aggregate, with_rank
from tabassay.functions.joins import lookup_join
from tabassay.functions.ordered import with_exclusive_cumsum
from tabassay.functions.sql import is_finite

CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

ERROR_METRIC_EXPRS = {
    "mae": "avg(abs(actual - predicted))",
    "mse": "avg(pow(actual - predicted, 2))",
    "rmse": "sqrt(avg(pow(actual - predicted, 2)))",
}
# Force exactly 0 for a constant column, where var_pop's online algorithm can leave a rounding error.
ACTUAL_VARIANCE_EXPR = "IF(min(actual) = max(actual), 0D, var_pop(actual))"


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(f"{is_finite('actual')} AND {is_finite('predicted')}")


def score_regression(
    predictions: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Compute n, r2, adjusted_r2, mae, mse, rmse and mape (as a fraction) over rows with finite values."""
    errors = aggregate(
        filter_finite_predictions(predictions),
        keys,
        n="count(*)",
        variance=ACTUAL_VARIANCE_EXPR,
        **ERROR_METRIC_EXPRS,
        mape=f"avg(abs(actual - predicted) / greatest(abs(actual), {sys.float_info.epsilon}D))",
    )
    r2 = "CASE WHEN n = 1 THEN NULL WHEN variance = 0 THEN double(mse = 0) ELSE 1 - mse / variance END"
    adjusted_r2 = f"1 - (1 - {r2}) * (n - 1) / greatest(n - {n_features} - 1, 1)"
    return errors.selectExpr(
        *keys,
        "n",
        f"{r2} AS r2",
        f"{adjusted_r2} AS adjusted_r2",
        *ERROR_METRIC_EXPRS,
        "mape",
    )


def score_forecasts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mae, mse, rmse and mape (as a percentage, over nonzero actual values)."""
    return aggregate(
        predictions,
        keys,
        **ERROR_METRIC_EXPRS,
        mape="100 * avg(abs(try_divide(actual - predicted, actual)))",
    )


def compute_confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per observed (actual, predicted) pair. All classification metrics except AUC derive from these."""
    return aggregate(
        predictions.where("predicted IS NOT NULL"),
        [*keys, "actual", "predicted"],
        n="count(*)",
    )


def score_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, accuracy, precision, recall and F1: for class 1 if the labels are 0/1, otherwise support-weighted."""
    avg_exprs = {
        metric: f"IF(every(class IN (0, 1)), sum(IF(class = 1, {metric}, 0)), {_weighted_avg_expr(metric)})"
        for metric in CLASS_METRICS
    }
    return aggregate(
        _compute_per_class_metrics(counts, keys),
        keys,
        n="sum(support)",
        accuracy="sum(hits) / sum(support)",
        **avg_exprs,
    )


def score_classification(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the metrics of `score_confusion_counts` plus the exact ROC AUC."""
    predictions = predictions.where("predicted IS NOT NULL")
    counts = compute_confusion_counts(predictions, keys)
    return score_confusion_counts(counts, keys).join(
        _compute_roc_auc(predictions, counts, keys), list(keys), "left"
    )


def select_top_models_by_f1(
    counts: DataFrame, group_keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the confusion counts of the `top_n` models by F1 in each group."""
    keys = [*group_keys, "model"]
    top_models = with_rank(
        score_confusion_counts(counts, keys),
        "round(f1_score, 6) DESC, model",
        group_keys,
    ).where(f"rank <= {top_n}")
    return counts.join(top_models.select(*keys), keys)


def build_confusion_matrices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build square confusion matrices in long format, filling unobserved class pairs with 0."""
    class_sets = aggregate(
        counts, keys, classes="array_union(collect_set(actual), collect_set(predicted))"
    )
    zero_counts = class_sets.selectExpr("*", "explode(classes) AS actual").selectExpr(
        *keys, "actual", "explode(classes) AS predicted", "0L AS n"
    )
    return aggregate(
        zero_counts.unionByName(counts), [*keys, "actual", "predicted"], n="sum(n)"
    )


def build_classification_reports(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one-vs-rest metrics for each class, followed by their macro and support-weighted averages."""

    def entry_expr(label: str, metric_exprs: Sequence[str], support: str) -> str:
        fields = ", ".join(
            f"{expr} AS {metric}" for metric, expr in zip(CLASS_METRICS, metric_exprs)
        )
        return f"struct({label} AS entry, {fields}, {support} AS support)"

    macro = entry_expr(
        "'macro avg'", [f"avg({metric})" for metric in CLASS_METRICS], "sum(support)"
    )
    weighted = entry_expr(
        "'weighted avg'",
        [_weighted_avg_expr(metric) for metric in CLASS_METRICS],
        "sum(support)",
    )
    reports = aggregate(
        _compute_per_class_metrics(counts, keys),
        keys,
        entries=f"collect_list({entry_expr('string(class)', CLASS_METRICS, 'support')}) || array({macro}, {weighted})",
        accuracy="sum(hits) / sum(support)",
    )
    return reports.selectExpr(*keys, "inline(entries)", "accuracy")


def _weighted_avg_expr(metric: str) -> str:
    return f"sum({metric} * support) / sum(support)"


def _compute_per_class_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    unpivoted = counts.selectExpr(
        *keys,
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L) AS (class, true_n, called, hit)",
    )
    class_totals = aggregate(
        unpivoted,
        [*keys, "class"],
        support="sum(true_n)",
        calls="sum(called)",
        hits="sum(hit)",
    )
    return class_totals.selectExpr(
        "*",
        "hits / greatest(calls, 1) AS precision_score",
        "hits / greatest(support, 1) AS recall_score",
        "2 * hits / (support + calls) AS f1_score",
    )


def _compute_roc_auc(
    predictions: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute AUC as the fraction of concordant (positive, negative) pairs, using cumulative negatives by score."""
    model_classes = aggregate(
        counts,
        keys,
        classes="collect_set(actual)",
        is_binary="every(actual IN (0, 1) AND predicted IN (0, 1))",
    )
    class_scores = (
        lookup_join(predictions, model_classes, keys)
        .where(f"forall(classes, class -> {is_finite('get(probs, class)')})")
        .selectExpr("*", "explode(IF(is_binary, array(1), classes)) AS class")
        .selectExpr(
            *keys,
            "class",
            "get(probs, class) AS score",
            "actual = class AS is_positive",
        )
    )
    curve_keys = [*keys, "class"]
    score_counts = aggregate(
        class_scores,
        [*curve_keys, "score"],
        positives="count_if(is_positive)",
        negatives="count_if(NOT is_positive)",
    )
    class_aucs = aggregate(
        with_exclusive_cumsum(
            score_counts, curve_keys, ["score"], "negatives", "beaten"
        ),
        curve_keys,
        support="sum(positives)",
        area="try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives))",
    )
    return aggregate(
        class_aucs, keys, auc_roc="try_divide(sum(area * support), sum(support))"
    )
