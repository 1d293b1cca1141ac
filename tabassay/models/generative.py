"""Classifiers fitted from per-class statistics: naive Bayes, discriminant analysis and nearest centroid."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tabassay.functions.frames import aggregate
from tabassay.functions.matrices import matrix_udf, product
from tabassay.functions.sql import array_of, literal, array_argmax, sum_of
from tabassay.models.examples import Examples, Model
from tabassay.models.linear import LinearModel, OneVsRestModel, linear_score
from tabassay.models.moments import fit_whitening

# Fraction of the largest feature variance that is added to every variance in Gaussian naive Bayes.
VARIANCE_SMOOTHING = 1e-9


class SingularCovarianceError(ValueError):
    """Raised when a model requires an invertible covariance matrix but the estimate is singular."""


def fit_gaussian_bayes(examples: Examples) -> Model:
    smoothing = VARIANCE_SMOOTHING * examples.moments.variance[:-1].max() or 1.0
    scores = []
    for group in examples.class_moments:
        variance = group.variance + smoothing
        deviations = (
            f"(features[{i}] - {literal(mean)})" for i, mean in enumerate(group.mean)
        )
        squares = sum_of(
            f"{diff} * {diff} / {literal(2 * var)}"
            for diff, var in zip(deviations, variance)
        )
        scores.append(
            f"{literal(np.log(group.n) - np.log(variance).sum() / 2)} - {squares}"
        )
    return _model_from_log_scores(scores)


def fit_bernoulli_bayes(examples: Examples) -> Model:
    """Fit Bernoulli naive Bayes with Laplace smoothing. Features are binarised as `x > 0`."""
    positive_counts = array_of(
        f"count_if(features[{i}] > 0)" for i in range(len(examples.names))
    )
    scores = []
    for _, n, n_positive in sorted(
        aggregate(
            examples.frame, ["label"], n="count(*)", n_on=positive_counts
        ).collect()
    ):
        probs = (np.array(n_positive) + 1) / (n + 2)
        terms = (
            f"IF(features[{i}] > 0, {literal(np.log(p))}, {literal(np.log1p(-p))})"
            for i, p in enumerate(probs)
        )
        scores.append(f"{literal(np.log(n))} + {sum_of(terms)}")
    return _model_from_log_scores(scores)


def fit_complement_bayes(
    examples: Examples, low: np.ndarray | float = 0.0, scale: np.ndarray | float = 1.0
) -> Model:
    """Fit complement naive Bayes. Features are rescaled to (x - low) / scale, which must be non-negative."""
    if (examples.moments.low[:-1] < low).any():
        raise ValueError("complement naive Bayes needs features that are not negative")
    class_sums = np.array(
        [group.n * (group.mean - low) / scale for group in examples.class_moments]
    )
    complement_sums = class_sums.sum(axis=0) - class_sums + 1
    coefs = (
        -np.log(complement_sums / complement_sums.sum(axis=1, keepdims=True)) / scale
    )
    return _model_from_log_scores(
        [linear_score(row, -np.sum(row * low)) for row in coefs]
    )


def fit_linear_discriminant(examples: Examples, allow_singular: bool = True) -> Model:
    """Fit LDA with a pooled covariance matrix. If it is singular, zero-variance directions are dropped."""
    groups = examples.class_moments
    center = examples.moments.mean[:-1]
    whitening = fit_whitening(
        sum(group.scatter for group in groups) / max(examples.size - len(groups), 1)
    )
    if whitening.is_singular and not allow_singular:
        raise SingularCovarianceError("the pooled covariance is singular")
    scores = []
    for group in groups:
        offset = (group.mean - center) @ whitening.matrix
        coefs = whitening.matrix @ offset
        scores.append(
            linear_score(coefs, np.log(group.n) - offset @ offset / 2 - center @ coefs)
        )
    return _model_from_log_scores(scores)


def fit_quadratic_discriminant(examples: Examples) -> Model:
    """Fit QDA with one covariance matrix per class. A class with a singular covariance is never predicted."""
    groups = examples.class_moments
    whitenings = [
        fit_whitening(group.scatter / max(group.n - 1, 1)) for group in groups
    ]
    if all(whitening.is_singular for whitening in whitenings):
        raise SingularCovarianceError("every class has a singular covariance")

    def compute_log_scores(features: np.ndarray) -> np.ndarray:
        scores = np.full((len(features), len(groups)), -np.inf)
        for class_index, (group, whitening) in enumerate(zip(groups, whitenings)):
            if not whitening.is_singular:
                squared_distances = (
                    product(features - group.mean, whitening.matrix) ** 2
                ).sum(axis=1)
                scores[:, class_index] = (
                    np.log(group.n)
                    - (whitening.log_determinant + squared_distances) / 2
                )
        return scores

    return partial(
        _with_probabilities, log_scores=matrix_udf(compute_log_scores, "array<double>")
    )


def fit_nearest_centroid(examples: Examples) -> Model:
    """Fit a classifier that predicts the class with the nearest mean. Its `scores` column is null."""
    center = examples.moments.mean[:-1]
    offsets = [group.mean - center for group in examples.class_moments]
    classifier = OneVsRestModel(
        [LinearModel(offset, -offset @ (center + offset / 2)) for offset in offsets]
    )
    return lambda df: classifier(df).withColumn(
        "scores", lit(None).cast("array<double>")
    )


def _model_from_log_scores(log_scores: Sequence[str]) -> Model:
    return partial(_with_probabilities, log_scores=expr(array_of(log_scores)))


def _with_probabilities(df: DataFrame, log_scores: Column) -> DataFrame:
    unnormalized_df = df.withColumn("_logs", log_scores).selectExpr(
        "*", "transform(_logs, x -> exp(x - array_max(_logs))) AS _odds"
    )
    return unnormalized_df.selectExpr(
        "*",
        "transform(_odds, x -> x / aggregate(_odds, 0D, (total, y) -> total + y)) AS scores",
        f"double({array_argmax('_logs')}) AS prediction",
    ).drop("_logs", "_odds")
