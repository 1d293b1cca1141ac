"""Outlier-robust linear models, fitted on many small random subsets."""

import math
from dataclasses import dataclass

import numpy as np

from tabassay.functions.blocks import create_block_rng
from tabassay.functions.iteration import iterate_with_limit
from tabassay.functions.sql import literal
from tabassay.functions.statistics import summarize
from tabassay.models.examples import Examples
from tabassay.models.linear import LinearModel, fit_least_squares, ridge_from_moments
from tabassay.models.moments import compute_moments
from tabassay.settings import SEED

MIN_SUBSETS = 5_000
MAX_MEDIAN_PASSES = 1000


@dataclass(frozen=True)
class RansacModel(LinearModel):
    """A RANSAC fit. `is_inlier` is the SQL predicate on features and label that selects the rows it was fitted on."""

    is_inlier: str


def fit_ransac(examples: Examples, n_trials: int = 100) -> RansacModel:
    """Fit least squares on the inliers of the best of `n_trials` models fitted to minimal random subsets.

    A row is an inlier if its absolute residual is at most the median absolute deviation of the labels.
    All trials are scored in a single pass.
    """
    median = summarize(examples.frame, ["label"], [0.5])["label"].median
    deviations_df = examples.frame.selectExpr(
        f"abs(label - {literal(median)}) AS deviation"
    )
    residual_threshold = summarize(deviations_df, ["deviation"], [0.5])[
        "deviation"
    ].median

    subset_size = min(len(examples.names) + 1, examples.size)
    features, labels = examples.draw(n_trials * subset_size)
    rng = np.random.default_rng(SEED)
    subsets = (
        rng.choice(len(labels), subset_size, replace=False) for _ in range(n_trials)
    )
    trials = [
        ridge_from_moments(compute_moments(features[rows], labels[rows]))
        for rows in subsets
    ]
    coefs = np.array([t.slopes for t in trials]).T
    intercepts = np.array([t.intercept for t in trials])
    inlier_counts = examples.blocks.reduce(
        lambda _, x, y: (
            np.abs(x @ coefs + intercepts - y[:, None]) <= residual_threshold
        ).sum(axis=0)
    )

    best_model = trials[np.argmax(inlier_counts)]
    is_inlier = (
        f"abs(label - {best_model.expression()}) <= {literal(residual_threshold)}"
    )
    with examples.where(is_inlier) as inliers:
        best_model = fit_least_squares(inliers) if inliers.size else best_model
    return RansacModel(best_model.slopes, best_model.intercept, is_inlier)


def fit_theil_sen(examples: Examples) -> LinearModel:
    """Return the spatial median of least-squares fits on small random subsets that together cover all rows.

    The subset fits stay on the executors. Their median is computed with Weiszfeld's algorithm, one pass per iteration.
    """
    moments = examples.moments
    mean, std = moments.mean[:-1], moments.spread[:-1]
    subset_size = len(mean) + 1
    n_repeats = math.ceil(MIN_SUBSETS * subset_size / max(examples.size, 100))

    def fit_subsets(row_ids, features, labels):
        rng = create_block_rng(row_ids, SEED)
        size = min(subset_size, len(labels))
        shape = (math.ceil(len(labels) / size), size)
        rows = np.concatenate(
            [np.resize(rng.permutation(len(labels)), shape) for _ in range(n_repeats)]
        )
        x = ((features - mean) / std)[rows]
        y = labels[rows, None]
        x_mean = x.mean(axis=1, keepdims=True)
        y_mean = y.mean(axis=1, keepdims=True)
        coefs = np.linalg.pinv(x - x_mean, rcond=1e-10) @ (y - y_mean)
        return (np.concatenate([coefs, y_mean - x_mean @ coefs], axis=1)[:, :, 0],)

    def compute_weiszfeld_sums(params, estimate):
        inverse_distances = 1 / np.maximum(
            np.linalg.norm(params - estimate, axis=1), 1e-12 * moments.spread[-1]
        )
        return inverse_distances @ params, inverse_distances.sum()

    fits = examples.blocks.map(fit_subsets).cache()
    try:
        weighted_sum, total_weight = fits.reduce(
            lambda params: (len(params) * np.median(params, axis=0), len(params))
        )
        for _ in iterate_with_limit("the spatial median", MAX_MEDIAN_PASSES):
            estimate = weighted_sum / total_weight
            weighted_sum, total_weight = fits.reduce(
                lambda params: compute_weiszfeld_sums(params, estimate)
            )
            if (
                np.linalg.norm(weighted_sum / total_weight - estimate)
                <= 1e-5 * moments.spread[-1]
            ):
                break
    finally:
        fits.release()
    median = weighted_sum / total_weight
    return LinearModel(
        median[:-1] / std, float(median[-1] - mean @ (median[:-1] / std))
    )
