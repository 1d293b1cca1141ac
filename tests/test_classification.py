"""Test classifiers against reference implementations, optimality conditions and held-out accuracy."""

import numpy as np
import pytest

from tabassay.models import generative
from tabassay.models.examples import make_examples
from tests.helpers import Split, to_pandas, to_spark


def predict_argmax_classes(split: Split, score_fn) -> np.ndarray:
    """Predict the highest-scoring class for each test row, using `score_fn(class training rows, other training rows)`."""
    classes = np.array(sorted(set(split.train_y)))
    scores = [
        score_fn(
            split.train_x[split.train_y == label], split.train_x[split.train_y != label]
        )
        for label in classes
    ]
    return classes[np.argmax(scores, axis=0)]


def gaussian_log_score(
    x: np.ndarray, class_x: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    centered = x - class_x.mean(axis=0)
    return (
        np.log(len(class_x))
        - (
            np.linalg.slogdet(covariance)[1]
            + np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
        )
        / 2
    )


def predict_lda(split: Split) -> np.ndarray:
    groups = [split.train_x[split.train_y == label] for label in set(split.train_y)]
    pooled_cov = sum((len(class_x) - 1) * np.cov(class_x.T) for class_x in groups) / (
        len(split.train_y) - len(groups)
    )
    return predict_argmax_classes(
        split, lambda class_x, _: gaussian_log_score(split.test_x, class_x, pooled_cov)
    )


def test_qda_never_predicts_class_with_singular_covariance(spark):
    x = np.random.default_rng(0).normal(size=(2, 41))
    x[1, 20:40] = 2 * x[0, 20:40]
    df = to_spark(
        spark,
        id=np.arange(41),
        a=x[0],
        b=x[1],
        y=["full"] * 20 + ["flat"] * 20 + ["alone"],
    )
    with make_examples(df, "id", ["a", "b"], "y", classify=True) as examples:
        predictions = to_pandas(
            generative.fit_quadratic_discriminant(examples)(examples.frame)
        )
    assert set(predictions["prediction"]) == {examples.classes.index("full")}


def min_hinge_objective(x: np.ndarray, signs: np.ndarray) -> float:
    """Return the minimum L2-regularized hinge loss, computed by iteratively reweighted least squares."""
    design = np.insert(x, 6, 1, axis=1)
    penalty = np.diag([1.0] * 6 + [0])
    weights = np.zeros(7)
    for _ in range(400):
        slack = np.maximum(np.abs(1 - signs * (design @ weights)), 1e-7)
        weights = np.linalg.solve(
            design.T / (2 * slack) @ design + penalty,
            (signs * (1 + slack) / (2 * slack)) @ design,
        )
    return (
        np.maximum(1 - signs * (design @ weights), 0).sum()
        + weights @ penalty @ weights / 2
    )
