"""Registry of the named models compared in benchmarks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tabassay.models import (
    adaboost,
    convex,
    generative,
    linear,
    online,
    robust,
    spark_ml,
)
from tabassay.models.examples import Examples, Learner, Model, with_scores
from tabassay.models.kernels import cubic, fit_kernel_logistic, fit_with_kernel
from tabassay.models.nearest import fit_neighbors
from tabassay.models.neural import fit_network

# The polynomial model has a term for every pair of features, so it is skipped above this feature count.
MAX_POLYNOMIAL_FEATURES = 15

_COMMON_LEARNERS = {
    "gradient_boosting": spark_ml.fit_boosting,
    "bagging": spark_ml.fit_bagging,
    "random_forest": spark_ml.fit_forest,
    "extra_trees": spark_ml.fit_extra_trees,
    "decision_tree": spark_ml.fit_tree,
    "mlp": fit_network,
    "knn_5": partial(fit_neighbors, k=5),
    "knn_10": partial(fit_neighbors, k=10),
}

# The slowest models are listed first so that they start first when models are fitted concurrently.
REGRESSORS: Mapping[str, Learner] = {
    "adaboost": adaboost.fit_adaboost_regressor,
    **_COMMON_LEARNERS,
    "linear": linear.fit_least_squares,
    "ridge": linear.fit_ridge,
    "lasso": partial(linear.fit_elastic_net, mix=1.0),
    "elastic_net": partial(linear.fit_elastic_net, mix=0.5),
    "sgd": partial(linear.fit_mean_ridge, strength=1e-4),
    "tweedie": partial(linear.fit_mean_ridge, strength=0.1),
    "bayesian_ridge": linear.fit_bayesian,
    "ard": partial(linear.fit_bayesian, per_feature=True),
    "polynomial": linear.fit_polynomial,
    "huber": convex.fit_huber,
    "linear_svr": convex.fit_linear_svr,
    "ransac": robust.fit_ransac,
    "passive_aggressive": partial(
        online.fit_online, rule=online.passive_aggressive_values
    ),
}

CLASSIFIERS: Mapping[str, Learner] = {
    "adaboost": adaboost.fit_adaboost_classifier,
    **_COMMON_LEARNERS,
    "knn_3": partial(fit_neighbors, k=3),
    "logistic": spark_ml.fit_logistic,
    "linear_svc": convex.fit_linear_svc,
    "ridge": linear.fit_ridge_classifier,
    "sgd": partial(online.fit_online, rule=online.hinge),
    "passive_aggressive": partial(
        online.fit_online, rule=online.passive_aggressive_classes
    ),
    "perceptron": partial(online.fit_online, rule=online.perceptron),
    "gaussian_nb": generative.fit_gaussian_bayes,
    "bernoulli_nb": generative.fit_bernoulli_bayes,
    "complement_nb": generative.fit_complement_bayes,
    "lda": generative.fit_linear_discriminant,
    "qda": generative.fit_quadratic_discriminant,
    "nearest_centroid": generative.fit_nearest_centroid,
}

# The posterior mean of a Gaussian process is equivalent to kernel ridge regression. For classification, the posterior
# mode is equivalent to kernel logistic regression.
KERNEL_REGRESSORS: Mapping[str, Learner] = {
    "svr_rbf": partial(fit_with_kernel, learner=convex.fit_linear_svr),
    "svr_poly": partial(fit_with_kernel, learner=convex.fit_linear_svr, kernel=cubic),
    "gaussian_process": partial(fit_with_kernel, learner=linear.fit_bayesian),
}

KERNEL_CLASSIFIERS: Mapping[str, Learner] = {
    "svc_rbf": partial(fit_with_kernel, learner=convex.fit_linear_svc),
    "svc_poly": partial(fit_with_kernel, learner=convex.fit_linear_svc, kernel=cubic),
    "gaussian_process": fit_kernel_logistic,
}


def select_learners(
    examples: Examples, include_expensive: bool = False
) -> dict[str, Learner]:
    """Return the learners to evaluate on `examples`. `include_expensive` adds those with a much higher per-row cost."""
    expensive = {"deep_boosting": spark_ml.fit_deep_boosting}
    if examples.classes is not None:
        learners = dict(CLASSIFIERS)
        expensive = {**expensive, **KERNEL_CLASSIFIERS}
    else:
        learners = dict(REGRESSORS)
        expensive = {
            **expensive,
            **KERNEL_REGRESSORS,
            "theil_sen": robust.fit_theil_sen,
        }
        if len(examples.names) > MAX_POLYNOMIAL_FEATURES:
            del learners["polynomial"]
    return expensive | learners if include_expensive else learners


def fit(learner: Learner, examples: Examples) -> Model:
    """Fit a learner. Empty input yields null predictions, and single-class input always predicts that class."""
    if not examples.size:
        return predict_nothing
    if examples.classes and len(examples.classes) == 1:
        return lambda df: with_scores(df, "array(1D)")
    return learner(examples)


def predict_nothing(df: DataFrame) -> DataFrame:
    return with_scores(df, "CAST(NULL AS array<double>)")
