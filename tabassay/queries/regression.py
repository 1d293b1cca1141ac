"""Regression queries for shipment charge and battery capacity, each using a 20% holdout set."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.frames import aggregate, create_local_df
from tabassay.functions.sql import literal
from tabassay.models import linear, robust, spark_ml
from tabassay.models.catalog import KERNEL_REGRESSORS, REGRESSORS
from tabassay.models.examples import Learner
from tabassay.models.nearest import mean_neighbor_label, with_neighbors
from tabassay.queries.inputs import (
    load_capacity_dataset,
    load_charge_dataset,
    fit_models,
    predict_long_format,
    predict_wide_format,
)

# Fraction of each sparse model's penalty that is applied to the L1 norm of the coefficients.
L1_RATIOS = {"lasso": 1.0, "elastic_net": 0.5}


def linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with least squares and three ridge penalties, all fitted in one pass over the training set."""
    return _predict_charges(spark, sf_dir, "linear", "ridge", "sgd", "tweedie")


def polynomial_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with a second-degree polynomial that includes all interaction terms."""
    return _predict_charges(spark, sf_dir, "polynomial").drop("model")


def huber_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with outlier-robust Huber regression and report its residual scale estimate."""
    dataset = load_charge_dataset(spark, sf_dir)
    (model,) = fit_models(dataset, {"huber": REGRESSORS["huber"]}).values()
    scale = literal(model.scale if dataset.train.size else math.nan)
    predictions = model(dataset.test).where("prediction IS NOT NULL")
    return predictions.selectExpr(
        "row_id AS shipment_id", "actual", "prediction", f"{scale} AS scale"
    )


def ransac_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model with RANSAC, flag the training inliers, and predict charges for all shipments."""
    dataset = load_charge_dataset(spark, sf_dir)
    (model,) = fit_models(dataset, {"ransac": REGRESSORS["ransac"]}).values()
    is_inlier = model.is_inlier if dataset.train.size else "false"
    return model(dataset.rows).selectExpr(
        "row_id AS shipment_id",
        "is_test",
        f"IF(is_test, NULL, {is_inlier}) AS is_inlier",
        "prediction",
    )


def theil_sen_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with Theil-Sen regression: the spatial median of linear fits to many small subsamples."""
    return _predict_charges(spark, sf_dir, theil_sen=robust.fit_theil_sen).drop("model")


def tree_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with a decision tree, a random forest, bagging and extra trees."""
    return _predict_charges(
        spark, sf_dir, "decision_tree", "random_forest", "bagging", "extra_trees"
    )


def boosted_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with shallow and deep gradient-boosted trees."""
    return _predict_charges(
        spark, sf_dir, "gradient_boosting", deep_boosting=spark_ml.fit_deep_boosting
    )


def adaboost_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with AdaBoost: the weighted median of shallow trees that successively upweight large errors."""
    return _predict_charges(spark, sf_dir, "adaboost").drop("model")


def neural_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with a multilayer perceptron that has hidden layers of 100 and 50 units."""
    return _predict_charges(spark, sf_dir, "mlp").drop("model")


def kernel_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges with support vector regression (RBF and cubic kernels) and a Gaussian process."""
    return _predict_charges(spark, sf_dir, **KERNEL_REGRESSORS)


def knn_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict charges as the mean over the 5 and 10 nearest neighbors in the training set."""
    dataset = load_charge_dataset(spark, sf_dir)
    return with_neighbors(dataset.train, dataset.test).selectExpr(
        "row_id AS shipment_id",
        "actual",
        f"{mean_neighbor_label(5)} AS knn_5",
        f"{mean_neighbor_label(10)} AS knn_10",
        "neighbors[0].distance AS nearest_distance",
    )


def sparse_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lasso and elastic net coefficients for battery capacity, which show the selected features."""
    dataset = load_capacity_dataset(spark, sf_dir)
    ratios = L1_RATIOS if dataset.train.size else {}
    models = fit_models(
        dataset,
        {
            name: partial(linear.fit_elastic_net, mix=ratio)
            for name, ratio in ratios.items()
        },
    )
    rmse_exprs = {
        name: f"sqrt(avg(pow(actual - {model.expression()}, 2)))"
        for name, model in models.items()
    }
    test_rmse = aggregate(dataset.test, [], n="count(*)", **rmse_exprs).first()
    rows = [
        (
            name,
            term,
            coefficient,
            linear.elastic_net_objective(dataset.train, model.slopes, mix=ratios[name]),
            test_rmse[name],
        )
        for name, model in models.items()
        for term, coefficient in [
            ("intercept", model.intercept),
            *zip(dataset.train.names, model.slopes),
        ]
    ]
    return create_local_df(
        spark,
        rows,
        "model string, term string, coefficient double, objective double, test_rmse double",
    )


def bayesian_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict battery capacity with Bayesian ridge (one learned penalty) and ARD (one per coefficient)."""
    learners = {name: REGRESSORS[name] for name in ("bayesian_ridge", "ard")}
    predictions = predict_wide_format(load_capacity_dataset(spark, sf_dir), learners)
    return predictions.selectExpr("row_id AS test_id", "actual", *learners)


def _predict_charges(
    spark: SparkSession, sf_dir: str, *names: str, **extra_learners: Learner
) -> DataFrame:
    """Return actual and predicted test-set charges for the named catalog models and `extra_learners`."""
    predictions = predict_long_format(
        load_charge_dataset(spark, sf_dir),
        {name: REGRESSORS[name] for name in names} | extra_learners,
    )
    return predictions.selectExpr(
        "row_id AS shipment_id", "model", "actual", "prediction"
    )
