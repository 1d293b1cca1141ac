"""Tests for regression models using closed-form solutions, optimality conditions and holdout accuracy."""

from itertools import combinations_with_replacement

import numpy as np
import pytest
from tabassay.models import adaboost, convex, robust, spark_ml
from tabassay.models.catalog import KERNEL_REGRESSORS
from tabassay.models.examples import make_examples
from tabassay.queries import evaluation, regression
from tabassay.queries.inputs import BATTERY_FEATURES, load_charge_dataset
from tests.helpers import (
    drop_incomplete_rows,
    r2,
    fit_ridge,
    predict_ridge,
    to_pandas,
    to_spark,
)
from tests.samples import ENSEMBLE_MEMBERS


def test_linear_models_match_closed_form_solutions(tables):
    split = tables.shipments("charge")
    predicted = tables.run(regression.linear_regression)
    n = len(split.train_y)
    for model, penalty in {
        "linear": 0,
        "ridge": 1,
        "sgd": 1e-4 * n,
        "tweedie": 0.1 * n,
    }.items():
        np.testing.assert_allclose(
            predicted[predicted["model"] == model]["prediction"],
            predict_ridge(split, penalty),
        )


def test_polynomial_regression_matches_least_squares_on_expanded_features(tables):
    def expand_features(x):
        return np.column_stack(
            [x, *(x[:, i] * x[:, j] for i in range(6) for j in range(i, 6))]
        )

    split = tables.shipments("charge")
    expected = predict_ridge(
        split._replace(
            train_x=expand_features(split.train_x), test_x=expand_features(split.test_x)
        )
    )
    np.testing.assert_allclose(
        tables.run(regression.polynomial_regression)["prediction"], expected
    )


def test_sparse_models_satisfy_optimality_conditions(tables):
    split = tables.batteries()
    terms = tables.run(regression.sparse_regression)
    for model, l1_ratio in regression.L1_RATIOS.items():
        fitted = terms[terms["model"] == model].set_index("term")
        coefs = fitted.loc[BATTERY_FEATURES, "coefficient"].to_numpy()
        residuals = (
            split.train_y
            - split.train_x @ coefs
            - fitted.loc["intercept", "coefficient"]
        )
        neg_gradient = (
            residuals @ split.train_x / len(residuals) - 0.1 * (1 - l1_ratio) * coefs
        )
        np.testing.assert_allclose(
            neg_gradient[coefs != 0],
            0.1 * l1_ratio * np.sign(coefs[coefs != 0]),
            atol=1e-7,
        )
        assert np.abs(neg_gradient[coefs == 0]).max() <= 0.1 * l1_ratio
        penalty = (
            0.1 * l1_ratio * np.abs(coefs).sum() + 0.05 * (1 - l1_ratio) * coefs @ coefs
        )
        np.testing.assert_allclose(
            fitted["objective"], np.mean(residuals**2) / 2 + penalty
        )


def test_bayesian_ridge_maximizes_marginal_likelihood(tables):
    split = tables.batteries()
    predicted = tables.run(regression.bayesian_regression)
    eigenvalues = (
        np.linalg.svd(split.train_x - split.train_x.mean(axis=0), compute_uv=False) ** 2
    )

    def log_evidence(penalty):
        coefs, intercept = fit_ridge(split.train_x, split.train_y, penalty)
        loss = (
            np.sum((split.train_y - split.train_x @ coefs - intercept) ** 2)
            + penalty * coefs @ coefs
        )
        return (
            -len(split.train_y) * np.log(loss) - np.log1p(eigenvalues / penalty).sum()
        )

    best_penalty = max(np.geomspace(0.1, 1000, 400), key=log_evidence)
    np.testing.assert_allclose(
        predicted["bayesian_ridge"], predict_ridge(split, best_penalty), atol=0.02
    )
    assert (
        r2(split.test_y, predicted["ard"])
        > r2(split.test_y, predicted["bayesian_ridge"]) - 0.01
    )


def test_huber_minimizes_loss_over_coefficients_and_scale(tables):
    split = tables.shipments("charge")
    predicted = tables.run(regression.huber_regression)
    coefs, intercept = fit_ridge(split.test_x, predicted["prediction"].to_numpy())
    clipped_residuals = np.clip(
        (split.train_y - split.train_x @ coefs - intercept) / predicted["scale"][0],
        -1.35,
        1.35,
    )
    gradient = [
        *(clipped_residuals @ split.train_x - 1e-4 * coefs),
        clipped_residuals.sum(),
        np.sum(1 - clipped_residuals**2),
    ]
    assert np.abs(gradient).max() < 1e-8 * len(clipped_residuals)


def test_ransac_refits_on_exactly_its_inliers(tables):
    split = tables.shipments("charge")
    rows = tables.run(regression.ransac_regression)
    inliers = rows[~rows["is_test"]]["is_inlier"].to_numpy(bool)
    expected = predict_ridge(
        split._replace(train_x=split.train_x[inliers], train_y=split.train_y[inliers])
    )
    np.testing.assert_allclose(rows[rows["is_test"]]["prediction"], expected)
    ols_residuals = split.train_y - predict_ridge(split._replace(test_x=split.train_x))
    assert inliers.sum() >= 0.85 * np.sum(
        np.abs(ols_residuals)
        <= np.median(np.abs(split.train_y - np.median(split.train_y)))
    )


@pytest.mark.parametrize(
    "learner",
    [convex.fit_huber, convex.fit_linear_svr, robust.fit_ransac, robust.fit_theil_sen],
)
def test_robust_models_ignore_target_outliers(spark, learner):
    rng = np.random.default_rng(0)
    a = rng.normal(size=800)
    b = rng.normal(2000, 3, 800)
    y = 3 * a - 2 * b + rng.normal(0, 0.1, 800) + 1e5 * (rng.random(800) < 0.05)
    df = to_spark(spark, id=np.arange(800), a=a, b=b, constant=np.full(800, 0.1), y=y)
    with make_examples(df, "id", ["a", "b", "constant"], "y") as examples:
        np.testing.assert_allclose(learner(examples).slopes, [3, -2, 0], atol=0.05)


@pytest.mark.slow
@pytest.mark.parametrize(
    "query, shortfalls",
    [
        (
            regression.tree_regressors,
            {
                "decision_tree": 0.2,
                "random_forest": 0.03,
                "bagging": 0.03,
                "extra_trees": 0.03,
            },
        ),
        (
            regression.boosted_regressors,
            {"gradient_boosting": 0.03, "deep_boosting": 0.12},
        ),
        (regression.kernel_regressors, {"svr_rbf": 0.06, "gaussian_process": 0.03}),
        (regression.adaboost_regression, 0.15),
        (regression.neural_regressor, 0.03),
        (regression.theil_sen_regression, 0.1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_holdout_r2_is_within_tolerance_of_least_squares(
    many_shipments, query, shortfalls
):
    split = many_shipments.shipments("charge")
    predicted = many_shipments.run(query)
    baseline = r2(split.test_y, predict_ridge(split))
    _, feature_group_ids = np.unique(split.test_x, axis=0, return_inverse=True)
    for model, tolerance in (
        shortfalls.items() if "model" in predicted else [(None, shortfalls)]
    ):
        predictions = (
            predicted[predicted["model"] == model]["prediction"]
            if model
            else predicted["prediction"]
        )
        assert r2(split.test_y, predictions) >= baseline - tolerance
        assert (predictions.groupby(feature_group_ids).nunique() == 1).all()


@pytest.mark.slow
def test_polynomial_svr_fits_a_global_cubic_with_lower_mae_than_least_squares(
    many_shipments,
):
    split = many_shipments.shipments("charge")
    dataset = load_charge_dataset(many_shipments.spark, str(many_shipments.folder))
    with dataset.train as train:
        predictions = to_pandas(KERNEL_REGRESSORS["svr_poly"](train)(dataset.test))[
            "prediction"
        ].to_numpy()
    factors = [np.ones(len(split.test_x)), *split.test_x.T]
    terms = np.column_stack(
        [a * b * c for a, b, c in combinations_with_replacement(factors, 3)]
    )
    np.testing.assert_allclose(
        terms @ np.linalg.lstsq(terms, predictions)[0], predictions, atol=1e-5
    )
    assert (
        np.abs(split.test_y - predictions).mean()
        < np.abs(split.test_y - predict_ridge(split)).mean()
    )


def test_blend_weights_match_ridge_fit_per_run(tables):
    holdout = drop_incomplete_rows(
        tables.read("holdout_values"), ["actual", "predicted"]
    ).drop_duplicates()
    weights = tables.run(evaluation.blend_weights).set_index(["run_id", "term"])
    pivoted = holdout.pivot(index=["run_id", "row_id"], columns="model").dropna(
        subset=[("predicted", member) for member in ENSEMBLE_MEMBERS]
    )
    assert len(weights) == 6 * pivoted.groupby("run_id").ngroups
    for run_id, rows in pivoted.groupby("run_id"):
        coefs, intercept = fit_ridge(
            rows["predicted"][ENSEMBLE_MEMBERS].to_numpy(),
            rows["actual"][ENSEMBLE_MEMBERS[0]].to_numpy(),
            1,
        )
        np.testing.assert_allclose(
            weights.loc[run_id].loc[[*ENSEMBLE_MEMBERS, "intercept"], "coefficient"],
            [*coefs, intercept],
            atol=1e-7,
            rtol=1e-6,
        )


def make_noisy_step_examples(spark, n_rows: int, wild_share: float = 0.0):
    rng = np.random.default_rng(0)
    a, b, c = rng.normal(size=(3, n_rows))
    y_clean = 3 * (a > 0) + b * (c > 0)
    y = y_clean + rng.normal(0, 0.3, n_rows) + 40 * (rng.random(n_rows) < wild_share)
    return (
        make_examples(
            to_spark(spark, id=np.arange(n_rows), a=a, b=b, c=c, y=y),
            "id",
            ["a", "b", "c"],
            "y",
        ),
        y_clean,
    )


@pytest.mark.slow
def test_adaboost_keeps_all_trees_despite_target_outliers(spark):
    examples, y_clean = make_noisy_step_examples(spark, 3000, wild_share=0.002)
    with examples:
        model = adaboost.fit_adaboost_regressor(examples)
    assert len(model.trees) == 100
    assert r2(y_clean, to_pandas(model(examples.frame))["prediction"]) > 0.7


def test_extra_trees_differ_even_with_three_features(spark):
    trees = spark_ml.fit_extra_trees(
        make_noisy_step_examples(spark, 400)[0], depth=4
    ).forest.fitted.trees
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) > 90


def test_solver_logs_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    with make_noisy_step_examples(spark, 300, wild_share=0.05)[0] as examples:
        convex.fit_huber(examples)
        assert "had not converged" not in caplog.text
        monkeypatch.setattr(convex, "MAX_PASSES", 1)
        convex.fit_huber(examples)
    assert "had not converged after 1 steps" in caplog.text
