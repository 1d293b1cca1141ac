"""Linear models with Huber, hinge, logistic and absolute loss.

Models are fitted with Newton's method, aggregating the loss, gradient and Hessian in a single pass. For tables with up
to a few hundred features, this takes tens of passes where Spark ML's first-order solvers take hundreds.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.iteration import iterate_with_limit
from tabassay.models.examples import Examples, Model, with_scores
from tabassay.models.linear import (
    LinearModel,
    OneVsRestModel,
    fit_ridge,
    fit_ridge_classifier,
    squared_error,
)
from tabassay.models.moments import solve_symmetric

MAX_PASSES = 1000
# Final smoothing width at the kink of a piecewise linear loss, as a fraction of the margin or of a typical residual.
FINAL_SMOOTHING = 0.002

# Maps the parameters, a block's design matrix (centered features, then a column of ones) and its labels to the
# loss, gradient and Hessian.
Loss = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class HuberModel(LinearModel):
    scale: float


def fit_huber(
    examples: Examples, epsilon: float = 1.35, alpha: float = 1e-4
) -> HuberModel:
    """Jointly fit a linear model and its residual scale. The loss is linear for residuals beyond `epsilon` * scale."""
    initial_model = fit_ridge(examples, alpha)
    min_scale = 1e-12 * examples.moments.spread[-1]
    scale = max(
        np.sqrt(squared_error(examples.moments, initial_model.slopes) / examples.size),
        min_scale,
    )

    def huber_loss(parameters, design, labels):
        sigma = parameters[-1]
        z = (labels - design @ parameters[:-1]) / sigma
        clipped = np.clip(z, -epsilon, epsilon)
        inliers = np.column_stack([design, z])[clipped == z]
        gradient = np.append(-2 * clipped @ design, len(z) - clipped @ clipped)
        return (
            sigma * (len(z) + clipped @ (2 * z - clipped)),
            gradient,
            2 / sigma * inliers.T @ inliers,
        )

    solution = minimize_newton(
        examples,
        huber_loss,
        np.append(_model_to_parameters(examples, initial_model), scale),
        2 * alpha,
        tolerance=1e-13,
        is_allowed=lambda parameters: parameters[-1] >= min_scale,
        is_smooth=True,
    )
    model = _parameters_to_model(examples, solution[:-1])
    return HuberModel(model.slopes, model.intercept, float(solution[-1]))


def fit_linear_svr(examples: Examples) -> LinearModel:
    """Minimize the total absolute error plus half the squared L2 norm of the coefficients."""
    initial_model = fit_ridge(examples)
    initial_rmse = np.sqrt(
        squared_error(examples.moments, initial_model.slopes) / examples.size
    )
    if not initial_rmse:
        return initial_model
    # Outlier labels inflate the initial RMSE, but not the labels' median absolute deviation.
    _, sample_labels = examples.draw(1000)
    typical_error = min(
        initial_rmse,
        np.median(np.abs(sample_labels - np.median(sample_labels))) or initial_rmse,
    )
    return fit_cornered(
        examples,
        initial_model,
        lambda labels: (labels, -1.0, 1.0),
        initial_rmse,
        FINAL_SMOOTHING * typical_error,
    )


def fit_linear_svc(examples: Examples) -> OneVsRestModel:
    """Fit one-vs-rest models that minimize the total hinge loss plus half the squared L2 norm of the coefficients."""

    def hinge_shape(class_idx: int, labels: np.ndarray) -> tuple:
        signs = np.where(labels == class_idx, 1.0, -1.0)
        return signs, np.minimum(signs, 0), np.maximum(signs, 0)

    initial_models = fit_ridge_classifier(examples).members
    fit_fns = {
        class_idx: partial(
            fit_cornered, examples, model, partial(hinge_shape, class_idx)
        )
        for class_idx, model in enumerate(initial_models)
    }
    if len(fit_fns) == 2:
        positive_model = fit_fns[1]()
        return OneVsRestModel(
            [
                LinearModel(-positive_model.slopes, -positive_model.intercept),
                positive_model,
            ]
        )
    return OneVsRestModel(list(run_concurrently(examples.spark, fit_fns).values()))


def fit_binary_logistic(examples: Examples) -> Model:
    """Fit a binary classifier that minimizes the total log loss plus half the squared L2 norm of the coefficients."""

    def log_loss(parameters, design, labels):
        margins = design @ parameters
        probs = np.exp(-np.logaddexp(0, -margins))
        weighted_design = design[:] * np.sqrt(probs * (1 - probs))[:, None]
        return (
            np.logaddexp(0, (1 - 2 * labels) * margins).sum(),
            (probs - labels) @ design,
            weighted_design.T @ weighted_design,
        )

    start = np.zeros(len(examples.names) + 1)
    model = _parameters_to_model(
        examples,
        minimize_newton(examples, log_loss, start, 1.0, tolerance=1e-9, is_smooth=True),
    )

    def transform(df: DataFrame) -> DataFrame:
        margins_df = df.selectExpr("*", f"{model.expression()} AS _margin")
        return with_scores(
            margins_df, "array(1 / (1 + exp(_margin)), 1 / (1 + exp(-_margin)))"
        ).drop("_margin")

    return transform


def fit_cornered(
    examples: Examples,
    start: LinearModel,
    shape: Callable[[np.ndarray], tuple],
    max_width: float = 1.0,
    min_width: float = FINAL_SMOOTHING,
) -> LinearModel:
    """Minimize a piecewise linear loss with one kink, plus half the squared L2 norm of the coefficients.

    `shape` maps labels to each row's target and to its loss slopes for negative and positive residuals. The kink is
    smoothed over decreasing widths, and each fit is warm-started from the previous one.
    """

    def smoothed_loss(width, parameters, design, labels):
        targets, left_slope, right_slope = shape(labels)
        residuals = targets - design @ parameters
        clipped = np.clip(residuals / width, left_slope, right_slope)
        quadratic_rows = design[clipped == residuals / width]
        return (
            clipped @ (residuals - width * clipped / 2),
            -clipped @ design,
            quadratic_rows.T @ quadratic_rows / width,
        )

    parameters = _model_to_parameters(examples, start)
    for width in np.geomspace(
        max_width, min_width, 2 + int(np.log10(max_width / min_width))
    ):
        parameters = minimize_newton(
            examples,
            partial(smoothed_loss, width),
            parameters,
            1.0,
            tolerance=width / max_width / 1000,
        )
    return _parameters_to_model(examples, parameters)


def minimize_newton(
    examples: Examples,
    loss_fn: Loss,
    start: np.ndarray,
    penalty: float,
    tolerance: float,
    is_allowed: Callable[[np.ndarray], bool] = lambda _: True,
    is_smooth: bool = False,
) -> np.ndarray:
    """Minimize the total loss plus `penalty` / 2 times the squared L2 norm of the coefficients by damped Newton steps.

    The parameter vector holds the coefficients, the intercept for centered features, then any extra parameters. Stops
    when a step's predicted decrease is at most `tolerance` times the objective. If the loss `is_smooth`, that last
    step is still applied, since quadratic convergence doubles the number of correct digits.
    """
    designs = examples.designs
    l2_weights = penalty * (np.arange(len(start)) < len(examples.names))

    def evaluate(point: np.ndarray) -> tuple:
        objective, gradient, hessian = designs.reduce(partial(loss_fn, point))
        hessian = hessian + np.diag(l2_weights)
        # Set zero diagonal entries to 1 so that parameters with no curvature are still updated.
        hessian += np.diag(np.diag(hessian) == 0)
        return (
            objective + l2_weights @ point**2 / 2,
            gradient + l2_weights * point,
            hessian,
        )

    parameters, step_size = start, 1.0
    objective, gradient, hessian = evaluate(parameters)
    for _ in iterate_with_limit("Newton's method", MAX_PASSES):
        step = step_size * solve_symmetric(
            hessian + 1e-10 * np.diag(np.diag(hessian)), -gradient
        )
        if not is_allowed(parameters + step):
            step_size /= 2
        elif -gradient @ step <= tolerance * abs(objective):
            return parameters + step if is_smooth else parameters
        elif (trial := evaluate(parameters + step))[0] < objective:
            parameters = parameters + step
            step_size = min(1.0, 4 * step_size)
            objective, gradient, hessian = trial
        else:
            step_size /= 4
    return parameters


def _model_to_parameters(examples: Examples, model: LinearModel) -> np.ndarray:
    return np.append(
        model.slopes, model.intercept + examples.moments.mean[:-1] @ model.slopes
    )


def _parameters_to_model(examples: Examples, parameters: np.ndarray) -> LinearModel:
    return LinearModel(
        parameters[:-1],
        float(parameters[-1] - examples.moments.mean[:-1] @ parameters[:-1]),
    )
