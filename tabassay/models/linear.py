"""Linear models with squared error loss.

All models are solved from the same moment matrix, so fitting any number of them takes a single pass over the data.
Predictions are computed with a plain SQL expression.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tabassay.functions.iteration import iterate_with_limit
from tabassay.functions.sql import array_of, literal, sum_of
from tabassay.models.examples import Examples, Model, with_scores
from tabassay.models.moments import Moments, solve_symmetric

MAX_SWEEPS = 100_000
MAX_EVIDENCE_ITERATIONS = 2_000
CONVERGENCE_TOLERANCE = 1e-11
# Shape and rate of the gamma priors on all precisions.
PRECISION_PRIOR = 1e-6
# Coefficients whose precision exceeds this threshold are fixed at 0.
PRUNING_PRECISION = 1e4


def linear_score(
    coefs: np.ndarray, intercept: float, features_col: str = "features"
) -> str:
    terms = (
        f"{literal(coef)} * {features_col}[{i}]" for i, coef in enumerate(coefs) if coef
    )
    return sum_of([literal(float(intercept)), *terms])


@dataclass(frozen=True)
class LinearModel:
    slopes: np.ndarray
    intercept: float

    @classmethod
    def through_means(cls, moments: Moments, coefs: np.ndarray) -> "LinearModel":
        return cls(coefs, float(moments.mean[-1] - moments.mean[:-1] @ coefs))

    def expression(self, features_col: str = "features") -> str:
        return linear_score(self.slopes, self.intercept, features_col)

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.expression()} AS prediction")


@dataclass(frozen=True)
class OneVsRestModel:
    """A one-vs-rest classifier with one linear model per class."""

    members: list[LinearModel]

    def expression(self) -> str:
        return array_of(member.expression() for member in self.members)

    def __call__(self, df: DataFrame) -> DataFrame:
        return with_scores(df, self.expression())


def squared_error(moments: Moments, coefs: np.ndarray) -> float:
    """Return the residual sum of squares of the linear model with these coefficients that passes through the means."""
    weights = np.append(coefs, -1)
    return max(float(weights @ moments.scatter @ weights), 0.0)


def ridge_from_moments(moments: Moments, penalty: float = 0.0) -> LinearModel:
    gram = moments.scatter[:-1, :-1]
    xty = moments.scatter[:-1, -1]
    coefs = solve_symmetric(gram + np.diag(penalty * (np.diag(gram) > 0)), xty)
    return LinearModel.through_means(moments, coefs)


def fit_least_squares(examples: Examples) -> LinearModel:
    """Fit ordinary least squares, choosing the minimum-norm solution if it is not unique."""
    return ridge_from_moments(examples.moments)


def fit_ridge(examples: Examples, alpha: float = 1.0) -> LinearModel:
    """Minimise the residual sum of squares plus `alpha` times the squared L2 norm of the coefficients."""
    return ridge_from_moments(examples.moments, alpha)


def fit_mean_ridge(examples: Examples, strength: float) -> LinearModel:
    """Minimise the mean squared error plus `strength` times the squared L2 norm of the coefficients.

    Gradient descent with weight decay and Tweedie regression with power 0 both converge to this solution.
    """
    return ridge_from_moments(examples.moments, strength * examples.size)


def fit_elastic_net(
    examples: Examples, alpha: float = 0.1, mix: float = 0.5
) -> LinearModel:
    """Minimise `elastic_net_objective` by coordinate descent on the covariances. `mix` is the L1 ratio (1 is lasso)."""
    covariance = examples.moments.covariance
    gram = covariance[:-1, :-1]
    residual = covariance[:-1, -1].copy()
    coefs = np.zeros(len(gram))
    for _ in iterate_with_limit("coordinate descent", MAX_SWEEPS):
        prev_coefs = coefs.copy()
        for j in np.flatnonzero(np.diag(gram)):
            rho = residual[j] + gram[j, j] * coefs[j]
            new_coef = (
                np.sign(rho)
                * max(abs(rho) - alpha * mix, 0)
                / (gram[j, j] + alpha * (1 - mix))
            )
            residual -= gram[j] * (new_coef - coefs[j])
            coefs[j] = new_coef
        if _has_converged(prev_coefs, coefs):
            break
    return LinearModel.through_means(examples.moments, coefs + 0.0)


def elastic_net_objective(
    examples: Examples, coefs: np.ndarray, alpha: float = 0.1, mix: float = 0.5
) -> float:
    penalty = mix * np.abs(coefs).sum() + (1 - mix) * (coefs @ coefs) / 2
    return float(
        squared_error(examples.moments, coefs) / examples.size / 2 + alpha * penalty
    )


def fit_bayesian(examples: Examples, per_feature: bool = False) -> LinearModel:
    """Return the posterior mean under the noise and coefficient precisions that maximise the evidence (MacKay, 1992).

    With `per_feature`, each coefficient has its own precision, which prunes irrelevant features (ARD regression).
    """
    moments = examples.moments
    gram = moments.scatter[:-1, :-1]
    xty = moments.scatter[:-1, -1]
    noise_precision = 1 / moments.spread[-1] ** 2
    precisions = np.ones(len(gram))
    coefs = np.zeros(len(gram))
    prior = 2 * PRECISION_PRIOR
    for _ in iterate_with_limit("the evidence", MAX_EVIDENCE_ITERATIONS):
        active = precisions <= (PRUNING_PRECISION if per_feature else np.inf)
        posterior_precision = noise_precision * gram[np.ix_(active, active)] + np.diag(
            precisions[active]
        )
        posterior_cov = solve_symmetric(
            posterior_precision, np.eye(len(posterior_precision))
        )
        prev_coefs, coefs = coefs, np.zeros(len(gram))
        coefs[active] = noise_precision * posterior_cov @ xty[active]
        if _has_converged(prev_coefs, coefs):
            break
        dof = np.clip(
            noise_precision
            * np.einsum("ij,ji->i", posterior_cov, gram[np.ix_(active, active)]),
            0,
            1,
        )
        reduce_fn = np.asarray if per_feature else np.sum
        precisions[active] = (reduce_fn(dof) + prior) / (
            reduce_fn(coefs[active] ** 2) + prior
        )
        noise_precision = (moments.n - dof.sum() + prior) / (
            squared_error(moments, coefs) + prior
        )
    return LinearModel.through_means(moments, coefs)


def fit_polynomial(examples: Examples) -> Model:
    """Fit least squares on the features, their squares and their pairwise products."""
    linear_terms = [f"features[{i}]" for i in range(len(examples.names))]
    terms = linear_terms + [
        f"{left} * {right}"
        for left, right in combinations_with_replacement(linear_terms, 2)
    ]
    expanded_df = examples.frame.selectExpr(
        "row_id", f"{array_of(terms)} AS features", "label"
    )
    with Examples(expanded_df, examples.size, terms) as expanded_examples:
        linear_model = fit_least_squares(expanded_examples)

    def predict(df: DataFrame) -> DataFrame:
        terms_df = df.selectExpr("*", f"{array_of(terms)} AS _terms")
        return terms_df.selectExpr(
            "*", f"{linear_model.expression('_terms')} AS prediction"
        ).drop("_terms")

    return predict


def fit_ridge_classifier(examples: Examples, alpha: float = 1.0) -> OneVsRestModel:
    """Fit one-vs-rest ridge regression on +1/-1 targets. The right-hand sides are derived from the class means."""
    overall = examples.moments.without_last()
    class_models = []
    for group in examples.class_moments:
        xty = 2 * group.n * (group.mean - overall.mean)
        coefs = solve_symmetric(overall.scatter + alpha * np.eye(len(xty)), xty)
        class_models.append(
            LinearModel(coefs, 2 * group.n / overall.n - 1 - overall.mean @ coefs)
        )
    return OneVsRestModel(class_models)


def _has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    return (
        np.abs(current - previous).max()
        <= CONVERGENCE_TOLERANCE * np.abs(current).max()
    )
