"""Means and scatter matrices: single-pass sufficient statistics for the linear and Gaussian models."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tabassay.functions.matrices import group_indices_by_value

# Eigenvalues below this fraction of the largest eigenvalue are treated as zero.
RANK_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Summary statistics of a matrix. `scatter` is the sum of the outer products of the mean-centred rows."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n

    @property
    def variance(self) -> np.ndarray:
        return np.diag(self.scatter) / self.n

    @property
    def spread(self) -> np.ndarray:
        """Standard deviations for scaling, with 1 for constant columns to avoid division by zero."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def without_last(self) -> "Moments":
        """Return the moments of the features only, assuming the label is the last column."""
        return Moments(
            self.n,
            self.mean[:-1],
            self.scatter[:-1, :-1],
            self.low[:-1],
            self.high[:-1],
        )


def compute_moments(*columns: np.ndarray) -> Moments:
    values = np.column_stack(columns)
    col_min = values.min(axis=0)
    col_max = values.max(axis=0)
    # Use a constant column's exact value as its mean, so that its scatter is exactly 0.
    mean = np.where(col_min == col_max, col_min, values.mean(axis=0))
    deviations = values - mean
    return Moments(len(values), mean, deviations.T @ deviations, col_min, col_max)


def merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque, which avoids catastrophic cancellation."""
    n = first.n + second.n
    delta = second.mean - first.mean
    scatter = (
        first.scatter
        + second.scatter
        + np.outer(delta, delta) * (first.n * second.n / n)
    )
    return Moments(
        n,
        first.mean + delta * second.n / n,
        scatter,
        np.minimum(first.low, second.low),
        np.maximum(first.high, second.high),
    )


def compute_moments_by_group(
    values: np.ndarray, groups: np.ndarray
) -> dict[int, Moments]:
    return {
        group: compute_moments(values[rows])
        for group, rows in group_indices_by_value(groups.astype(int)).items()
    }


def merge_groups(
    first: Mapping[int, Moments], second: Mapping[int, Moments]
) -> dict[int, Moments]:
    return {
        **first,
        **second,
        **{
            key: merge_moments(first[key], second[key])
            for key in first
            if key in second
        },
    }


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a positive semi-definite system. Rank detection is scale-invariant."""
    scale = np.sqrt(np.diag(matrix))
    active = scale > 0
    solution = np.zeros(rhs.shape)
    if active.any():
        eigvals, eigvecs = np.linalg.eigh(
            matrix[np.ix_(active, active)] / np.outer(scale[active], scale[active])
        )
        basis = eigvecs / scale[active, None]
        nonzero = eigvals > RANK_TOLERANCE * eigvals[-1]
        particular_solution = (basis[:, nonzero] / eigvals[nonzero]) @ (
            basis[:, nonzero].T @ rhs[active]
        )
        null_space = np.linalg.qr(basis[:, ~nonzero]).Q
        solution[active] = particular_solution - null_space @ (
            null_space.T @ particular_solution
        )
    return solution


class Whitening(NamedTuple):
    """Centred rows multiplied by `matrix` have identity covariance, so their norm is the Mahalanobis distance."""

    matrix: np.ndarray
    log_determinant: float

    @property
    def is_singular(self) -> bool:
        return self.matrix.shape[1] < self.matrix.shape[0]


def fit_whitening(covariance: np.ndarray) -> Whitening:
    """Compute a whitening transform, dropping zero-variance directions."""
    eigvals, eigvecs = np.linalg.eigh(covariance)
    nonzero = eigvals > RANK_TOLERANCE * max(eigvals[-1], 0)
    return Whitening(
        eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]),
        float(np.log(eigvals[nonzero]).sum()),
    )
