"""Least-squares, ridge and Poisson regression with an unpenalised intercept."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hazardcast.models.base import Model

_COEFFICIENT_SCHEMA = {"intercept": "double", "slopes": "array<double>"}

# Singular values below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    slopes: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.slopes


@dataclass(frozen=True)
class PoissonFit(LinearFit):
    converged: bool

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.exp(super().predict(x))


def _centre(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred columns and their means.

    Subtracting the first row beforehand preserves precision for large counts and makes constant
    columns exactly zero.
    """
    shifted = x - x[0]
    mean = shifted.mean(axis=0)
    return shifted - mean, x[0] + mean


def _standardise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the z-scored columns with their means and scales. Constant columns become zero."""
    centred, mean = _centre(x)
    scale = centred.std(axis=0)
    scale[scale == 0] = 1.0
    return centred / scale, mean, scale


def _solve_all_subsets(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system for each non-empty subset of unknowns, in bitmask order.

    Uses Gauss-Jordan elimination that branches at each unknown, either fixing it at zero or
    eliminating it. Subsets with a common prefix share those elimination steps.
    """
    systems = np.column_stack([lhs, rhs])[None]
    for pivot_idx in range(len(rhs)):
        pivot_column = systems[:, :, :1]
        excluded = systems[:, :, 1:]
        pivot_row = excluded[:, pivot_idx] / pivot_column[:, pivot_idx]
        included = excluded - pivot_column * pivot_row[:, None]
        included[:, pivot_idx], excluded[:, pivot_idx] = pivot_row, 0
        systems = np.concatenate([excluded, included])
    return systems[1:, :, 0]


@dataclass(frozen=True)
class LeastSquares(Model):
    """Ordinary least squares, using the minimum-norm solution for rank-deficient inputs."""

    name = "linear"
    summary = _COEFFICIENT_SCHEMA

    def fit(self, x: np.ndarray, y: np.ndarray) -> LinearFit:
        centred, mean = _centre(x)
        slopes = np.linalg.lstsq(centred, y - y.mean(), rcond=_RANK_TOLERANCE)[0]
        return LinearFit(y.mean() - mean @ slopes, slopes)

    def predict_with(
        self, subsets: np.ndarray, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        centred, mean = _centre(x)
        q, r = np.linalg.qr(centred)
        inverses = np.linalg.pinv(r * subsets[:, None, :], _RANK_TOLERANCE)
        return (
            y.mean() + (inverses @ (q.T @ (y - y.mean())) * subsets) @ (x_test - mean).T
        )


@dataclass(frozen=True)
class Ridge(Model):
    """Least squares with an L2 penalty of ``alpha`` on the slopes of unit-norm features.

    The penalty scales with each feature's variance, so predictions are invariant to feature scaling.
    """

    alpha: float = 0.5

    name = "ridge"
    summary = _COEFFICIENT_SCHEMA

    def fit(self, x: np.ndarray, y: np.ndarray) -> LinearFit:
        z, mean, scale = _standardise(x)
        slopes = self._solve(z, y, np.ones((1, x.shape[1]), bool))[0] / scale
        return LinearFit(y.mean() - mean @ slopes, slopes)

    def predict_subsets(
        self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        z, mean, scale = _standardise(x)
        lhs = z.T @ z + self.alpha * len(z) * np.eye(z.shape[1])
        slopes = _solve_all_subsets(lhs, z.T @ (y - y.mean()))
        return y.mean() + slopes @ ((x_test - mean) / scale).T

    def predict_with(
        self, subsets: np.ndarray, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        z, mean, scale = _standardise(x)
        return y.mean() + self._solve(z, y, subsets) @ ((x_test - mean) / scale).T

    def _solve(self, z: np.ndarray, y: np.ndarray, subsets: np.ndarray) -> np.ndarray:
        """Solve each subset's normal equations from a shared Gram matrix to avoid rescanning rows."""
        n_rows, n_features = z.shape
        lhs = z.T @ z * (subsets[:, :, None] & subsets[:, None, :])
        lhs += self.alpha * n_rows * np.eye(n_features)
        rhs = z.T @ (y - y.mean()) * subsets
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


@dataclass(frozen=True)
class Poisson(Model):
    """Log-linear regression for counts, with an L2 penalty on the slopes of standardised features."""

    penalty: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-9

    name = "poisson"
    summary = {**_COEFFICIENT_SCHEMA, "converged": "boolean"}

    def fit(self, x: np.ndarray, y: np.ndarray) -> PoissonFit:
        if not y.any():
            return PoissonFit(-np.inf, np.zeros(x.shape[1]), True)
        z, mean, scale = _standardise(x)
        weights, converged = self._maximise(np.column_stack([np.ones(len(y)), z]), y)
        slopes = weights[1:] / scale
        return PoissonFit(weights[0] - mean @ slopes, slopes, converged)

    def _maximise(self, design: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, bool]:
        """Maximise the penalised log-likelihood with Newton's method from the intercept-only fit.

        Steps are damped so that no row's log mean changes by more than 1, which guarantees that
        each step increases the objective.
        """
        penalty = np.full(design.shape[1], self.penalty)
        weights = np.zeros(design.shape[1])
        penalty[0], weights[0] = 0.0, np.log(y.mean())
        for _ in range(self.max_iterations):
            expected = np.exp(design @ weights)
            gradient = design.T @ (y - expected) - penalty * weights
            step = np.linalg.solve(
                design.T * expected @ design + np.diag(penalty), gradient
            )
            max_change = np.abs(design @ step).max()
            weights += step / max(max_change, 1.0)
            if max_change < self.tolerance:
                return weights, True
        return weights, False
