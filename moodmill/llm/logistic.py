"""L2-regularised logistic regression on a small sparse matrix, solved with Newton-CG."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


class DesignMatrix(NamedTuple):
    """A sparse matrix in COO format, with an implicit last column of ones for the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        row_sums = np.bincount(
            self.rows, self.values * weights[self.columns], self.height
        )
        return row_sums + weights[-1]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        column_sums = np.bincount(
            self.columns, self.values * vector[self.rows], self.width
        )
        return np.append(column_sums, vector.sum())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_balanced(
    design: DesignMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit with balanced class weights. Return the coefficients, then the unpenalised intercept."""
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    l2_penalty = np.append(np.full(design.width, penalty), 0.0)

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * design.times(weights))
        return sample_weights @ log_losses + l2_penalty @ weights**2 / 2

    weights = np.zeros(design.width + 1)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design.times(weights))
        gradient = (
            design.transposed_times(sample_weights * (probs - labels))
            + l2_penalty * weights
        )
        curvature = sample_weights * probs * (1 - probs)
        step = _solve_newton_system(
            lambda v: design.transposed_times(curvature * design.times(v))
            + l2_penalty * v,
            -gradient,
        )
        current_loss = compute_loss(weights)
        if -gradient @ step <= _TOLERANCE * current_loss:
            return weights
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _solve_newton_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system approximately, using conjugate gradients.

    The tolerance is loose because a Newton step does not need an exact solution.
    """
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > max(0.04 * (rhs @ rhs), 1e-20):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
