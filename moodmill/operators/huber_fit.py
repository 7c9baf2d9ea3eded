"""Train the modified Huber classifier to convergence with L-BFGS over distributed gradients.

Each pass also yields a feasible dual point, whose value is a lower bound on the objective. Training
stops on the duality gap, which guarantees a near-optimal solution, rather than on slow progress.
"""

from __future__ import annotations

import logging
from collections import deque
from dataclasses import dataclass, replace

import numpy as np

from moodmill.functions.sparse import FeatureMatrix
from moodmill.operators.linear import ModifiedHuber
from moodmill.operators.staging import Block, StagedVectors, Sums
from moodmill.sources.models import Model

_log = logging.getLogger(__name__)

_HISTORY_SIZE = 10
_OBJECTIVE_TOLERANCE = 1e-7
_ARMIJO_CONSTANT = 1e-4


@dataclass(frozen=True)
class _Iterate:
    """A parameter vector (weights, then intercept) with its objective, gradient and dual bound."""

    position: np.ndarray
    objective: float
    gradient: np.ndarray
    lower_bound: float


def fit_to_convergence(
    vectors: StagedVectors,
    penalty: float = ModifiedHuber.penalty,
    tolerance: float = 0.01,
    max_iterations: int = 500,
) -> Model | None:
    """Minimize mean loss plus ``penalty * w.w / 2`` to within a relative ``tolerance``.

    ``vectors`` are labelled tweets, staged with their sentiment. Returns None for empty input.
    """
    squared_sums = vectors.sum_blocks(_sum_squared_weights, None, 1)
    if not squared_sums.totals:
        return None
    features = squared_sums.by_feature.features
    counts = squared_sums.totals["rows"]
    # Word frequencies span orders of magnitude, so precondition by the diagonal curvature.
    preconditioner = 1 / np.append(
        2 * squared_sums.by_feature.values[:, 0] / counts.sum() + penalty, 2
    )
    initial_position = np.append(
        np.zeros(len(features)), (counts[1] - counts[0]) / counts.sum()
    )

    current = _evaluate_objective(vectors, features, initial_position, penalty)
    lower_bound, step_size = current.lower_bound, 1.0
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        _log.info(
            "objective %.6f, least possible at least %.6f",
            current.objective,
            lower_bound,
        )
        if current.objective <= (1 + tolerance) * lower_bound + _OBJECTIVE_TOLERANCE:
            weights = FeatureMatrix(features, current.position[:-1, None])
            intercept = float(current.position[-1])
            return Model.untrained("sgd").advanced(
                counts, weights=weights, intercept=intercept
            )
        step = step_size * _lbfgs_direction(current.gradient, history, preconditioner)
        trial = _evaluate_objective(vectors, features, current.position + step, penalty)
        lower_bound = max(lower_bound, trial.lower_bound)
        grad_delta = trial.gradient - current.gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        if trial.objective <= current.objective + _ARMIJO_CONSTANT * (
            current.gradient @ step
        ):
            current, step_size = trial, 1.0
        else:
            step_size /= 2
    raise RuntimeError(
        f"the fit is not within {tolerance} of its best after {max_iterations} passes"
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    """Compute the quasi-Newton search direction with the two-loop recursion (Nocedal 1980)."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = preconditioner * direction
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _evaluate_objective(
    vectors: StagedVectors, features: np.ndarray, position: np.ndarray, penalty: float
) -> _Iterate:
    weights = position[:-1]
    signs = np.array([-1.0, 1.0])
    model = (FeatureMatrix(features, weights[:, None]), position[-1])
    sums = vectors.sum_blocks(_sum_loss_and_gradient, model, len(signs))
    row_count = sums.totals["rows"][0]
    gradient_terms = sums.by_feature.at(features) / row_count
    slopes, squared_slopes = (
        sums.totals[name] / row_count for name in ("slopes", "squared_slopes")
    )

    # The slopes are feasible dual variables once both classes are scaled down to the same sum.
    class_scales = np.divide(
        slopes.min(), slopes, out=np.zeros(len(signs)), where=slopes > 0
    )
    dual_vector = gradient_terms @ (signs * class_scales)
    dual_loss = class_scales @ slopes - class_scales**2 @ squared_slopes / 4
    return _Iterate(
        position,
        objective=sums.totals["loss"][0] / row_count
        + penalty * (weights @ weights) / 2,
        gradient=np.append(penalty * weights - gradient_terms @ signs, -slopes @ signs),
        lower_bound=max(0.0, dual_loss - dual_vector @ dual_vector / (2 * penalty)),
    )


def _sum_squared_weights(block: Block, _: None) -> Sums:
    squared_vectors = replace(block.vectors, weights=np.square(block.vectors.weights))
    by_feature = squared_vectors.weighted_sums(np.ones((squared_vectors.count, 1)))
    return Sums(by_feature, {"rows": block.classes.sum(axis=0)})


def _sum_loss_and_gradient(block: Block, model: tuple[FeatureMatrix, float]) -> Sums:
    weights, intercept = model
    z = block.signs * (block.vectors.dot(weights)[:, 0] + intercept)
    slopes = ModifiedHuber.slope(z)[:, None] * block.classes
    totals = {
        "rows": np.array([len(z)]),
        "loss": ModifiedHuber.loss(z).sum(keepdims=True),
        "slopes": slopes.sum(axis=0),
        "squared_slopes": np.square(slopes).sum(axis=0),
    }
    return Sums(block.vectors.weighted_sums(slopes), totals)
