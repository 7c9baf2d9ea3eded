"""The three linear classifiers, and two ways for them to learn a batch.

With ``y`` = -1 or +1 and ``z = y * (w.x + b)``, each rule moves ``w`` by ``u * y * x`` and ``b`` by
a hundredth of ``u * y``, where ``u`` is the rule's ``correction``. Before that, ``w`` is multiplied
by the rule's ``shrinkage``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from moodmill.domain import CLASSES, SCORE_DECIMALS
from moodmill.functions.sparse import FeatureMatrix
from moodmill.operators.staging import Block, StagedVectors, Sums, staged_batches
from moodmill.sources.models import Model

# The intercept is touched by every tweet, so it learns this much slower than the sparse weights.
INTERCEPT_RATE = 0.01

# Online learning cuts a batch by row hash into groups of about this many tweets.
GROUP_ROWS = 2048
# Within a group, it scores this many tweets with the same weights before it applies their updates.
_CHUNK_ROWS = 32


class UpdateRule(ABC):
    """How a linear model reacts to a tweet. All arguments may be arrays."""

    @abstractmethod
    def correction(
        self, z: np.ndarray, squared_norm: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        """How far a tweet pulls the model towards its own class at the given step, from 1."""

    def shrinkage(self, step: np.ndarray) -> np.ndarray:
        """The factor by which the given step scales all weights."""
        return np.ones(np.shape(step))


@dataclass(frozen=True)
class ModifiedHuber(UpdateRule):
    """Gradient descent on the modified Huber loss with an L2 penalty (Zhang 2004)."""

    penalty: float = 0.0001

    @staticmethod
    def loss(z: np.ndarray) -> np.ndarray:
        return np.where(z < -1, -4 * z, np.square(np.maximum(1 - z, 0)))

    @staticmethod
    def slope(z: np.ndarray) -> np.ndarray:
        """How steeply the loss falls at ``z``."""
        return np.clip(2 * (1 - z), 0, 4)

    def step_size(self, step: np.ndarray) -> np.ndarray:
        """``10000 / (999 + step)`` at the default penalty."""
        return 1 / (self.penalty * (self.penalty**-0.75 + step - 1))

    def correction(self, z, squared_norm, step):
        return self.step_size(step) * self.slope(z)

    def shrinkage(self, step):
        return 1 - self.penalty * self.step_size(step)


@dataclass(frozen=True)
class Perceptron(UpdateRule):
    """A full step for every tweet that is not on its side of the boundary (Rosenblatt 1958)."""

    def correction(self, z, squared_norm, step):
        return (z <= 0).astype(float)


@dataclass(frozen=True)
class PassiveAggressive(UpdateRule):
    """PA-II, the passive-aggressive rule for the squared hinge loss (Crammer et al. 2006)."""

    aggressiveness: float = 0.003

    def correction(self, z, squared_norm, step):
        return np.maximum(1 - z, 0) / (squared_norm + 1 / (2 * self.aggressiveness))


DEFAULT_RULES = {
    "sgd": ModifiedHuber(),
    "perceptron": Perceptron(),
    "pa": PassiveAggressive(),
}


@dataclass(frozen=True)
class _InitialState:
    """The linear models before a batch, as broadcast to the tasks."""

    rules: Sequence[UpdateRule]
    weights: FeatureMatrix
    intercepts: np.ndarray
    steps_taken: np.ndarray

    @classmethod
    def of(
        cls,
        models: Sequence[Model],
        rules: Sequence[UpdateRule] | None,
        steps: Sequence[float],
    ) -> _InitialState:
        return cls(
            rules or [DEFAULT_RULES[model.model] for model in models],
            FeatureMatrix.side_by_side([model.weights for model in models]),
            np.array([model.intercept for model in models]),
            np.array(steps, float),
        )


def learn_averaged(
    batch: StagedVectors,
    models: Sequence[Model],
    rules: Sequence[UpdateRule] | None = None,
) -> list[Model]:
    """Take one step per model: the mean of the updates that the batch's tweets ask for.

    Every tweet is scored before the step, so the result does not depend on order or partitioning.
    """
    start = _InitialState.of(models, rules, [model.batches_seen for model in models])
    sums = batch.sum_blocks(_sum_minibatch_updates, start, len(models))
    return _apply_updates(
        models, sums.by_feature * (1 / sums.totals["rows"].sum()), sums.totals, 1
    )


def learn_online(
    batch: StagedVectors,
    models: Sequence[Model],
    rules: Sequence[UpdateRule] | None = None,
) -> list[Model]:
    """Learn a batch that was staged in groups tweet by tweet, in one scan for all models.

    Every group starts from the given models, at the step after the tweets that they have learned,
    and applies each of its tweets' updates in full. A weight then moves by the mean change of the
    groups that have its feature, weighted by their tweets with it (after McDonald, Hall and Mann
    2010). So a rare word keeps its whole update in a batch of any size, and a frequent word, which
    every group corrects on its own, is not corrected many times over.
    """
    return learn_online_with_totals(batch, models, rules)[0]


def learn_online_with_totals(
    batch: StagedVectors,
    models: Sequence[Model],
    rules: Sequence[UpdateRule] | None = None,
    new_batches: int = 1,
) -> tuple[list[Model], Sums]:
    """``learn_online``, and from the same scan the sums and ``rows`` by class for naive Bayes."""
    start = _InitialState.of(
        models, rules, [model.rows_0 + model.rows_1 for model in models]
    )
    sums = batch.sum_blocks(_sum_online_updates, start, len(models) + 1 + len(CLASSES))
    features = sums.by_feature.features
    changes, uses, by_class = np.hsplit(
        sums.by_feature.values, [len(models), len(models) + 1]
    )
    return (
        _apply_updates(
            models, FeatureMatrix(features, changes / uses), sums.totals, new_batches
        ),
        Sums(FeatureMatrix(features, by_class), {"rows": sums.totals["rows"]}),
    )


def learn_batches(
    tweets: DataFrame,
    models: Sequence[Model],
    rules: Sequence[UpdateRule] | None = None,
    *,
    averaged: bool = False,
    group_rows: int = GROUP_ROWS,
) -> list[Model]:
    """One pass over labelled tweets by ascending batch, online or in ``averaged`` steps.

    The weights depend on the rows and, online, on ``group_rows``; never on the cluster.
    """
    learn, grouping = (learn_averaged, None) if averaged else (learn_online, group_rows)
    with staged_batches(
        tweets, "sentiment", group_rows=grouping, one_pass=True
    ) as batches:
        for _, batch in batches:
            models = learn(batch, models, rules)
    return list(models)


def _apply_updates(
    models: Sequence[Model],
    changes: FeatureMatrix,
    totals: dict[str, np.ndarray],
    new_batches: int,
) -> list[Model]:
    """Apply the changes, and the mean of the shrinkages and shifts that were summed over tweets."""
    count = totals["rows"].sum()
    return [
        model.advanced(
            totals["rows"],
            new_batches,
            weights=model.weights * (totals["shrinkage"][index] / count)
            + changes.columns(index),
            intercept=float(model.intercept + totals["shift"][index] / count),
        )
        for index, model in enumerate(models)
    ]


def _compute_updates(
    rules: Sequence[UpdateRule],
    block: Block,
    tweets: slice,
    scores: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """``u * y`` of some of the block's tweets, one column per rule."""
    signs = block.signs[tweets, None]
    squared_norms = block.vectors.squared_norms[tweets]
    z = np.round(signs * scores, SCORE_DECIMALS)
    corrections = np.empty_like(z)
    for index, rule in enumerate(rules):
        corrections[:, index] = rule.correction(
            z[:, index], squared_norms, steps[..., index]
        )
    return signs * corrections


def _sum_minibatch_updates(block: Block, start: _InitialState) -> Sums:
    rows, steps = block.vectors, start.steps_taken + 1
    scores = rows.dot(start.weights) + start.intercepts
    updates = _compute_updates(start.rules, block, slice(None), scores, steps)
    shrinkages = np.array(
        [rule.shrinkage(step) for rule, step in zip(start.rules, steps)]
    )
    totals = {
        "rows": block.classes.sum(axis=0),
        "shift": INTERCEPT_RATE * updates.sum(axis=0),
        "shrinkage": rows.count * shrinkages,
    }
    return Sums(rows.weighted_sums(updates), totals)


def _sum_online_updates(block: Block, start: _InitialState) -> Sums:
    """Per feature of a group: each model's change times the uses, the uses, and sums by class."""
    rows = block.vectors
    steps = start.steps_taken + 1 + np.arange(rows.count)[:, None]
    scales = np.ones((rows.count + 1, len(start.rules)))
    for index, rule in enumerate(start.rules):
        scales[1:, index] = np.cumprod(rule.shrinkage(steps[:, index]))
    updates = _compute_sequential_updates(block, start, steps, scales)
    changes = rows.weighted_sums(updates / scales[1:] * scales[-1]).values
    uses = np.bincount(rows.places, minlength=len(rows.features))[:, None]
    by_class = rows.weighted_sums(block.classes).values
    totals = {
        "rows": block.classes.sum(axis=0),
        "shift": rows.count * INTERCEPT_RATE * updates.sum(axis=0),
        "shrinkage": rows.count * scales[-1],
    }
    return Sums(
        FeatureMatrix(rows.features, np.hstack([changes * uses, uses, by_class])),
        totals,
    )


def _compute_sequential_updates(
    block: Block, start: _InitialState, steps: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Run all rules through a group together; gives each tweet's updates.

    Before tweet ``i`` the weights are ``scales[i] * unscaled``, which makes shrinking them free.
    """
    rows = block.vectors
    unscaled = start.weights.at(rows.features)
    intercepts = start.intercepts
    first_entries = np.searchsorted(rows.rows, np.arange(rows.count + 1))
    updates = np.empty_like(steps)
    for first in range(0, rows.count, _CHUNK_ROWS):
        tweets = slice(first, min(first + _CHUNK_ROWS, rows.count))
        entries = slice(first_entries[first], first_entries[tweets.stop])
        owned = np.arange(first, tweets.stop)[:, None] == rows.rows[entries]
        vectors = owned * rows.weights[entries]
        places = rows.places[entries]
        scores = scales[first] * (vectors @ unscaled[places]) + intercepts
        updates[tweets] = _compute_updates(
            start.rules, block, tweets, scores, steps[tweets]
        )
        np.add.at(unscaled, places, vectors.T @ (updates[tweets] / scales[1:][tweets]))
        intercepts = intercepts + INTERCEPT_RATE * updates[tweets].sum(axis=0)
    return updates
