"""Tweet scoring and classification.

All four classifiers predict from the sign of a linear function of the tweet's vector. Those
functions are broadcast and evaluated in the same Python call that builds the vectors, so scoring
any number of tweets takes one scan and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.domain import (
    CLASSIFIERS,
    FEATURE_COUNT,
    NAIVE_BAYES,
    NEGATIVE,
    POSITIVE,
    MIN_POSITIVE_SCORE,
)
from moodmill.functions.arrow import score_vectors, releasing_broadcasts
from moodmill.functions.sparse import FeatureMatrix, SparseRows
from moodmill.operators.features import with_vectors
from moodmill.sources.models import Model, ModelSource
from moodmill.sources.storage import materialize

SMOOTHING = 0.1

# Limits broadcast size: 32 vectors over a fully occupied hash space take 256 MiB.
CLASSIFIERS_PER_SCAN = 32


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with margin ``intercept + sum(x[f] * (common_weight + weights[f]))``.

    An infinite intercept indicates a model trained on only one class, which produces no score.
    """

    weights: FeatureMatrix
    intercept: float
    common_weight: float = 0.0

    @classmethod
    def of(cls, model: Model) -> Classifier:
        if model.model == NAIVE_BAYES:
            return cls.naive_bayes(model)
        return cls(model.weights, model.intercept)

    @classmethod
    def naive_bayes(
        cls, model: Model, alpha: float = SMOOTHING, feature_count: int = FEATURE_COUNT
    ) -> Classifier:
        """Build a classifier for the positive-class log odds. Smoothing includes unseen buckets."""
        totals = model.weights.values
        weights = FeatureMatrix(
            model.weights.features, np.diff(np.log(totals + alpha), axis=1)
        )
        masses = totals.sum(axis=0) + alpha * feature_count
        return cls.log_odds(weights, (model.rows_0, model.rows_1), masses)

    @classmethod
    def log_odds(
        cls, log_ratios: FeatureMatrix, rows: Sequence[float], masses: Sequence[float]
    ) -> Classifier:
        """Build naive Bayes from feature log ratios, class counts and smoothed class masses."""
        if rows[0] and rows[1]:
            prior = math.log(rows[1] / rows[0])
        else:
            prior = math.inf if rows[1] else -math.inf
        return cls(log_ratios, prior, math.log(masses[0] / masses[1]))

    def margins(self, rows: SparseRows) -> np.ndarray:
        return (
            rows.dot(self.weights)[:, 0]
            + rows.sums() * self.common_weight
            + self.intercept
        )


def build_classifiers(models: Mapping[str, Model]) -> dict[str, Classifier]:
    return {name: Classifier.of(model) for name, model in models.items()}


def load_current_classifiers(source: ModelSource, *names: str) -> dict[str, Classifier]:
    """Load the current version of each named classifier (default: all four), if it exists."""
    return build_classifiers(source.current(*(names or CLASSIFIERS)))


def margins(
    classifiers: Sequence[Classifier], vector: Column | str = "vector"
) -> Column:
    """Return an array column with the vector's margin for each classifier."""
    if len(classifiers) > CLASSIFIERS_PER_SCAN:
        raise ValueError(
            f"one scan takes up to {CLASSIFIERS_PER_SCAN} classifiers; use in_scans"
        )
    stacked = (
        FeatureMatrix.side_by_side([classifier.weights for classifier in classifiers]),
        np.array([classifier.common_weight for classifier in classifiers]),
        np.array([classifier.intercept for classifier in classifiers]),
    )
    return score_vectors(_margins, stacked, vector)


def prediction_sql(margin: str) -> str:
    """Return a SQL expression that maps a margin to its predicted class."""
    return f"IF({margin} >= {MIN_POSITIVE_SCORE}, {POSITIVE}, {NEGATIVE})"


def predict(
    tweets: DataFrame,
    classifiers: Mapping[object, Classifier],
    key: str = "model",
    key_type: str = "string",
) -> DataFrame:
    """Return one row per tweet and classifier, adding ``key``, ``score`` and ``prediction``."""
    keys = F.lit(list(classifiers)).cast(f"array<{key_type}>").alias(key)
    return (
        _with_margins(tweets if classifiers else tweets.limit(0), classifiers)
        .select("*", F.inline(F.arrays_zip(keys, F.col("_margins").alias("_margin"))))
        .selectExpr(
            "* EXCEPT (_margins, _margin)",
            "IF(abs(_margin) = double('inf'), NULL, _margin) AS score",
            f"{prediction_sql('_margin')} AS prediction",
        )
    )


def predict_wide(
    tweets: DataFrame,
    classifiers: Mapping[str, Classifier],
    names: Sequence[str] = CLASSIFIERS,
) -> DataFrame:
    """Add one prediction column per name; it is null if there is no such classifier."""
    predictions = {
        name: prediction_sql(f"_margins[{i}]") for i, name in enumerate(classifiers)
    }
    columns = [f"{predictions.get(name, 'int(NULL)')} AS `{name}`" for name in names]
    return _with_margins(tweets, classifiers).selectExpr(
        "* EXCEPT (_margins)", *columns
    )


def in_scans(
    classifiers: Iterable[tuple[object, Classifier]],
    summarize: Callable[[dict[object, Classifier]], DataFrame],
) -> DataFrame:
    """Summarize any number of keyed classifiers, as many at a time as one scan takes.

    Each full group is finished before the next is loaded, so only one is in memory.
    """
    chunks = batched(classifiers, CLASSIFIERS_PER_SCAN)
    summaries = [
        (
            _materialize_summary(summarize, chunk)
            if len(chunk) == CLASSIFIERS_PER_SCAN
            else summarize(chunk)
        )
        for chunk in map(dict, chunks)
    ]
    return reduce(DataFrame.unionByName, summaries) if summaries else summarize({})


def _materialize_summary(
    summarize: Callable[[dict], DataFrame], classifiers: dict
) -> DataFrame:
    with releasing_broadcasts():
        return materialize(summarize(classifiers))


def _with_margins(
    tweets: DataFrame, classifiers: Mapping[object, Classifier]
) -> DataFrame:
    scored = with_vectors(tweets).withColumn(
        "_margins", margins(list(classifiers.values()))
    )
    return scored if "vector" in tweets.columns else scored.drop("vector")


def _margins(
    rows: SparseRows, stacked: tuple[FeatureMatrix, np.ndarray, np.ndarray]
) -> np.ndarray:
    weights, common_weights, intercepts = stacked
    return rows.dot(weights) + np.outer(rows.sums(), common_weights) + intercepts
