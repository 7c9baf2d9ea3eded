"""Multinomial naive Bayes. The model is purely additive, so row order and batching do not matter."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import (
    CLASSES,
    INTERCEPT_FEATURE,
    FEATURE_COUNT,
    NAIVE_BAYES,
    NEGATIVE,
    POSITIVE,
    SCORE_DECIMALS,
)
from moodmill.functions.sparse import FeatureMatrix
from moodmill.functions.terms import hashed_vector, term_counts, term_feature
from moodmill.functions.tokens import token_text
from moodmill.operators.features import with_vectors
from moodmill.operators.ordering import top_per_group
from moodmill.operators.scoring import SMOOTHING, Classifier
from moodmill.operators.tallies import merge_counts
from moodmill.sources.models import (
    Model,
    ModelStore,
    SaveMetadata,
    StoredVersion,
    build_slot_matrix,
)
from moodmill.sources.storage import materialize, materialized

# Maximum weight deltas collected at once: four batches that each fill the hash space.
_MAX_COLLECTED_ROWS = 4 * FEATURE_COUNT


def class_totals(tweets: DataFrame, *keys: str) -> DataFrame:
    """Sum the labelled tweets' vectors by key and class, as ``(slot, feature, weight)`` rows.

    The ``INTERCEPT_FEATURE`` row holds the class's tweet count, including tweets with no terms.
    Map-side aggregation limits a frequent word to one shuffled row per task.
    """
    grouped = _explode_vectors(tweets, *keys).groupBy(*keys, "slot", "feature")
    return grouped.agg(F.expr("sum(weight) AS weight"))


def _explode_vectors(tweets: DataFrame, *keys: str) -> DataFrame:
    features = f"array_append(vector.features, {INTERCEPT_FEATURE})"
    weights = "array_append(vector.weights, 1D)"
    return with_vectors(tweets).selectExpr(
        *keys,
        f"int(sentiment = {POSITIVE}) AS slot",
        f"inline(arrays_zip({features}, {weights})) AS (feature, weight)",
    )


def add_class_totals(model: Model, totals: pa.Table) -> Model:
    """Return the model updated with the ``class_totals`` rows for one key."""
    is_count = pc.field("feature") == INTERCEPT_FEATURE
    weights = model.weights + build_slot_matrix(totals.filter(~is_count), len(CLASSES))
    return model.advanced(_class_sizes(totals.filter(is_count)), weights=weights)


def _class_sizes(counts: pa.Table) -> np.ndarray:
    return np.bincount(
        counts["slot"].to_numpy(), counts["weight"].to_numpy(), len(CLASSES)
    )


def fit(tweets: DataFrame) -> Model:
    """Fit a new model on labelled tweets, collecting at most two rows per hash bucket."""
    return add_class_totals(
        Model.untrained(NAIVE_BAYES), class_totals(tweets).toArrow()
    )


@dataclass(frozen=True)
class BatchStep:
    """A batch's tweet and feature counts, and the model state after it, excluding weights."""

    batch_id: int
    tweets: int
    features: int
    trained: int
    classifier: Classifier


class CumulativeModels:
    """Cumulative naive Bayes models for each batch of labelled tweets, computed in one scan.

    ``weights`` has one row per batch and feature present in it, with the feature's classifier
    weight ``before`` and ``after`` that batch. The running sums use windows partitioned by feature,
    so each window partition holds at most one row per batch.
    """

    def __init__(self, tweets: DataFrame, alpha: float = SMOOTHING) -> None:
        def log_ratio_sql(frame_end: str) -> str:
            frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            window = f"(PARTITION BY feature ORDER BY batch_id {frame})"
            sums = (f"coalesce(sum(total_{slot}) OVER {window}, 0)" for slot in (1, 0))
            return " - ".join(f"ln({running_sum} + {alpha}D)" for running_sum in sums)

        totals = [
            F.expr(f"sum(IF(slot = {slot}, weight, 0)) AS total_{slot}")
            for slot in (0, 1)
        ]
        self._totals = materialize(
            _explode_vectors(tweets, "batch_id")
            .groupBy("batch_id", "feature")
            .agg(*totals)
            .withColumn("before", F.expr(log_ratio_sql("1 PRECEDING")))
            .withColumn("after", F.expr(log_ratio_sql("CURRENT ROW")))
            .sortWithinPartitions("batch_id")
        )
        self.weights = self._totals.filter(f"feature != {INTERCEPT_FEATURE}")
        self.steps = list(self._steps(alpha))

    def classifiers(self) -> Iterator[tuple[int, Classifier]]:
        """Yield the classifier after each batch, collecting only weight deltas, in chunks."""
        weights = FeatureMatrix.zeros(1)
        max_features = max((step.features for step in self.steps), default=0)
        for steps in batched(self.steps, _MAX_COLLECTED_ROWS // max(max_features, 1)):
            first_id = steps[0].batch_id
            last_id = steps[-1].batch_id
            chunk_df = self.weights.filter(F.col("batch_id").between(first_id, last_id))
            delta_df = chunk_df.selectExpr(
                "batch_id", "0 slot", "feature", "after - before weight"
            )
            deltas = delta_df.toArrow()
            for step in steps:
                weights += build_slot_matrix(
                    deltas.filter(pc.field("batch_id") == step.batch_id), 1
                )
                yield step.batch_id, replace(step.classifier, weights=weights)

    def _steps(self, alpha: float) -> Iterator[BatchStep]:
        sum_exprs = [
            F.expr(
                f"sum(IF(feature {comparison} {INTERCEPT_FEATURE}, total_{slot}, 0))"
            )
            for comparison in ("=", "!=")
            for slot in (0, 1)
        ]
        batches = (
            self._totals.groupBy("batch_id").agg(F.count("*") - 1, *sum_exprs).collect()
        )
        running_sums = np.zeros(len(sum_exprs))
        for batch_id, features, *sums in sorted(batches):
            running_sums += sums
            counts = running_sums[:2]
            masses = running_sums[2:] + alpha * FEATURE_COUNT
            unweighted = Classifier.log_odds(FeatureMatrix.zeros(1), counts, masses)
            yield BatchStep(
                batch_id,
                round(sum(sums[:2])),
                features,
                round(counts.sum()),
                unweighted,
            )


class ModelDelta:
    """An incremental model update: per-feature sums and per-batch class counts."""

    def __init__(self, totals: DataFrame) -> None:
        self._totals = totals
        counts = totals.filter(f"feature = {INTERCEPT_FEATURE}").toArrow()
        self.batch_ids = sorted(counts["batch_id"].unique().to_pylist())
        self._rows = _class_sizes(counts)

    def merged(
        self, stored: StoredVersion, batch_count: int
    ) -> tuple[list[SaveMetadata], DataFrame]:
        """Merge this delta into the stored model, or an empty one, without collecting weights."""
        delta = self._totals.filter(f"feature != {INTERCEPT_FEATURE}").drop("batch_id")
        existing = stored.weights.filter(f"model = '{NAIVE_BAYES}'")
        return (
            [stored.save_of(NAIVE_BAYES).advanced(self._rows, batch_count)],
            merge_counts(existing, delta, "slot", "feature").withColumn(
                "model", F.lit(NAIVE_BAYES)
            ),
        )


@contextmanager
def addition_of(tweets: DataFrame) -> Iterator[ModelDelta]:
    """Aggregate labelled tweets in one scan into a delta, materialized until the context exits."""
    batch_id = F.expr(f"IF(feature = {INTERCEPT_FEATURE}, batch_id, NULL)").alias(
        "batch_id"
    )
    grouped = _explode_vectors(tweets, "batch_id").groupBy(batch_id, "slot", "feature")
    with materialized(grouped.agg(F.expr("sum(weight) AS weight"))) as totals:
        yield ModelDelta(totals)


def fit_and_save(tweets: DataFrame, store: ModelStore) -> None:
    """Fit and save a new model on the labelled tweets, if there are any."""
    with addition_of(tweets) as delta:
        if delta.batch_ids:
            empty_version = StoredVersion.empty(tweets.sparkSession)
            store.save_table(*delta.merged(empty_version, len(delta.batch_ids)))


def stored_totals(stored: StoredVersion) -> DataFrame:
    """Return stored totals by ``sentiment`` and ``feature``, with class and batch counts."""
    return stored.with_headers(
        stored.weights.filter(f"model = '{NAIVE_BAYES}'")
    ).selectExpr(
        f"IF(slot = 0, {NEGATIVE}, {POSITIVE}) AS sentiment",
        "feature",
        "weight AS total",
        "IF(slot = 0, rows_0, rows_1) AS class_tweets",
        "rows_0 + rows_1 AS all_tweets",
        "batches_seen",
    )


def log_probabilities(stored: StoredVersion, alpha: float = SMOOTHING) -> DataFrame:
    """Return stored totals with unsmoothed log priors and smoothed log probabilities."""
    totals = stored_totals(stored)
    masses = totals.groupBy("sentiment").agg(F.expr("sum(total) AS mass"))
    return totals.join(F.broadcast(masses), "sentiment").selectExpr(
        "sentiment",
        "feature",
        "total",
        "class_tweets",
        "ln(class_tweets / all_tweets) AS log_prior",
        f"ln((total + {alpha}D) / (mass + {alpha * FEATURE_COUNT}D)) AS log_prob",
    )


def most_informative_terms(
    tweets: DataFrame, top_n: int, alpha: float = SMOOTHING
) -> DataFrame:
    """Return each class's ``top_n`` terms, ranked by their feature's log-likelihood ratio.

    A single scan sums each term's contribution to the vectors by class. Feature totals are derived
    from the term totals, so neither the model nor the vocabulary needs a separate pass.
    """
    tokens = token_text("tweet")
    term_totals = materialize(
        tweets.select(
            "sentiment",
            hashed_vector(tokens, with_counts=True).alias("vector"),
            term_counts(tokens).alias("counts"),
        )
        .selectExpr(
            "*", "get(vector.weights, 0) / get(vector.occurrences, 0) AS weight_per_use"
        )
        .selectExpr("sentiment", "weight_per_use", "inline_outer(counts)")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            *(
                F.expr(
                    f"sum(IF(sentiment = {c}, occurrences * weight_per_use, 0)) AS total_{c}"
                )
                for c in CLASSES
            )
        )
    )
    masses = term_totals.selectExpr(
        *(f"coalesce(sum(total_{c}), 0)" for c in CLASSES)
    ).first()
    neg_log_prob, pos_log_prob = (
        f"ln((sum(total_{label}) OVER (PARTITION BY feature) + {alpha}D)"
        f" / {mass + alpha * FEATURE_COUNT}D)"
        for label, mass in zip(CLASSES, masses)
    )
    log_ratios = (
        term_totals.withColumn("feature", term_feature("term"))
        .selectExpr("term", "feature", f"{pos_log_prob} - {neg_log_prob} AS odds")
        .selectExpr("term", "feature", f"stack(2, {NEGATIVE}, -odds, {POSITIVE}, odds)")
        .toDF("term", "feature", "sentiment", "log_ratio")
    )
    order_by = f"round(log_ratio, {SCORE_DECIMALS}) DESC, term"
    return top_per_group(log_ratios, "sentiment", order_by, top_n)
