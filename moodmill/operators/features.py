"""Feature extraction from tweets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.domain import CLASSES
from moodmill.functions.terms import hashed_vector, term_counts, vectorize
from moodmill.functions.tokens import token_text
from moodmill.session import ship_package


def filter_labelled(tweets: DataFrame) -> DataFrame:
    """Keep rows whose sentiment is one of the two classes."""
    return tweets.filter(f"sentiment IN {CLASSES}")


def with_vectors(tweets: DataFrame) -> DataFrame:
    """Add a ``vector`` column, unless the rows come from a vector table and already have one.

    Tweets without terms are kept and get the zero vector.
    """
    if "vector" in tweets.columns:
        return tweets
    return tweets.withColumn("vector", hashed_vector(token_text("tweet")))


def map_vectors(
    tweets: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` to ``keep_cols`` and the ``vector`` defined by ``with_vectors``.

    The Python worker that runs ``func`` also builds the vectors, avoiding a second worker per task.
    """
    ship_package(tweets.sparkSession)
    if "vector" in tweets.columns:
        return tweets.selectExpr(*keep_cols, "vector").mapInArrow(func, schema)

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = vectorize(batch["_tokens"])
        return batch.drop_columns("_tokens").append_column("vector", vectors)

    tokens = tweets.select(
        *map(F.expr, keep_cols), token_text("tweet").alias("_tokens")
    )
    return tokens.mapInArrow(
        lambda batches: func(map(vectorize_batch, batches)), schema
    )


def explode_tweet_terms(tweets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per tweet and distinct term: ``keep_cols``, ``term`` and ``occurrences``."""
    return tweets.select(*keep_cols, F.inline(term_counts(token_text("tweet"))))


def explode_tweet_features(tweets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``feature``, ``occurrences`` and ``weight`` per tweet and feature."""
    vector = hashed_vector(token_text("tweet"), with_counts=True)
    return tweets.withColumn("vector", vector).selectExpr(
        *keep_cols,
        "inline(arrays_zip(vector.features, vector.occurrences, vector.weights))"
        " AS (feature, occurrences, weight)",
    )


def unseen_feature_rate(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Compute the fraction of (tweet, feature) pairs unseen in training, per evaluation batch.

    The set of known features is bounded by the hash space, so it is safe to broadcast.
    """
    # With a plain explode, Spark would infer a non-empty filter that builds every vector twice.
    train_features = with_vectors(train_df).selectExpr(
        "explode_outer(vector.features) AS feature"
    )
    known_features = train_features.distinct().selectExpr("feature", "true AS known")
    return (
        with_vectors(eval_df)
        .selectExpr("batch_id", "posexplode_outer(vector.features) AS (place, feature)")
        .join(F.broadcast(known_features), "feature", "left")
        .groupBy("batch_id")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS tweets"),
            F.expr("count_if(feature IS NULL) AS termless"),
            F.expr("count(feature) AS pairs"),
            F.expr("count(feature) - count(known) AS unseen"),
        )
        .selectExpr("*", "try_divide(unseen, pairs) AS unseen_rate")
    )
