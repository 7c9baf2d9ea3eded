"""Aggregate predicted sentiment by hashtag and over time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import CLASSES, POSITIVE
from moodmill.functions.tokens import hashtags
from moodmill.operators.scoring import Classifier, predict

TREND_WINDOW_BATCHES = 12


def by_hashtag(tweets: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Count tweets and positive predictions per classifier and hashtag."""
    return (
        predict(tweets.filter("contains(tweet, '#')"), classifiers)
        .select("model", "prediction", F.explode(hashtags("tweet")).alias("hashtag"))
        .groupBy("model", "hashtag")
        .agg(
            F.expr("count(*) AS tweets"),
            F.expr(f"count_if(prediction = {POSITIVE}) AS positive"),
        )
        .selectExpr("*", "positive / tweets AS positive_share")
    )


def batch_counts(predictions: DataFrame) -> DataFrame:
    """Compute per-batch counts for ``with_trend``. They are additive, so late data can be merged."""
    return predictions.groupBy("batch_id").agg(
        F.expr("count(*) AS batch_tweets"),
        F.expr(f"count_if(prediction = {POSITIVE}) AS batch_positive"),
        F.expr(f"count_if(sentiment IN {CLASSES}) AS batch_labelled"),
        F.expr("count_if(prediction = sentiment) AS batch_correct"),
    )


def with_trend(
    counts: DataFrame, window_batches: int = TREND_WINDOW_BATCHES
) -> DataFrame:
    """Add rolling sentiment and accuracy. Empty batch intervals count towards the window size."""
    window = f"OVER (ORDER BY batch_id RANGE {window_batches - 1} PRECEDING)"
    return counts.selectExpr(
        "*",
        f"sum(batch_tweets) {window} AS tweets",
        f"sum(batch_positive) {window} / sum(batch_tweets) {window} AS positive_share",
        f"sum(batch_labelled) {window} AS labelled",
        f"try_divide(sum(batch_correct) {window}, sum(batch_labelled) {window}) AS accuracy",
    )
