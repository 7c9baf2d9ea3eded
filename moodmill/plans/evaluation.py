"""Scoring and evaluation jobs for saved classifiers.

Jobs load classifiers from ``models`` (e.g. a store written by a training job), falling back to the
model tables in the data directory. A model without a complete save produces no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import CLASSIFIERS, LINEAR_MODELS, NAIVE_BAYES
from moodmill.operators import backtests, metrics, mood, tallies
from moodmill.operators.features import filter_labelled
from moodmill.operators.scoring import load_current_classifiers, predict, predict_wide
from moodmill.sources.models import (
    ModelSource,
    ModelStore,
    ModelTables,
    resolve_model_source,
)
from moodmill.sources.storage import resolve_output_folder
from moodmill.sources.tables import read_table, read_tweets, stream_table, stream_tweets
from moodmill.sources.versioned import publish_result
from moodmill.streaming.evaluation import ClassifierEvaluation
from moodmill.streaming.tweets import SentimentTrend, TweetScoring

NUM_CONFIDENT_ERRORS = 50


def _predict_test_tweets(
    spark: SparkSession, data_dir: str, models: ModelSource | None, *names: str
) -> DataFrame:
    classifiers = load_current_classifiers(
        resolve_model_source(spark, data_dir, models), *names
    )
    return predict(read_tweets(spark, data_dir, "test_tweets"), classifiers)


def _batch_confusion_counts(
    spark: SparkSession, data_dir: str, models: ModelSource | None
) -> DataFrame:
    predictions = filter_labelled(_predict_test_tweets(spark, data_dir, models))
    return metrics.confusion_counts(predictions, "model", "batch_id")


def current_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each model's latest complete save to its own directory and read it back."""
    store = ModelStore(
        spark, resolve_output_folder(spark, out_dir), folder_per_model=True
    )
    store.adopt(ModelTables(spark, data_dir))
    snapshot = store.latest()
    return snapshot.with_headers(snapshot.weights)


def nb_predict(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return the naive Bayes log odds and predicted class for each test tweet."""
    predictions = _predict_test_tweets(spark, data_dir, models, NAIVE_BAYES)
    return predictions.selectExpr("tweet_id", "score", "prediction")


def linear_predict(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return each linear model's score and predicted class for each test tweet."""
    predictions = _predict_test_tweets(spark, data_dir, models, *LINEAR_MODELS)
    return predictions.selectExpr("model", "tweet_id", "score", "prediction")


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Build each model's confusion matrix with per-batch counts and running totals."""
    counts = _batch_confusion_counts(spark, data_dir, models)
    return tallies.unpivot_cells(counts, metrics.CONFUSION_CELLS, "prediction", "model")


def compare_models(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 per model and batch."""
    return metrics.with_macro_metrics(
        _batch_confusion_counts(spark, data_dir, models)
    ).selectExpr(
        "model", "batch_id", f"{metrics.TOTAL} AS tweets", *metrics.BATCH_METRICS
    )


def final_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Write each model's totals and negative-class metrics over the first 80 batches."""
    running_counts = metrics.with_running_confusion_counts(
        _batch_confusion_counts(spark, data_dir, models)
    )
    return publish_result(metrics.build_final_report(running_counts), out_dir, "report")


def backtest_model_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of every complete save to check whether later versions improved."""
    tweets = filter_labelled(read_tweets(spark, data_dir, "test_tweets"))
    return backtests.backtest(ModelTables(spark, data_dir), tweets)


def replay_model_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test feed, scoring each batch with the latest models available at that time."""
    lines = read_table(spark, data_dir, "test_lines")
    return backtests.replay_reloads(ModelTables(spark, data_dir), lines)


def model_agreement(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """For each pair of models, count the tweets that both, one or neither classify correctly."""
    tweets = filter_labelled(read_tweets(spark, data_dir, "test_tweets"))
    classifiers = load_current_classifiers(
        resolve_model_source(spark, data_dir, models)
    )
    return metrics.pairwise_agreement(predict_wide(tweets, classifiers), CLASSIFIERS)


def model_auc(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Compute each model's area under the ROC curve (AUC)."""
    return metrics.area_under_curve(
        filter_labelled(_predict_test_tweets(spark, data_dir, models))
    )


def confident_errors(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return each model's highest-confidence misclassifications."""
    predictions = filter_labelled(_predict_test_tweets(spark, data_dir, models))
    errors = metrics.confident_errors(predictions, NUM_CONFIDENT_ERRORS)
    return errors.selectExpr(
        "model", "place", "tweet_id", "sentiment", "score", "tweet"
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Compute approximate score quantiles by model and true class to assess class separation."""
    return metrics.score_quantiles(
        filter_labelled(_predict_test_tweets(spark, data_dir, models))
    )


def sentiment_by_hashtag(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return the share of each hashtag's tweets that naive Bayes classifies as positive."""
    classifiers = load_current_classifiers(
        resolve_model_source(spark, data_dir, models), NAIVE_BAYES
    )
    return mood.by_hashtag(
        read_tweets(spark, data_dir, "test_tweets"), classifiers
    ).drop("model")


def evaluate_classifiers_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Score the raw test feed and return each batch's confusion matrix and metrics."""
    lines = stream_table(spark, data_dir, "test_lines")
    models = resolve_model_source(spark, data_dir, models)
    job = ClassifierEvaluation(lines, models, resolve_output_folder(spark, out_dir))
    batch_metrics = job.run().batches.read_latest()
    return batch_metrics.drop(*(f"running_{cell}" for cell in metrics.CONFUSION_CELLS))


def score_tweets_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Write all four models' predictions for the streamed test tweets and return the table."""
    tweets = stream_tweets(spark, data_dir, "test_tweets")
    models = resolve_model_source(spark, data_dir, models)
    job = TweetScoring(tweets, models, resolve_output_folder(spark, out_dir))
    return job.run().predictions.read_all()


def sentiment_trend_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Track naive Bayes sentiment and accuracy on test tweets in a one-minute sliding window."""
    tweets = stream_tweets(spark, data_dir, "test_tweets")
    models = resolve_model_source(spark, data_dir, models)
    job = SentimentTrend(tweets, models, resolve_output_folder(spark, out_dir))
    trend = job.run().trend.read_latest()
    return trend.selectExpr(
        "batch_id", "tweets", "positive_share", "labelled", "accuracy"
    )
