"""Classifier training jobs for the tweet archive and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import (
    BATCH_SECONDS,
    CLASSIFIERS,
    LINEAR_MODELS,
    LONG_BATCH_SECONDS,
    NAIVE_BAYES,
)
from moodmill.operators import huber_fit, linear, model_views, naive_bayes
from moodmill.operators.features import filter_labelled
from moodmill.operators.scoring import Classifier, predict
from moodmill.operators.staging import staged
from moodmill.sources.models import Model, ModelStore, ModelTables
from moodmill.sources.storage import resolve_output_folder
from moodmill.sources.tables import read_tweets, stream_table
from moodmill.streaming.training import ClassifierTraining, NaiveBayesTraining

NUM_INFORMATIVE_TERMS = 25


def _read_labelled_tweets(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return filter_labelled(read_tweets(spark, data_dir, "train_tweets", spread=spread))


def nb_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a naive Bayes model, then return its stored totals and log probabilities."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    naive_bayes.fit_and_save(_read_labelled_tweets(spark, data_dir), store)
    return naive_bayes.log_probabilities(store.latest())


def top_sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most informative terms for each class, to help interpret the hashed model."""
    terms = naive_bayes.most_informative_terms(
        _read_labelled_tweets(spark, data_dir), NUM_INFORMATIVE_TERMS
    )
    return terms.selectExpr("sentiment", "place", "term", "feature", "log_ratio")


def sgd_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the modified-Huber classifier in one pass, save it and score the held-out tweets."""
    return _train_and_score(spark, data_dir, out_dir, "sgd")


def perceptron_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the perceptron in one pass, save it and score the held-out tweets."""
    return _train_and_score(spark, data_dir, out_dir, "perceptron")


def pa_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the passive-aggressive model in one pass, save it and score the held-out tweets."""
    return _train_and_score(spark, data_dir, out_dir, "pa")


def linear_minibatch_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save linear models with one averaged step per batch, reproducibly on any cluster."""
    initial_models = [Model.untrained(name) for name in LINEAR_MODELS]
    models = linear.learn_batches(
        _read_labelled_tweets(spark, data_dir, spread=False),
        initial_models,
        averaged=True,
    )
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    store.save(model for model in models if model.batches_seen)
    return model_views.classifiers_by_feature(
        store.latest(*LINEAR_MODELS), LINEAR_MODELS
    )


def sgd_train_to_convergence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the modified-Huber classifier to within 1% of its minimum objective and save it."""
    with staged(_read_labelled_tweets(spark, data_dir), "sentiment") as vectors:
        model = huber_fit.fit_to_convergence(vectors)
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    store.save([model] if model else [])
    return model_views.with_constant_feature(store.latest("sgd")).selectExpr(
        "feature", "weight"
    )


def train_classifiers_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Train all four classifiers on the raw feed; return the latest save, one row per feature."""
    lines = stream_table(spark, data_dir, "train_lines")
    job = ClassifierTraining(
        lines, resolve_output_folder(spark, out_dir), batch_seconds
    )
    latest_models = job.run().store.latest(*CLASSIFIERS)
    batches_seen = latest_models.save_of(NAIVE_BAYES).batches_seen
    return model_views.classifiers_by_feature(latest_models, CLASSIFIERS).selectExpr(
        "*", f"{batches_seen}L AS batches_seen"
    )


def train_classifiers_stream_15s(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``train_classifiers_stream`` with 15-second batches, saving models a third as often."""
    return train_classifiers_stream(spark, data_dir, out_dir, LONG_BATCH_SECONDS)


def resume_nb_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume training the saved naive Bayes model on the raw feed and return the latest save."""
    job = NaiveBayesTraining(
        stream_table(spark, data_dir, "train_lines"),
        resolve_output_folder(spark, out_dir),
        start_from=ModelTables(spark, data_dir),
    )
    return naive_bayes.stored_totals(job.run().store.latest()).drop("all_tweets")


def resume_linear_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume training the three saved linear models on the raw feed and return the latest save."""
    job = ClassifierTraining(
        stream_table(spark, data_dir, "train_lines"),
        resolve_output_folder(spark, out_dir),
        names=LINEAR_MODELS,
        start_from=ModelTables(spark, data_dir),
    )
    latest_models = job.run().store.latest(*LINEAR_MODELS)
    return latest_models.with_headers(
        model_views.with_constant_feature(latest_models)
    ).selectExpr("model", "feature", "weight", "batches_seen", "rows_0", "rows_1")


def _train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    [model] = linear.learn_batches(
        _read_labelled_tweets(spark, data_dir, spread=False), [Model.untrained(name)]
    )
    if model.batches_seen:
        ModelStore(spark, resolve_output_folder(spark, out_dir)).save([model])
    test_tweets = read_tweets(spark, data_dir, "test_tweets")
    predictions = predict(test_tweets, {name: Classifier.of(model)})
    return predictions.selectExpr("tweet_id", "score", "prediction")
