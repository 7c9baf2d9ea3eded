"""Experiments that fit models on the training tweets and evaluate them on the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import experiments
from moodmill.operators.features import filter_labelled
from moodmill.operators.stop_list import StopList
from moodmill.sources.models import ModelStore
from moodmill.sources.storage import resolve_output_folder
from moodmill.sources.tables import read_table, read_tweets


def _read_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("train_tweets", "test_tweets")
    return [filter_labelled(read_tweets(spark, data_dir, name)) for name in table_names]


def nb_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on the holdout set."""
    return experiments.holdout_report(*_read_train_and_test(spark, data_dir))


def nb_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy after each training batch to show where it plateaus."""
    return experiments.learning_curve(*_read_train_and_test(spark, data_dir))


def nb_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prequential accuracy, scoring each batch before training; needs no test feed."""
    return experiments.prequential_accuracy(
        filter_labelled(read_tweets(spark, data_dir, "train_tweets"))
    )


def nb_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each smoothing constant and flag the best one."""
    return experiments.smoothing_search(*_read_train_and_test(spark, data_dir))


def hash_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and accuracy across feature hash widths."""
    return experiments.hash_width_search(*_read_train_and_test(spark, data_dir))


def preprocessing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes accuracy with and without stemming and custom stop words."""
    stop_list = StopList(read_table(spark, data_dir, "stop_words"))
    return experiments.preprocessing_comparison(
        *_read_train_and_test(spark, data_dir), stop_list
    )


def linear_parameter_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute accuracy by penalty for ``sgd`` and by C for ``pa``, and save the best of each."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    return experiments.linear_parameter_search(
        *_read_train_and_test(spark, data_dir), store
    )
