"""End-to-end jobs whose training and scoring stages share only a model store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import KMEANS
from moodmill.operators import cluster_reports, envelopes, kmeans, metrics
from moodmill.operators.scoring import (
    build_classifiers,
    load_current_classifiers,
    predict,
)
from moodmill.plans.clustering import cluster_assign, kmeans_update
from moodmill.plans.training import linear_minibatch_train, nb_train
from moodmill.sources.models import ModelStore, ModelTables
from moodmill.sources.storage import materialized, resolve_output_folder
from moodmill.sources.tables import read_table, read_tweets, stream_table
from moodmill.sources.versioned import publish_result
from moodmill.streaming.evaluation import ClassifierEvaluation
from moodmill.streaming.job import POLL_SECONDS
from moodmill.streaming.training import ClassifierTraining


def train_then_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the four classifiers, then reload and evaluate them on the test feed."""
    out_dir = resolve_output_folder(spark, out_dir)
    training_job = ClassifierTraining(
        stream_table(spark, data_dir, "train_lines"), f"{out_dir}/models"
    )
    snapshot = training_job.run().store.latest()
    classifiers = build_classifiers(snapshot.load(*snapshot.saves))
    with _validate_feed(
        spark, data_dir, "test_lines", out_dir, classes_only=True
    ) as records:
        report = (
            snapshot.headers()
            .selectExpr("model", "rows_0 + rows_1 AS trained")
            .join(
                metrics.confusion_counts(predict(records, classifiers), "model"),
                "model",
            )
            .selectExpr(
                "model",
                "trained",
                f"{metrics.TOTAL} AS tested",
                *metrics.CONFUSION_CELLS,
            )
            .selectExpr("*", "(n00 + n44) / tested AS accuracy")
        )
        return publish_result(report, out_dir, "report")


def cluster_then_analyse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the saved centroids on the training feed, then report on the test feed's clusters."""
    out_dir = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, f"{out_dir}/models")
    with _validate_feed(spark, data_dir, "train_lines", out_dir) as records:
        initial_models = ModelTables(spark, data_dir).current(KMEANS)
        store.save(
            kmeans.learn_batches(records, model) for model in initial_models.values()
        )
    latest_save = store.latest().save_of(KMEANS)
    with _validate_feed(spark, data_dir, "test_lines", out_dir) as records:
        report = cluster_reports.compute_class_distribution(
            kmeans.assign_to_current(records, store), latest_save
        )
        return publish_result(
            report if initial_models else report.limit(0), out_dir, "report"
        )


def evaluate_while_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and evaluate concurrently on one store, returning each batch's metrics and save ID.

    Evaluation starts once the first trained save is available. Training progress at each batch
    depends on timing, so ``save_id``, ``batches_seen`` and the counts are nondeterministic.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    training_job = ClassifierTraining(
        stream_table(spark, data_dir, "train_lines"), f"{out_dir}/models"
    )
    lines = stream_table(spark, data_dir, "test_lines")
    store = training_job.store.remember_saves()
    evaluation_job = ClassifierEvaluation(lines, store, f"{out_dir}/evaluation")
    training_query = training_job.start()
    try:
        while not store.table.versions() and not training_query.awaitTermination(
            POLL_SECONDS
        ):
            pass
        evaluation_job.run()
        training_query.awaitTermination()
    finally:
        training_query.stop()
    return metrics.with_macro_metrics(evaluation_job.scored.read_all())


def retrain_then_rescore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain all five models into one store and join each tweet's old and new predictions.

    The store is initialised with the data directory's current saves. For ``kmeans``, the prediction
    is the cluster and the score is the squared distance to its centroid.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    model_dir = f"{out_dir}/models"
    store = ModelStore(spark, model_dir)
    store.adopt(ModelTables(spark, data_dir))
    old_predictions = _predict_with_all_models(spark, data_dir, store).selectExpr(
        "model", "tweet_id", "prediction AS old_prediction"
    )
    old_predictions = publish_result(old_predictions, out_dir, "old_predictions")
    nb_train(spark, data_dir, model_dir)
    linear_minibatch_train(spark, data_dir, model_dir)
    kmeans_update(spark, data_dir, model_dir, models=store)
    comparison = old_predictions.join(
        _predict_with_all_models(spark, data_dir, store), ["model", "tweet_id"], "right"
    )
    return publish_result(comparison, out_dir, "predictions")


def _predict_with_all_models(
    spark: SparkSession, data_dir: str, store: ModelStore
) -> DataFrame:
    predictions = predict(
        read_tweets(spark, data_dir, "test_tweets"), load_current_classifiers(store)
    )
    assignments = cluster_assign(spark, data_dir, models=store).selectExpr(
        f"'{KMEANS}'", "*"
    )
    return predictions.select("model", "tweet_id", "prediction", "score").union(
        assignments
    )


@contextmanager
def _validate_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    out_dir: str,
    *,
    classes_only: bool = False,
) -> Iterator[DataFrame]:
    """Write the feed's rejected records to a quarantine table and yield the valid records."""
    raw_records = envelopes.split_lines(
        envelopes.deduplicate_lines(read_table(spark, data_dir, feed))
    )
    with materialized(
        envelopes.parse_records(raw_records, classes_only=classes_only)
    ) as records:
        publish_result(
            envelopes.filter_rejected_records(records), out_dir, f"quarantine/{feed}"
        )
        yield envelopes.filter_valid_records(records)
