"""Train and evaluate all five models from directories of plain text files."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import KMEANS, NAIVE_BAYES, POSITIVE
from moodmill.operators import metrics
from moodmill.operators.features import filter_labelled
from moodmill.operators.tallies import with_running_totals
from moodmill.sources.lines import text_file_lines
from moodmill.sources.models import ModelSource, saves_to_df
from moodmill.streaming.evaluation import ClassifierEvaluation, ClusterAnalysis
from moodmill.streaming.training import ClassifierTraining, ClusterTraining

# Disabling snapshots prevents early stopping.
_NO_SNAPSHOTS = sys.maxsize


def train_and_score(
    spark: SparkSession,
    training_dir: str,
    evaluation_dir: str,
    centroids: ModelSource,
    out_dir: str,
) -> DataFrame:
    """Run the four streaming jobs over two directories in which each file is a batch of envelopes.

    All training files are used to train new classifiers and to update the current ``centroids``,
    if any. The result has one confusion matrix per model and evaluation file with labelled records,
    plus the number of records and files the model was trained on. Cluster 1 is treated as the
    positive class. The result is empty if there are no labelled training records. Later calls with
    the same ``out_dir`` process only new files.
    """
    train_df, eval_df = (
        text_file_lines(spark, path) for path in (training_dir, evaluation_dir)
    )
    classifier_store = (
        ClassifierTraining(train_df, f"{out_dir}/classifiers").run().store
    )
    eval_job = ClassifierEvaluation(
        eval_df, classifier_store, f"{out_dir}/evaluation"
    ).run()
    counts_df = eval_job.batches.read_latest().select(
        "model", "batch_id", *metrics.CONFUSION_CELLS
    )
    training_stats = dict(classifier_store.latest().saves)

    if start := centroids.latest(KMEANS).saves.get(KMEANS):
        job = ClusterTraining(
            train_df, f"{out_dir}/clusters", _NO_SNAPSHOTS, start_from=centroids
        )
        cluster_store = job.run().store
        points_df = (
            ClusterAnalysis(eval_df, cluster_store, f"{out_dir}/analysis")
            .run()
            .points()
        )
        scored_df = filter_labelled(points_df).selectExpr(
            "*", f"'{KMEANS}' AS model", f"cluster * {POSITIVE} AS prediction"
        )
        counts_df = counts_df.unionByName(
            metrics.confusion_counts(scored_df, "model", "batch_id")
        )
        end = cluster_store.latest().saves[KMEANS]
        training_stats[KMEANS] = end.advanced(
            [-start.rows_0, -start.rows_1], -start.batches_seen
        )

    stats_df = saves_to_df(
        spark, training_stats.values() if NAIVE_BAYES in training_stats else []
    )
    return (
        with_running_totals(counts_df, [], "model")
        .join(stats_df, "model")
        .selectExpr(
            "model",
            "batch_number",
            "rows_0 + rows_1 AS trained",
            "batches_seen AS files_learned",
            f"{metrics.TOTAL} AS tested",
            *metrics.CONFUSION_CELLS,
        )
    )
