"""Unsupervised sentiment analysis: k-means clustering (k=2) and 2D projections of tweets.

Jobs that need centroids load them from ``models``, falling back to the model tables in the data
directory. They return no rows if there is no complete k-means save.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.domain import KMEANS
from moodmill.functions.arrow import create_local_df
from moodmill.operators import (
    cluster_reports,
    convergence,
    kmeans,
    model_views,
    projection,
)
from moodmill.operators.features import with_vectors
from moodmill.operators.staging import staged
from moodmill.sources.models import (
    Model,
    ModelSource,
    ModelStore,
    ModelTables,
    resolve_model_source,
)
from moodmill.sources.storage import resolve_output_folder
from moodmill.sources.tables import read_tweets, stream_table
from moodmill.streaming.evaluation import ClusterAnalysis
from moodmill.streaming.training import ClusterTraining

AXES = "axes"
TOP_TERMS = 20
EXEMPLARS = 20


def _load_cluster_assignments(
    spark: SparkSession, data_dir: str, models: ModelSource | None
) -> DataFrame:
    tweets = read_tweets(spark, data_dir, "test_tweets")
    return kmeans.assign_to_current(
        tweets, resolve_model_source(spark, data_dir, models)
    )


def kmeans_init(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select two tweets from the first batch with k-means++ and save them as initial centroids."""
    tweets = read_tweets(spark, data_dir, "train_tweets", spread=False).drop(
        "sentiment"
    )
    first_batch = tweets.filter(
        F.col("batch_id") == tweets.agg(F.min("batch_id")).first()[0]
    )
    seeds = kmeans.sample_seeds(with_vectors(first_batch).drop("tweet"))
    ModelStore(spark, resolve_output_folder(spark, out_dir)).save(
        seed.model for seed in seeds
    )
    seed_rows = [
        {**tweet.asDict(), "cluster": cluster, "dist2": seed.dist2 if cluster else 0.0}
        for seed in seeds
        for cluster, tweet in enumerate(seed.tweets)
    ]
    return create_local_df(
        spark, seed_rows, "cluster INT, batch_id BIGINT, tweet_id BIGINT, dist2 DOUBLE"
    )


def kmeans_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Update the saved centroids on each training batch and save them if they changed."""
    source = resolve_model_source(spark, data_dir, models)
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    if model := source.current(KMEANS).get(KMEANS):
        tweets = read_tweets(spark, data_dir, "train_tweets", spread=False)
        updated_model = kmeans.learn_batches(tweets, model)
        if updated_model is model:
            current_centroids = model_views.centres_by_feature(source.latest(KMEANS))
            return current_centroids.filter("centre_0 != 0 OR centre_1 != 0")
        store.save([updated_model])
    return model_views.centres_by_feature(store.latest())


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroid drift between saves and check it against the convergence criteria."""
    tables = ModelTables(spark, data_dir)
    return convergence.drift_between_saves(
        tables.complete_saves(KMEANS), tables.weights()
    )


def convergence_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_every: int = 2,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Resume training from the saved centroids, stop at convergence and return the drift log."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    if (
        model := resolve_model_source(spark, data_dir, models)
        .current(KMEANS)
        .get(KMEANS)
    ):
        tweets = read_tweets(spark, data_dir, "train_tweets", spread=False)
        convergence.train_until_converged(
            tweets, model, convergence.StopRule(snapshot_every), store
        )
    return convergence.read_drift_log(spark, store.latest())


def kmeans_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Refit the saved centroids on the full training set until convergence and save the result."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    num_passes = 0
    if (
        model := resolve_model_source(spark, data_dir, models)
        .current(KMEANS)
        .get(KMEANS)
    ):
        with staged(read_tweets(spark, data_dir, "train_tweets")) as vectors:
            model, num_passes = kmeans.refit(vectors, model)
        store.save([model])
    return model_views.centres_by_feature(store.latest()).selectExpr(
        "*", f"{num_passes} AS passes"
    )


def kmeans_best_of_ten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit k-means from ten random starts, save the best fit and assign each training tweet."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    with staged(
        read_tweets(spark, data_dir, "train_tweets"), "tweet_id", lasting=True
    ) as vectors:
        best_fit = kmeans.fit_with_restarts(vectors, starts=10)
    store.save([best_fit.model] if best_fit.model.batches_seen else [])
    assignments = kmeans.assign_by_split(
        vectors.rows(), best_fit.split, best_fit.model.weights
    )
    return assignments.selectExpr("tweet_id", "cluster", "dist2")


def cluster_assign(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return each test tweet's nearest saved centroid and its squared distance to it."""
    return _load_cluster_assignments(spark, data_dir, models).selectExpr(
        "tweet_id", "cluster", "dist2"
    )


def cluster_contingency(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Build a sentiment-by-cluster contingency table with per-batch counts and running totals."""
    return cluster_reports.build_contingency_table(
        _load_cluster_assignments(spark, data_dir, models)
    )


def cluster_top_terms(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return the most distinctive terms for each cluster."""
    terms = cluster_reports.find_distinctive_terms(
        _load_cluster_assignments(spark, data_dir, models), TOP_TERMS
    )
    return terms.selectExpr("cluster", "place", "term", "tweets", "share_gap")


def cluster_exemplars(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return the raw tweets nearest to each centroid for manual review."""
    exemplars = cluster_reports.find_exemplars(
        _load_cluster_assignments(spark, data_dir, models), EXEMPLARS
    )
    return exemplars.selectExpr(
        "cluster", "place", "tweet_id", "sentiment", "dist2", "tweet"
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Compute each saved cluster's size, inertia, silhouette score and sentiment purity."""
    return cluster_reports.compute_cluster_metrics(
        _load_cluster_assignments(spark, data_dir, models)
    )


def svd_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each test tweet onto two SVD axes fitted to its own batch."""
    points = projection.project_each_batch(
        read_tweets(spark, data_dir, "test_tweets"), "tweet_id"
    )
    return points.selectExpr("tweet_id", "batch_id", "pc1", "pc2")


def cluster_points(
    spark: SparkSession, data_dir: str, *, models: ModelSource | None = None
) -> DataFrame:
    """Return each test tweet's label, cluster and per-batch 2D projection for plotting."""
    columns = ("tweet_id", "sentiment", "cluster")
    return projection.project_each_batch(
        _load_cluster_assignments(spark, data_dir, models), *columns
    )


def svd_shared_axes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Fit and save two SVD axes for all test tweets; return projections, labels and clusters."""
    tweets = read_tweets(spark, data_dir, "test_tweets")
    with staged(tweets, "tweet_id", "batch_id", "sentiment", lasting=True) as vectors:
        axes = projection.fit_axes(vectors)
    ModelStore(spark, resolve_output_folder(spark, out_dir)).save(
        [Model(AXES, weights=axes)]
    )
    assignments = kmeans.assign_to_current(
        vectors.rows(), resolve_model_source(spark, data_dir, models)
    )
    return projection.project(assignments, axes).drop("vector", "dist2")


def train_clusters_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two centroids on the raw feed, ignoring labels, and return the latest save."""
    lines = stream_table(spark, data_dir, "train_lines")
    job = ClusterTraining(lines, resolve_output_folder(spark, out_dir)).run()
    snapshot = job.store.latest()
    batches_seen = snapshot.save_of(KMEANS).batches_seen
    return model_views.centres_by_feature(snapshot).selectExpr(
        "*", f"{batches_seen}L AS batches_seen", f"{job.converged} AS converged"
    )


def resume_clusters_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Train on the raw feed from saved or newly seeded centroids and return the latest save.

    The result includes every feature of the initial save, even if it is now zero in both centroids.
    """
    source = resolve_model_source(spark, data_dir, models)
    zeroed_initial_weights = source.latest(KMEANS).weights.withColumn(
        "weight", F.lit(0.0)
    )
    lines = stream_table(spark, data_dir, "train_lines")
    job = ClusterTraining(
        lines, resolve_output_folder(spark, out_dir), start_from=source
    )
    snapshot = job.run().store.latest(KMEANS)
    snapshot = replace(
        snapshot, weights=snapshot.weights.unionByName(zeroed_initial_weights)
    )
    batches_seen = snapshot.save_of(KMEANS).batches_seen
    return model_views.centres_by_feature(snapshot).selectExpr(
        "*", "rows_0 + rows_1 AS total_rows", f"{batches_seen}L AS batches_seen"
    )


def analyse_clusters_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: ModelSource | None = None,
) -> DataFrame:
    """Return the cluster and per-batch 2D projection of each record in the raw test feed."""
    lines = stream_table(spark, data_dir, "test_lines")
    models = resolve_model_source(spark, data_dir, models)
    job = ClusterAnalysis(lines, models, resolve_output_folder(spark, out_dir))
    return job.run().points()
