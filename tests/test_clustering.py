"""Tests for k-means and SVD projections against brute-force reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from moodmill.functions.sparse import FeatureMatrix
from moodmill.operators import convergence, kmeans, projection
from moodmill.operators.staging import staged
from moodmill.plans import clustering, clustering_sql, end_to_end
from moodmill.sources.models import Model, ModelStore, ModelTables
from moodmill.sources.tables import read_tweets
from tests.support import brute_force
from tests.support.dataset import (
    assert_same_rows,
    collect_rows,
    make_vectorized_tweets_df,
)


def make_vectors_df(spark, *vectors):
    return make_vectorized_tweets_df(spark, [{"vector": vector} for vector in vectors])


def compute_kmeans_history(dataset, rows):
    """Yield ``(batch_id, centres, counts)`` after each batch, starting from the stored centres."""
    save = dataset.current_save("kmeans")
    centres = save["slots"]
    counts = [save["rows_0"], save["rows_1"]]
    for batch_id, batch in brute_force.group_by_batch(rows):
        centres, counts = brute_force.kmeans_step(batch, centres, counts)
        yield batch_id, centres, counts


def assert_projected_by_batch(rows, points):
    points_by_id = {row["tweet_id"]: (row["pc1"], row["pc2"]) for row in points}
    assert len(points) == len(rows)
    for _, batch in brute_force.group_by_batch(rows):
        brute_force.assert_leading_projection(
            batch, [points_by_id[row["tweet_id"]] for row in batch]
        )


def test_centres_update_to_running_mean_and_empty_cluster_is_unchanged(spark):
    initial = Model(
        "kmeans", rows_0=2, rows_1=1, weights=FeatureMatrix(np.array([0, 1]), np.eye(2))
    )
    with staged(
        make_vectors_df(spark, {0: 0.8, 1: 0.6}, {0: 0.6, 1: 0.8}, {1: 1.0})
    ) as batch:
        updated = kmeans.learn_batch(batch, initial)
        distant_initial = replace(
            initial, rows_1=0, weights=initial.weights * np.array([1, 9])
        )
        distant_updated = kmeans.learn_batch(batch, distant_initial)
    assert updated.weights.values == pytest.approx(np.array([[14, 3], [3, 14]]) / 15)
    assert (updated.rows_0, updated.rows_1) == (3, 3)
    assert kmeans.compute_drift(initial.weights, updated.weights) == pytest.approx(
        [0.210819] * 2, abs=1e-6
    )
    assert (distant_updated.rows_1, distant_updated.weights.values[:, 1].tolist()) == (
        0,
        [0, 9],
    )


def test_minibatch_update_matches_brute_force(spark, awkward):
    *_, (_, centres, counts) = compute_kmeans_history(awkward, awkward.tweets("train"))
    actual = collect_rows(clustering.kmeans_update(spark, awkward.folder))
    assert_same_rows(actual, brute_force.build_centre_rows(centres, counts))


def test_refit_matches_brute_force(spark, sample):
    tweets, centres, passes = (
        sample.tweets("train"),
        sample.current_save("kmeans")["slots"],
        0,
    )
    drifts = [1, 1]
    while drifts[0] >= 0.0005 or drifts[1] >= 0.0009:
        updated, counts = brute_force.kmeans_step(tweets, centres, [0, 0])
        drifts, centres, passes = (
            list(map(brute_force.distance, centres, updated)),
            updated,
            passes + 1,
        )
    expected = [
        row | {"passes": passes}
        for row in brute_force.build_centre_rows(centres, counts)
    ]
    assert_same_rows(
        collect_rows(clustering.kmeans_refit(spark, sample.folder)), expected
    )


def test_drift_log_matches_brute_force(spark, awkward):
    snapshots = list(compute_kmeans_history(awkward, awkward.tweets("train")))[1::2]
    expected = [
        {"batch_number": 2 * snapshot_number, "batch_id": batch_id, "converged": False}
        | {
            f"drift_{cluster}": brute_force.distance(
                previous[cluster], centres[cluster]
            )
            for cluster in (0, 1)
        }
        | {f"rows_{cluster}": counts[cluster] for cluster in (0, 1)}
        for snapshot_number, (
            (_, previous, _),
            (batch_id, centres, counts),
        ) in enumerate(zip(snapshots, snapshots[1:]), 2)
    ]
    assert len(expected) == 2
    assert_same_rows(
        collect_rows(clustering.convergence_stop(spark, awkward.folder)), expected
    )


def test_converged_run_skips_later_batches_even_after_restart(spark, awkward, tmp_path):
    tweets = read_tweets(spark, awkward.folder, "train_tweets")
    store = ModelStore(spark, tmp_path)
    initial = ModelTables(spark, awkward.folder).current("kmeans")["kmeans"]
    for _ in range(2):
        convergence.train_until_converged(
            tweets, initial, convergence.StopRule(2, (9, 9)), store
        )
    run = convergence.ClusterRun.restore(store.latest())
    _, _, counts = list(compute_kmeans_history(awkward, awkward.tweets("train")))[3]
    assert store.table.versions() == [0]
    assert run.converged and run.batch_number == 4
    assert [run.model.rows_0, run.model.rows_1] == counts
    assert kmeans.compute_drift(run.snapshot.weights, run.model.weights).tolist() == [
        0,
        0,
    ]


def test_seeds_are_sampled_from_first_non_empty_batch(spark, awkward, tmp_path):
    batch_id, batch = brute_force.group_by_batch(awkward.tweets("train"))[0]
    vectors = {row["tweet_id"]: row["vector"] for row in batch}
    first, second = collect_rows(
        clustering.kmeans_init(spark, awkward.folder, tmp_path)
    )
    distance = brute_force.distance(
        vectors[first["tweet_id"]], vectors[second["tweet_id"]]
    )
    assert first["batch_id"] == second["batch_id"] == batch_id
    assert (first["dist2"], second["dist2"]) == (
        0,
        pytest.approx(distance**2),
    ) and distance > 0
    stored = ModelStore(spark, tmp_path).current("kmeans")["kmeans"]
    assert (stored.rows_0, stored.rows_1) == (0, 0)
    assert stored.weights.squared_norms == pytest.approx([1, 1])


def test_seeding_ignores_row_order_and_picks_distinct_vectors(spark):
    tweets = make_vectors_df(spark, *[{0: 0.6, 1: 0.8}] * 30, {2: 1.0}, {})
    seeds = kmeans.sample_seeds(tweets, 10)
    assert seeds == kmeans.sample_seeds(
        tweets.orderBy(-tweets.tweet_id).repartition(3), 10
    )
    assert {round(seed.dist2, 9) for seed in seeds} == {1, 2}


def test_identical_vectors_seed_both_centres_from_same_tweet(spark):
    [seed] = kmeans.sample_seeds(make_vectors_df(spark, *[{0: 0.6, 1: 0.8}] * 4))
    assert seed.tweets[0] == seed.tweets[1] and seed.dist2 == 0


def test_best_of_ten_converges_and_reports_distances_to_cluster_means(spark, sample):
    tweets = sample.tweets("train")
    actual = collect_rows(clustering.kmeans_best_of_ten(spark, sample.folder))
    assignments = {row["tweet_id"]: row for row in actual}
    labels = np.array([assignments[row["tweet_id"]]["cluster"] for row in tweets])
    means = [
        brute_force.mean([r for r, label in zip(tweets, labels) if label == cluster])
        for cluster in (0, 1)
    ]
    distances = [brute_force.squared_distances(tweets, centre) for centre in means]
    assigned_dist2 = np.choose(labels, distances)
    other_dist2 = np.choose(1 - labels, distances)
    assert len(assignments) == len(tweets) and set(labels) == {0, 1}
    assert [assignments[row["tweet_id"]]["dist2"] for row in tweets] == pytest.approx(
        assigned_dist2
    )
    assert np.mean(assigned_dist2 <= other_dist2) >= 0.99

    refit = collect_rows(clustering.kmeans_refit(spark, sample.folder))
    centres = [
        {row["feature"]: row[f"centre_{cluster}"] for row in refit}
        for cluster in (0, 1)
    ]
    refit_dist2 = np.minimum(
        *(brute_force.squared_distances(tweets, centre) for centre in centres)
    )
    assert assigned_dist2.sum() <= 1.01 * refit_dist2.sum()


def test_silhouette_matches_pairwise_definition(spark, awkward):
    clusters = brute_force.split(
        awkward.tweets("test"), awkward.current_save("kmeans")["slots"]
    )
    actual = collect_rows(clustering.cluster_quality(spark, awkward.folder))
    assert len(actual) == 2
    for row in actual:
        members, non_members = clusters[row["cluster"]], clusters[1 - row["cluster"]]
        a = [
            brute_force.squared_distances(members, t["vector"]).sum()
            / (len(members) - 1)
            for t in members
        ]
        b = [
            brute_force.squared_distances(non_members, t["vector"]).mean()
            for t in members
        ]
        assert row["silhouette"] == pytest.approx(
            np.mean(np.subtract(b, a) / np.maximum(a, b))
        )


def test_clustering_end_to_end_matches_brute_force(spark, awkward):
    *_, (_, centres, counts) = compute_kmeans_history(awkward, awkward.records("train"))
    expected = []
    for cluster, members in enumerate(
        brute_force.split(awkward.records("test"), centres)
    ):
        n0, n4 = brute_force.count_by_class(members)
        sizes = {
            "learned": counts[cluster],
            "assigned": len(members),
            "n0": n0,
            "n4": n4,
        }
        expected.append({"cluster": cluster, "majority": 4 * (n4 > n0)} | sizes)
    assert_same_rows(
        collect_rows(end_to_end.cluster_then_analyse(spark, awkward.folder)), expected
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        (
            [{0: 1.0}] * 3 + [{1: 1.0}] * 2 + [{2: 1.0}],
            [(1, 0)] * 3 + [(0, 1)] * 2 + [(0, 0)],
        ),
        ([{3: 0.6, 9: 0.8}] * 2 + [{}], [(1, 0), (1, 0), (0, 0)]),
        ([{}, {}], [(0, 0), (0, 0)]),
    ],
    ids=["rank 3", "rank 1", "rank 0"],
)
def test_projection_matches_known_values(spark, vectors, expected):
    with staged(make_vectors_df(spark, *vectors), "tweet_id") as tweets:
        points = projection.project(
            tweets.rows(), projection.fit_axes(tweets)
        ).collect()
    actual = [(point.pc1, point.pc2) for point in sorted(points)]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-9)


NEARLY_TIED_ROWS = [
    {"vector": {feature: 1 - feature / 1e4, feature + 1: 0.05}}
    for feature in range(300)
]


def test_fit_axes_converges_with_nearly_equal_singular_values(spark):
    with staged(
        make_vectorized_tweets_df(spark, NEARLY_TIED_ROWS), "tweet_id"
    ) as tweets:
        points = projection.project(
            tweets.rows(), projection.fit_axes(tweets)
        ).collect()
    brute_force.assert_leading_projection(
        NEARLY_TIED_ROWS, [(p.pc1, p.pc2) for p in sorted(points)]
    )


def test_fit_axes_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(projection, "_MOST_PASSES", 1)
    with staged(
        make_vectorized_tweets_df(spark, NEARLY_TIED_ROWS)
    ) as tweets, pytest.raises(ArithmeticError):
        projection.fit_axes(tweets)


def test_each_batch_is_projected_on_its_own_leading_axes(spark, sample):
    points = collect_rows(clustering.svd_project(spark, sample.folder))
    assert_projected_by_batch(sample.tweets("test"), points)


def test_distributed_projection_of_large_batches_matches_brute_force(spark, awkward):
    tweets = read_tweets(spark, awkward.folder, "test_tweets")
    points = projection.project_each_batch(tweets, "tweet_id", largest_local=5000)
    assert any("scratch" in path for path in points.inputFiles())
    assert_projected_by_batch(awkward.tweets("test"), collect_rows(points))


def test_points_include_sentiment_and_cluster(spark, awkward):
    tweets = awkward.tweets("test")
    points = clustering.cluster_points(spark, awkward.folder)
    assert_projected_by_batch(tweets, collect_rows(points))
    awkward.assert_gives(
        points.select("tweet_id", "sentiment", "cluster"),
        f"""SELECT tweet_id, sentiment, cluster
            FROM ({clustering_sql.NEAREST_CENTRES}) JOIN test_tweets USING (tweet_id)""",
    )


def test_shared_axes_are_stored_and_applied_to_all_batches(spark, awkward, tmp_path):
    tweets = awkward.tweets("test")
    points = collect_rows(clustering.svd_shared_axes(spark, awkward.folder, tmp_path))
    assert_projected_by_batch([row | {"batch_id": 0} for row in tweets], points)
    _, cluster_1_rows = brute_force.split(
        tweets, awkward.current_save("kmeans")["slots"]
    )
    assert {r["tweet_id"] for r in points if r["cluster"]} == {
        r["tweet_id"] for r in cluster_1_rows
    }

    axes = ModelStore(spark, tmp_path).current(clustering.AXES)[clustering.AXES].weights
    reprojected = projection.project(
        read_tweets(spark, awkward.folder, "test_tweets"), axes
    )
    assert_same_rows(
        collect_rows(reprojected.select("tweet_id", "pc1", "pc2")),
        [{name: row[name] for name in ("tweet_id", "pc1", "pc2")} for row in points],
    )
