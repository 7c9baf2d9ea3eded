"""Tests for the learners' Python worker memory usage and the data they collect to the driver."""

import tracemalloc
from itertools import islice, product
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pytest

from moodmill.functions.sparse import FeatureMatrix, SparseRows
from moodmill.functions.terms import DEFAULT_TERM_CONFIG
from moodmill.operators import kmeans, staging
from moodmill.operators.features import with_vectors
from moodmill.plans import end_to_end
from moodmill.sources import models as model_sources
from moodmill.sources.models import Model, ModelStore
from moodmill.sources.storage import ManagedFolder
from moodmill.sources.tables import read_tweets
from tests.support import brute_force
from tests.support.dataset import collect_rows, make_vectorized_tweets_df


def measure_peak_memory_mb(action) -> float:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_worker_memory_is_bounded_for_large_vocabulary():
    def hash_new_words():
        for letters in islice(product(ascii_lowercase, repeat=4), 120_000):
            DEFAULT_TERM_CONFIG.feature("".join(letters) + "ks")

    assert measure_peak_memory_mb(hash_new_words) < 20


def test_evaluate_while_training_does_not_reload_weights(spark, awkward):
    with patch.object(model_sources, "_load", wraps=model_sources._load) as load_spy:
        assert end_to_end.evaluate_while_training(spark, awkward.folder).count() > 0
    assert [save for call in load_spy.call_args_list for save in call.args[0]] == []


def test_store_caches_only_committed_saves_and_sees_external_writes(spark, tmp_path):
    def make_models(weight):
        return [Model("pa", weights=FeatureMatrix(np.array([7]), np.array([[weight]])))]

    def get_current_state(source):
        model = source.current("pa")["pa"]
        return model.save_id, model.weights.values.item()

    def failing_rename(*_):
        assert get_current_state(store) == (0, 1.0)
        raise OSError("simulated crash")

    store = ModelStore(spark, tmp_path).remember_saves()
    other_store = ModelStore(spark, tmp_path)
    store.save(make_models(1.0))
    with patch.object(ManagedFolder, "rename", failing_rename), pytest.raises(OSError):
        store.save(make_models(2.0))
    assert get_current_state(store) == get_current_state(other_store) == (0, 1.0)
    other_store.save(make_models(3.0))
    assert get_current_state(store) == (1, 3.0)


def test_full_batch_matrix_products_use_bounded_memory():
    entries = np.arange(500_000)
    features = np.arange(1_000)
    rows = SparseRows(
        10_000, entries // 50, entries % 1_000, np.ones(len(entries)), features
    )
    directions = FeatureMatrix(features, np.ones((1_000, 1)) * np.arange(5))
    results = []
    assert (
        measure_peak_memory_mb(
            lambda: results.append(rows.weighted_sums(rows.dot(directions)))
        )
        < 12
    )
    assert (results[0].values == 500 * 50 * np.arange(5)).all()


def test_sum_blocks_limits_arrow_batch_size(spark):
    vector_expr = "named_struct('features', sequence(0, 19), 'weights', array_repeat(1D, 20)) AS vector"
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    oversized_batches = spark.sparkContext.accumulator(0)
    map_in_arrow = type(spark.range(0)).mapInArrow

    def track_oversized(batch):
        oversized_batches.add(batch.nbytes > 10e6)
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_oversized, batches)), schema
        )

    def count_rows(block, _):
        return staging.Sums(
            FeatureMatrix.zeros(1), {"rows": np.array([block.vectors.count])}
        )

    with staging.staged(
        spark.range(0, 100_000, 1, 1).selectExpr(vector_expr)
    ) as vectors:
        with patch.object(type(spark.range(0)), "mapInArrow", map_in_arrow_spy):
            assert vectors.sum_blocks(count_rows, None, 1).totals["rows"].tolist() == [
                100_000
            ]
    assert oversized_batches.value == 0 and spark.conf.get(conf_key) == original_value


def test_merge_sums_uses_bounded_memory_for_many_blocks():
    def generate_partial_sums():
        for index in range(600):
            features = np.arange(5_000) + 2_500 * (2 - index % 3)
            yield staging.Sums(
                FeatureMatrix(features, np.ones((5_000, 6))), {"rows": np.ones(2)}
            )

    results = []
    assert (
        measure_peak_memory_mb(
            lambda: results.extend(staging._merge_sums(generate_partial_sums()))
        )
        < 20
    )
    [sums] = results
    assert sums.by_feature.features.tolist() == list(range(10_000))
    assert (sums.by_feature.values.T == np.repeat([200, 400, 400, 200], 2_500)).all()
    assert sums.totals["rows"].tolist() == [600, 600]


def test_batch_is_vectorized_and_packed_in_single_map_in_arrow(spark, awkward, capsys):
    tweets = read_tweets(spark, awkward.folder, "train_tweets")
    tweets = tweets.selectExpr("tweet_id", "0L AS batch_id", "tweet")
    with staging.staged_batches(
        tweets, "tweet_id", group_rows=16, one_pass=True
    ) as batches:
        [(_, batch)] = batches
        batch._blocks.explain()
        actual = {row["tweet_id"]: row["vector"] for row in collect_rows(batch.rows())}
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert actual == {
        row["tweet_id"]: row["vector"] for row in collect_rows(with_vectors(tweets))
    }


# Vectors along an arc, so k-means needs several passes to converge. Each also has a unique feature.
ARC_ROWS = [
    {"vector": {0: float(np.cos(angle)), 1: float(np.sin(angle)), feature: 0.01}}
    for feature, angle in enumerate(np.linspace(0, np.pi / 2, 2_000), 2)
]


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record every Arrow table collected to the driver during the test."""
    tables, df_class = [], type(spark.range(0))
    to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        tables.append(to_arrow(df))
        return tables[-1]

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return tables


def assert_centres(model, expected):
    for values, centre in zip(model.weights.values.T, expected, strict=True):
        actual = {
            feature: value
            for feature, value in zip(model.weights.features, values)
            if value
        }
        assert actual == pytest.approx(
            {feature: value for feature, value in centre.items() if value}
        )


def test_random_restarts_collect_only_reassignment_deltas(spark, fetched):
    with staging.staged(
        make_vectorized_tweets_df(spark, ARC_ROWS).repartition(4), "tweet_id"
    ) as vectors:
        fit = kmeans.fit_with_restarts(vectors, starts=10)
        assignments = kmeans.assign_by_split(
            vectors.rows(), fit.split, fit.model.weights
        ).collect()
    full_sums_bytes = len(ARC_ROWS) * 11 * 8
    assert (
        len(fetched) > 3
        and sum(table.nbytes for table in fetched) < 2 * full_sums_bytes
    )
    clusters = [
        [ARC_ROWS[row.tweet_id] for row in assignments if row.cluster == cluster]
        for cluster in (0, 1)
    ]
    assert_centres(fit.model, map(brute_force.mean, clusters))


def test_refit_collects_each_feature_once_then_only_deltas(spark, fetched, monkeypatch):
    monkeypatch.setattr(staging, "_MOST_UNSHUFFLED_BYTES", 0)
    initial = Model(
        "kmeans", weights=FeatureMatrix(np.array([0, 1]), np.array([[1, 1], [0, 0.1]]))
    )
    with staging.staged(
        make_vectorized_tweets_df(spark, ARC_ROWS * 2).repartition(4)
    ) as vectors:
        model, passes = kmeans.refit(vectors, initial)
    assert passes > 5 and sum(map(len, fetched)) < 1.6 * len(ARC_ROWS)
    centres = [{0: 1.0}, {0: 1.0, 1: 0.1}]
    for _ in range(passes):
        centres, counts = brute_force.kmeans_step(ARC_ROWS * 2, centres, [0, 0])
    assert [model.rows_0, model.rows_1] == counts
    assert_centres(model, centres)
