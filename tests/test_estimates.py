"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from collections import defaultdict

import numpy as np
import pytest

from moodmill.operators import metrics
from moodmill.plans import evaluation, shared_sql, text
from tests.support import brute_force
from tests.support.dataset import collect_rows


@pytest.fixture(params=["awkward", "sample"])
def dataset(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(actual, scored_rows):
    groups = defaultdict(list)
    for row in scored_rows:
        groups[row["model"], row["sentiment"]].append(row["score"])
    assert len(actual) == len(groups) * len(metrics.PERCENTILES)
    for row in actual:
        scores = np.array(groups[row["model"], row["sentiment"]])
        assert row["tweets"] == len(scores)
        assert scores.min() - 1e-9 <= row["score"] <= scores.max() + 1e-9
        assert (
            np.sum(scores < row["score"] - 1e-9)
            <= (row["pct"] + 0.3) / 100 * len(scores) + 1
        )
        assert (
            np.sum(scores <= row["score"] + 1e-9)
            >= (row["pct"] - 0.3) / 100 * len(scores) - 1
        )


def test_score_quantiles(spark, dataset):
    scores_sql = shared_sql.build_query(
        shared_sql.vectorize_sql(
            shared_sql.tweets("test", shared_sql.LABELLED), "test"
        ),
        shared_sql.CURRENT_SAVES,
        shared_sql.scored("test"),
        "SELECT model, sentiment, score FROM scored",
    )
    actual = collect_rows(evaluation.approx_score_quantiles(spark, dataset.folder))
    assert_percentiles(actual, dataset.sql(scores_sql))


def test_quantiles_with_skewed_partitions_and_dominant_score(spark):
    scored = (
        spark.range(0, 200_000, numPartitions=70)
        .filter("id < 20000 OR id % 7 = 0")
        .selectExpr(
            "'nb' AS model", "0 AS sentiment", "IF(id % 3 = 0, 99, sqrt(id)) AS score"
        )
    )
    assert_percentiles(
        collect_rows(metrics.score_quantiles(scored)), collect_rows(scored)
    )


def test_vocabulary_growth(spark, dataset):
    term_rows = dataset.sql(
        shared_sql.build_query(
            shared_sql.vectorize_sql(shared_sql.tweets("train"), "train"),
            "SELECT batch_id, id, term, feature FROM train LEFT JOIN train_terms USING (id)",
        )
    )
    estimates = collect_rows(
        text.approx_vocabulary_growth(spark, dataset.folder).orderBy("batch_id")
    )
    seen = {"id": set(), "term": set(), "feature": set()}
    for row, (batch_id, batch) in zip(
        estimates, brute_force.group_by_batch(term_rows), strict=True
    ):
        for column, values in seen.items():
            values.update(
                term_row[column] for term_row in batch if term_row[column] is not None
            )
        assert (row["batch_id"], row["tweets"]) == (batch_id, len(seen["id"]))
        assert row["terms"] == pytest.approx(len(seen["term"]), rel=0.03)
        assert row["features"] == pytest.approx(len(seen["feature"]), rel=0.03)
