"""Scalability tests for query plans, partition balance and large-input code paths."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodmill.functions.arrow import apply_arrow
from moodmill.functions.sparse import FeatureMatrix
from moodmill.functions.tokens import token_text
from moodmill.operators import backtests, scoring, staging
from moodmill.operators.ordering import with_row_number
from moodmill.plans import clustering, evaluation, experiments, ingest, text
from moodmill.sources.tables import read_tweets
from tests.support import brute_force
from tests.support.statements import STATEMENTS


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job) -> str:
        job(spark, awkward.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        text.stemmed_text,
        text.extract_terms,
        text.remove_stop_words,
        text.hashed_features,
        evaluation.linear_predict,
        clustering.cluster_assign,
    ],
)
def test_row_wise_jobs_use_one_scan_and_one_python_eval(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan and "PushedFilters: [IsNotNull(tweet)]" in plan
    assert plan.count("EvalPython") == plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "job", [evaluation.confident_errors, clustering.cluster_exemplars]
)
def test_top_k_jobs_apply_partial_limit_before_single_shuffle(plan_of, job):
    plan = plan_of(job)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == plan.count("EvalPython") == 1


@pytest.mark.parametrize(
    "job", [evaluation.compare_models, experiments.nb_holdout_report]
)
def test_label_filter_is_pushed_down(plan_of, job):
    plan = plan_of(job)
    assert "In(sentiment, [0,4])" in plan
    assert plan.count("Exchange") == plan.count("EvalPython") == 1


@pytest.mark.parametrize(
    "job", [evaluation.approx_score_quantiles, text.approx_vocabulary_growth]
)
def test_sketches_are_pre_aggregated_by_salt_key(plan_of, job):
    plan = plan_of(job)
    assert (
        "lane" in re.findall("Exchange.*", plan)[-1] and plan.count("EvalPython") == 1
    )


def test_unseen_feature_join_vectorizes_each_side_once(plan_of):
    plan = plan_of(text.unseen_feature_rate)
    assert (
        plan.count("EvalPython") == plan.count("FileScan") == 2
        and "BroadcastHashJoin" in plan
    )


def test_envelopes_are_parsed_once_in_jvm(plan_of):
    plan = plan_of(ingest.parse_envelopes)
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_row_numbers_are_contiguous_for_skewed_groups(spark):
    skewed_id_expr = "(id - 9000) * abs(id - 9000) AS id"
    df = spark.range(30_000).selectExpr("least(id % 9, 2) AS team", skewed_id_expr)
    numbered = with_row_number(df, "team", "id", "found")
    expected = F.expr("row_number() OVER (PARTITION BY team ORDER BY id)")
    assert (
        numbered.withColumn("expected", expected).filter("found = expected").count()
        == 30_000
    )


def test_skewed_batches_of_duplicates_are_staged_in_balanced_partitions(spark):
    tweets = spark.range(48_000).selectExpr(
        "id", "least(id % 12, 2) AS batch_id", "'hi' AS tweet"
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, 48)
    with staging.staged_batches(tweets) as batches:
        partition_sizes = [
            row["count"]
            for _, batch in batches
            for row in batch.rows().groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 48_000
        and max(partition_sizes) < 1.1 * 48_000 / num_partitions
    )


def test_shuffled_block_sums_match_reference(spark, sample, monkeypatch):
    monkeypatch.setattr(staging, "_MOST_UNSHUFFLED_VECTORS", 0)

    def sum_block(block, _):
        ones = np.ones((block.vectors.count, 1))
        return staging.Sums(
            block.vectors.weighted_sums(ones), {"rows": ones.sum(axis=0)}
        )

    with staging.staged(
        read_tweets(spark, sample.folder, "test_tweets").repartition(5)
    ) as vectors:
        sums = vectors.sum_blocks(sum_block, None, 1)
    tweets = sample.tweets("test")
    actual = dict(zip(sums.by_feature.features, sums.by_feature.values[:, 0]))
    assert actual == pytest.approx(brute_force.sum_vectors(tweets))
    assert sums.totals["rows"].tolist() == [len(tweets)]


def test_backtest_handles_more_saves_than_per_scan_limit(spark, awkward, monkeypatch):
    monkeypatch.setattr(scoring, "CLASSIFIERS_PER_SCAN", 3)
    job = evaluation.backtest_model_saves
    awkward.assert_gives(job(spark, awkward.folder), STATEMENTS[job])


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (evaluation.replay_model_reloads, lambda data: data.records("test")),
        (
            experiments.nb_learning_curve,
            lambda data: data.tweets("train") + data.tweets("test"),
        ),
        (experiments.nb_test_then_train, lambda data: data.tweets("train")),
    ],
)
def test_text_is_vectorized_once_regardless_of_model_count(
    spark, awkward, monkeypatch, job, inputs
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(texts):
        row_counter.add(len(texts))
        return texts

    monkeypatch.setattr(
        "moodmill.operators.features.token_text",
        lambda column: apply_arrow(count_rows, StringType(), token_text(column)),
    )
    monkeypatch.setattr(scoring, "CLASSIFIERS_PER_SCAN", 4)
    monkeypatch.setattr(backtests, "_ERAS_PER_JOB", 2)
    monkeypatch.setattr("moodmill.operators.experiments._SHARE_TWEETS", 20)
    awkward.assert_gives(job(spark, awkward.folder), STATEMENTS[job])
    assert row_counter.value == len(brute_force.labelled(inputs(awkward)))


def test_rejects_oversized_broadcast(spark):
    with pytest.raises(ValueError, match="one scan takes"):
        scoring.margins([scoring.Classifier(FeatureMatrix.zeros(1), 0.0)] * 33)
