"""Tests for model reloading: delayed initial saves, mid-epoch saves and long-running streams."""

from pathlib import Path

import pytest

from moodmill.operators import metrics
from moodmill.plans import evaluation, evaluation_sql
from moodmill.sources import models as model_sources
from moodmill.sources.models import Model, ModelStore, ModelTables
from moodmill.sources.tables import TWEET_SCHEMA, stream_parquet, stream_table
from moodmill.streaming.evaluation import ClassifierEvaluation, ClusterAnalysis
from moodmill.streaming.tweets import SentimentTrend, StemDictionary, TweetScoring
from tests.support import brute_force
from tests.support.dataset import write_parquet
from tests.support.streams import crash_and_resume, make_two_epoch_stream


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path / "store")


def assert_evaluated(job, awkward):
    running_cols = [f"running_{cell}" for cell in metrics.CONFUSION_CELLS]
    awkward.assert_gives(
        job.batches.read_latest().drop(*running_cols), evaluation_sql.FEED_METRICS
    )


def assert_analysed(job, awkward):
    keys = job.points().select("line_id", "piece", "record_key").collect()
    records = awkward.records("test")
    assert sorted(keys) == sorted(
        (r["line_id"], r["piece"], r["record_key"]) for r in records
    )
    total_count = sum(row.n for row in job.counts.read_latest().collect())
    assert total_count == len(brute_force.labelled(records))


def assert_trend(job, awkward):
    trend = job.trend.read_latest()
    awkward.assert_gives(
        trend.select(trend.columns[:5]), evaluation_sql.ROLLING_SENTIMENT
    )


PARAMETRIZE_JOBS = pytest.mark.parametrize(
    ("job_type", "table", "assert_complete", "state"),
    [
        (ClassifierEvaluation, "test_lines", assert_evaluated, "batches"),
        (ClusterAnalysis, "test_lines", assert_analysed, "counts"),
        (SentimentTrend, "test_tweets", assert_trend, "trend"),
    ],
)


@PARAMETRIZE_JOBS
def test_pending_rows_are_scored_after_model_is_saved_between_epochs(
    spark, awkward, tmp_path, store, job_type, table, assert_complete, state
):
    def save_models(epoch):
        names = ("sgd", "perceptron") if epoch else ("nb", "pa", "kmeans")
        store.adopt(ModelTables(spark, awkward.folder), *names)

    job = job_type(
        make_two_epoch_stream(spark, awkward, table, tmp_path), store, tmp_path / "out"
    )
    assert_complete(job.run(after_epoch=save_models), awkward)


@PARAMETRIZE_JOBS
def test_pending_rows_survive_restarts_and_crash(
    spark, awkward, tmp_path, store, job_type, table, assert_complete, state
):
    def make_job():
        return job_type(
            stream_table(spark, awkward.folder, table), store, tmp_path / "out"
        )

    make_job().run()
    store.adopt(ModelTables(spark, awkward.folder))
    assert_complete(crash_and_resume(make_job, f"{state}/version=1"), awkward)


def test_model_saved_mid_epoch_scores_subsequent_batches(
    spark, awkward, tmp_path, store, monkeypatch
):
    def make_constant_models(intercept):
        return [Model.untrained("pa").advanced([1, 1], intercept=intercept)]

    class EvaluationWithModelUpdate(ClassifierEvaluation):
        def _score(self, records, models):
            if not row_counts:
                store.save(make_constant_models(1.0))
            row_counts.append(records.count())
            return super()._score(records, models)

    row_counts = []
    load_calls = []
    original_load = model_sources._load
    monkeypatch.setattr(
        model_sources,
        "_load",
        lambda *args: load_calls.append(1) or original_load(*args),
    )
    store.save(make_constant_models(-1.0))
    lines = stream_table(spark, awkward.folder, "test_lines")
    job = EvaluationWithModelUpdate(lines, store, tmp_path / "out", names=["pa"]).run()

    first, *later = job.scored.read_all().orderBy("batch_id").collect()
    assert (first.save_id, first.n04 + first.n44) == (0, 0)
    assert {(row.save_id, row.n00 + row.n40) for row in later} == {(1, 0)}
    assert (
        sum(row_counts) == len(brute_force.labelled(awkward.records("test")))
        and len(load_calls) == 2
    )


def test_scoring_does_not_leak_broadcast_files(spark, awkward, tmp_path):
    def list_temp_files():
        return set(Path(spark.sparkContext._temp_dir).iterdir())

    evaluation.nb_predict(spark, awkward.folder).collect()
    before = list_temp_files()
    evaluation.nb_predict(spark, awkward.folder).collect()
    tweets = make_two_epoch_stream(spark, awkward, "test_tweets", tmp_path)
    TweetScoring(tweets, ModelTables(spark, awkward.folder), tmp_path / "out").run()
    assert list_temp_files() <= before


def test_dictionary_writes_only_deltas_between_compactions(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for index, letter in enumerate("bcdfghjklmn"):
        tweet = (index, index, 4, f"always word{letter}")
        write_parquet(tmp_path / "in" / f"{index}.parquet", "train_tweets", [tweet])
    job = StemDictionary(
        stream_parquet(spark, tmp_path / "in", TWEET_SCHEMA, 1), tmp_path / "out"
    )
    job.merge_width = 3
    entries = {row.token: row[3:] for row in job.run().dictionary().collect()}
    assert len(entries) == 12 and (entries["always"], entries["wordd"]) == (
        (11, 0, 10),
        (1, 2, 2),
    )
    version_counts = (
        spark.read.parquet(str(job.changes.folder)).groupBy("version").count().collect()
    )
    assert [count for _, count in sorted(version_counts)] == [
        2,
        2,
        4,
        2,
        2,
        4,
        2,
        2,
        10,
        2,
        2,
    ]
