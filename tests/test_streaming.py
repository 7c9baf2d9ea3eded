"""Test that multi-epoch streams match batch results despite late data, duplicates and crashes."""

import time

import numpy as np
import pytest

from moodmill.domain import CLASSIFIERS, LINEAR_MODELS
from moodmill.operators import frequent_terms, metrics, model_views, naive_bayes
from moodmill.plans import (
    clustering,
    end_to_end,
    evaluation_sql,
    ingest_sql,
    shared_sql,
    text,
    text_sql,
    training,
    training_sql,
)
from moodmill.sources.lines import read_socket_lines, text_file_lines
from moodmill.sources.models import Model, ModelStore, ModelTables
from moodmill.sources.tables import stream_table
from moodmill.streaming.background import background
from moodmill.streaming.evaluation import ClassifierEvaluation, ClusterAnalysis
from moodmill.streaming.landing import LineReceiver, TextFileIngest, TweetIngest
from moodmill.streaming.progress import Progress
from moodmill.streaming.training import (
    ClassifierTraining,
    ClusterTraining,
    NaiveBayesTraining,
)
from moodmill.streaming.tweets import (
    FrequentTerms,
    SentimentTrend,
    StemDictionary,
    TweetScoring,
    VectorIngest,
)
from tests.support import brute_force
from tests.support.awkward_tables import make_envelope
from tests.support.dataset import assert_same_rows, collect_rows
from tests.support.streams import (
    crash_and_resume,
    make_two_epoch_stream,
    replay_last_epoch,
)


@pytest.fixture
def models(spark, awkward):
    return ModelTables(spark, awkward.folder)


@pytest.fixture
def halves(spark, awkward, tmp_path):
    return lambda table: make_two_epoch_stream(spark, awkward, table, tmp_path)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def get_column_by_feature(rows, column):
    return {row["feature"]: row[column] for row in rows}


def record_key(row):
    return row["line_id"], row["piece"], row["record_key"]


def assert_class_totals(rows, records):
    features = [-1, *brute_force.sum_vectors(records)]
    for label in (0, 4):
        class_rows = [row for row in records if row["sentiment"] == label]
        totals = (
            dict.fromkeys(features, 0)
            | brute_force.sum_vectors(class_rows)
            | {-1: len(class_rows)}
        )
        assert get_column_by_feature(rows, f"nb_{label}") == pytest.approx(totals)


def assert_centres_match_records(rows, records):
    """Assert that size-weighted centroids and cluster sizes sum to the records' totals."""
    totals = {
        r["feature"]: r["rows_0"] * r["centre_0"] + r["rows_1"] * r["centre_1"]
        for r in rows
    }
    assert totals == pytest.approx(brute_force.sum_vectors(records))
    assert rows[0]["rows_0"] + rows[0]["rows_1"] == len(records)


def test_both_feeds_are_ingested_exactly_once(awkward, halves, out):
    feeds = {"train": halves("train_lines"), "test": halves("test_lines")}
    job = replay_last_epoch(lambda: TweetIngest(feeds, out))
    awkward.assert_gives(job.tweets.read_all(), ingest_sql.LANDED_TWEETS)
    rejects = job.quarantine.read_all().filter("feed = 'train'")
    awkward.assert_gives(rejects.drop("feed", "raw"), ingest_sql.FEED_REJECTS)
    assert {"keepalive", '{"text":"lonely"}'} < {row.raw for row in rejects.collect()}
    assert list(out.glob("tweets/version=1/feed=test/batch_id=*/*.parquet"))


def test_classifier_training_resumes_mid_epoch(awkward, halves, out):
    lines = halves("train_lines")
    records = brute_force.labelled(awkward.records("train"))
    job = crash_and_resume(lambda: ClassifierTraining(lines, out), "out/version=5")
    stored = job.store.latest()
    assert_class_totals(
        collect_rows(model_views.classifiers_by_feature(stored, CLASSIFIERS)), records
    )
    assert len(job.store.table.versions()) == 8
    for save in stored.saves.values():
        assert [save.rows_0, save.rows_1] == brute_force.count_by_class(records)
        assert save.batches_seen == len(brute_force.group_by_batch(records)) == 4


def test_15s_batches_yield_exact_nb_totals_and_accurate_linear_models(spark, sample):
    records = brute_force.labelled(sample.records("train", seconds=15))
    rows = collect_rows(training.train_classifiers_stream_15s(spark, sample.folder))
    assert_class_totals(rows, records)
    assert {row["batches_seen"] for row in rows} == {
        len(brute_force.group_by_batch(records))
    }
    min_accuracy = brute_force.naive_bayes_accuracy(records, records) - 0.2
    assert all(
        brute_force.accuracy(records, get_column_by_feature(rows, name)) > min_accuracy
        for name in LINEAR_MODELS
    )


def test_naive_bayes_resumes_without_double_counting(awkward, halves, models, out):
    lines = halves("train_lines")
    job = replay_last_epoch(lambda: NaiveBayesTraining(lines, out, start_from=models))
    totals = naive_bayes.stored_totals(job.store.latest()).drop("all_tweets")
    awkward.assert_gives(totals, training_sql.INCREMENTAL_TOTALS)


def test_linear_training_resumes_from_saved_models(spark, sample):
    records = brute_force.labelled(sample.records("train"))
    seen_features = brute_force.sum_vectors(records).keys()
    actual = collect_rows(training.resume_linear_stream(spark, sample.folder))
    for name in LINEAR_MODELS:
        save = sample.current_save(name)
        rows = [row for row in actual if row["model"] == name]
        before, after = save["slots"][0] | {
            -1: save["intercept"]
        }, get_column_by_feature(rows, "weight")
        assert after.keys() == before.keys() | seen_features
        assert (
            rows[0]["rows_0"] == save["rows_0"] + brute_force.count_by_class(records)[0]
        )
        assert rows[0]["batches_seen"] == save["batches_seen"] + len(
            brute_force.group_by_batch(records)
        )
        assert brute_force.accuracy(records, after) > brute_force.accuracy(
            records, before
        )
        decay_factors = [
            after[f] / before[f]
            for f in before.keys() - seen_features - {-1}
            if before[f]
        ]
        assert decay_factors == pytest.approx([decay_factors[0]] * len(decay_factors))
        assert 0 < decay_factors[0] < 1 if name == "sgd" else decay_factors[0] == 1


def test_cluster_training_restores_snapshot_on_resume(awkward, halves, out):
    lines = halves("train_lines")
    records = awkward.records("train")
    job = crash_and_resume(
        lambda: ClusterTraining(lines, out, snapshot_every=2), "out/version=3"
    )
    stored = job.store.latest()
    assert_centres_match_records(
        collect_rows(model_views.centres_by_feature(stored)), records
    )
    assert (
        stored.saves["kmeans"].batches_seen
        == len(brute_force.group_by_batch(records))
        == 5
    )
    assert [drift["batch_number"] for drift in stored.progress["drifts"]] == [4]
    assert not job.finished


def test_cluster_training_reports_latest_saved_model(spark, awkward):
    rows = collect_rows(clustering.train_clusters_stream(spark, awkward.folder))
    assert_centres_match_records(rows, awkward.records("train"))
    assert {(row["batches_seen"], row["converged"]) for row in rows} == {(5, False)}
    records = awkward.records("train")
    centroids = [
        get_column_by_feature(rows, f"centre_{cluster_id}") for cluster_id in (0, 1)
    ]
    distances_to_centroids = [
        brute_force.squared_distances(records, centroid) for centroid in centroids
    ]
    distances_to_mean = brute_force.squared_distances(
        records, brute_force.mean(records)
    )
    assert np.minimum(*distances_to_centroids).mean() <= distances_to_mean.mean()


def test_live_cluster_training_stops_on_convergence_and_does_not_resume(
    spark, halves, out
):
    lines = halves("train_lines")
    for _ in range(2):
        job = ClusterTraining(lines, out, snapshot_every=1, thresholds=(9, 9)).run(
            live=True
        )
        assert job.finished and not spark.streams.active
        assert job.store.table.versions() == [0, 1]


def test_converged_stream_waits_for_final_callback(spark, halves, out):
    def slow_callback(epoch):
        time.sleep(1)
        callback_results.append(spark.range(epoch + 1).count())

    callback_results = []
    job = ClusterTraining(
        halves("train_lines"), out, snapshot_every=1, thresholds=(9, 9)
    )
    assert job.run(after_epoch=slow_callback).finished and callback_results[:1] == [1]


def test_evaluation_handles_late_data_and_reports_at_configured_batch(
    awkward, halves, models, out
):
    lines = halves("test_lines")
    job = crash_and_resume(
        lambda: ClassifierEvaluation(lines, models, out, report_at=3),
        "batches/version=1",
    )
    running_cols = [f"running_{cell}" for cell in metrics.CONFUSION_CELLS]
    awkward.assert_gives(
        job.batches.read_latest().drop(*running_cols), evaluation_sql.FEED_METRICS
    )
    sum_exprs = ", ".join(
        f"sum({cell})::BIGINT AS {cell}" for cell in metrics.CONFUSION_CELLS
    )
    awkward.assert_gives(
        job.report.read_latest().select("model", *metrics.CONFUSION_CELLS),
        f"""SELECT model, {sum_exprs} FROM ({evaluation_sql.FEED_METRICS})
            WHERE batch_number <= 3 GROUP BY model""",
    )


def test_scoring_loads_model_saved_mid_stream(spark, halves, tmp_path, out):
    store = ModelStore(spark, tmp_path / "store")

    class ScoringWithModelUpdate(TweetScoring):
        def process(self, rows, epoch):
            super().process(rows, epoch)
            store.save([Model.untrained("pa").advanced([1, 1], intercept=1.0)])

    job = ScoringWithModelUpdate(halves("test_tweets"), store, out).run()
    by_epoch = [
        {row.pa for row in job.predictions.read([epoch]).collect()} for epoch in (0, 1)
    ]
    assert by_epoch == [{None}, {4}]


def test_late_records_trigger_full_batch_reprojection(awkward, halves, models, out):
    lines = halves("test_lines")
    records = awkward.records("test")
    job = crash_and_resume(
        lambda: ClusterAnalysis(lines, models, out), "counts/version=1"
    )
    actual = collect_rows(job.points())
    points = {record_key(row): row for row in actual}
    assert len(actual) == len(records)
    for _, batch in brute_force.group_by_batch(records):
        batch_points = [points[record_key(row)] for row in batch]
        brute_force.assert_leading_projection(
            batch, [(row["pc1"], row["pc2"]) for row in batch_points]
        )
    final_counts = [
        r
        for r in collect_rows(job.counts.read_latest())
        if r["batch_id"] == batch_points[0]["batch_id"]
    ]
    centroids = awkward.current_save("kmeans")["slots"]
    for cluster_id, members in enumerate(brute_force.split(records, centroids)):
        assert {points[record_key(row)]["cluster"] for row in members} == {cluster_id}
        running_counts = {
            row["sentiment"]: row["running_n"]
            for row in final_counts
            if row["cluster"] == cluster_id
        }
        assert [running_counts[0], running_counts[4]] == brute_force.count_by_class(
            members
        )


def test_end_to_end_classification_report_matches_stored_models(spark, awkward, out):
    train_rows, test_rows = (
        brute_force.labelled(awkward.records(feed)) for feed in ("train", "test")
    )
    report = collect_rows(end_to_end.train_then_evaluate(spark, awkward.folder, out))
    stored = ModelStore(spark, out / "models").latest()
    weights = collect_rows(model_views.classifiers_by_feature(stored, LINEAR_MODELS))
    expected = {
        name: brute_force.accuracy(test_rows, get_column_by_feature(weights, name))
        for name in LINEAR_MODELS
    }
    expected["nb"] = brute_force.naive_bayes_accuracy(train_rows, test_rows)
    assert {row["model"]: row["accuracy"] for row in report} == pytest.approx(expected)
    assert {(row["trained"], row["tested"]) for row in report} == {
        (len(train_rows), len(test_rows))
    }


def test_evaluation_during_training_scores_all_records_with_complete_saves(
    spark, awkward, out
):
    batches = dict(
        brute_force.group_by_batch(brute_force.labelled(awkward.records("test")))
    )
    rows = collect_rows(end_to_end.evaluate_while_training(spark, awkward.folder, out))
    assert len(rows) == len(CLASSIFIERS) * len(batches)
    table = ModelStore(spark, out / "models").table
    for row in (row for row in rows if row["model"] == "sgd"):
        [save] = [
            save
            for save in table.notes(row["save_id"])["saves"]
            if save["model"] == "sgd"
        ]
        weights = get_column_by_feature(
            collect_rows(table.read([row["save_id"]]).filter("model = 'sgd'")), "weight"
        )
        assert row["batches_seen"] == save["batches_seen"] > 0
        model = weights | {-1: save["intercept"]}
        assert row["accuracy"] == brute_force.accuracy(batches[row["batch_id"]], model)


def test_predictions_are_written_exactly_once(awkward, halves, models, out):
    tweets = halves("test_tweets")
    job = crash_and_resume(
        lambda: TweetScoring(tweets, models, out), "predictions/version=1"
    )
    awkward.assert_gives(job.predictions.read_all(), evaluation_sql.PREDICTION_TABLE)


def test_training_on_vector_table_matches_training_on_text(spark, awkward, halves, out):
    tweets = halves("train_tweets")
    job = replay_last_epoch(lambda: VectorIngest(tweets, out))
    awkward.assert_gives(job.table.read_all(), text_sql.VECTOR_TABLE)
    store = ModelStore(spark, out / "model")
    naive_bayes.fit_and_save(job.vectors().filter("sentiment IN (0, 4)"), store)
    fitted = naive_bayes.log_probabilities(store.latest())
    awkward.assert_gives(fitted, training_sql.LOG_PROBABILITIES)


def test_stem_dictionary_does_not_double_count_on_replay(awkward, halves, out):
    tweets = halves("train_tweets")
    job = replay_last_epoch(lambda: StemDictionary(tweets, out))
    awkward.assert_gives(job.dictionary(), text_sql.STEM_DICTIONARY)


def test_sentiment_trend_includes_late_tweets(awkward, halves, models, out):
    tweets = halves("test_tweets")
    trend = replay_last_epoch(
        lambda: SentimentTrend(tweets, models, out)
    ).trend.read_latest()
    awkward.assert_gives(
        trend.select(trend.columns[:5]), evaluation_sql.ROLLING_SENTIMENT
    )


def test_frequent_terms_meet_error_bounds_with_fixed_size_summary(
    spark, sample, tmp_path, out
):
    exact_counts = sample.sql(
        shared_sql.build_query(
            shared_sql.vectorize_sql(
                shared_sql.tweets("train", shared_sql.LABELLED), "train"
            ),
            """SELECT sentiment, term, sum(occurrences)::INT AS uses,
                      (sum(uses) OVER (PARTITION BY sentiment))::INT AS total
               FROM train JOIN train_terms USING (id) GROUP BY sentiment, term""",
        )
    )
    tweets = make_two_epoch_stream(spark, sample, "train_tweets", tmp_path)
    job = replay_last_epoch(lambda: FrequentTerms(tweets, out))
    assert (
        job.summary.read_latest().count()
        == 2 * frequent_terms.MAX_COUNTERS
        < len(exact_counts)
    )
    for result in (
        job.terms(),
        text.approx_frequent_terms_stream(spark, sample.folder),
    ):
        estimates = {
            (row["sentiment"], row["term"]): row for row in collect_rows(result)
        }
        for row in exact_counts:
            if estimate := estimates.pop((row["sentiment"], row["term"]), None):
                assert (
                    row["uses"] >= 0.001 * row["total"]
                    and estimate["total"] == row["total"]
                )
                assert (
                    0 <= row["uses"] - estimate["occurrences"] <= 0.001 * row["total"]
                )
            else:
                assert row["uses"] < 0.002 * row["total"]
        assert not estimates


def test_text_file_ingest_reads_files_once_and_preserves_duplicates(
    spark, tmp_path, out
):
    # All input lines are synthetic, including the truncated one.
    folder = tmp_path / "files"
    folder.mkdir()
    contents = [
        f"{make_envelope((4, 'same'))}\r\n\n{{cut\n",
        "{\r" + make_envelope((4, "same"))[1:] + "\n",
    ]
    for index, content in enumerate(contents):
        (folder / f"{index}.txt").write_bytes(content.encode())
        job = TextFileIngest(text_file_lines(spark, folder), out).run()
    assert job.tweets.read_all().collect() == [("0", 4, "same")] * 2
    assert job.quarantine.read_all().collect() == [("", "bad_envelope", "{cut")]


def test_receiver_logs_replayable_source_exactly_once_across_restarts(
    spark, awkward, out
):
    source = stream_table(spark, awkward.folder, "train_lines").drop("line_id")
    for _ in range(2):
        receiver = LineReceiver(source, out / "receiver").run()
    logged = collect_rows(receiver.log.read_all())
    assert len({row["line_id"] for row in logged}) == len(logged)
    assert_same_rows(
        [{"payload": row["payload"]} for row in logged],
        awkward.sql("SELECT payload FROM train_lines"),
    )
    ingested = (
        TweetIngest({"live": receiver.lines()}, out / "landed").run().tweets.read_all()
    )
    assert {row.tweet for row in ingested.collect()} == {
        r["tweet"] for r in awkward.records("train")
    }


def test_receiver_appends_each_connection_with_unique_line_ids(spark, awkward, out):
    for feed in ("train_lines", "test_lines"):
        connection = stream_table(spark, awkward.folder, feed).drop("line_id")
        receiver = LineReceiver(connection, out, replayable=False).run()
    ids = [row.line_id for row in receiver.log.read_all().collect()]
    received = awkward.sql("FROM train_lines UNION ALL FROM test_lines")
    assert len(set(ids)) == len(ids) == len(received)


def test_socket_source_schema_matches_receiver_input(spark):
    socket_stream = read_socket_lines(spark)
    assert socket_stream.isStreaming
    assert socket_stream.dtypes == [("payload", "string"), ("received_at", "timestamp")]


def test_background_write_failure_stops_subsequent_writes(spark):
    written = []
    with pytest.raises(ZeroDivisionError), background(spark) as submit:
        for number in (1, 2, 0, 4):
            submit(lambda divisor: written.append(4 / divisor), number)
    assert written == [4, 2]


def test_progress_tracks_processed_batches_as_ranges():
    progress = Progress().after(0, 5, 9).after(1, 3).after(1, 4).after(1, 5)
    restored = Progress.restore(progress.notes())
    assert restored == progress and restored.batch_ranges == ((3, 5), (9, 9))
    assert np.flatnonzero([restored.is_new(n) for n in range(10)]).tolist() == [
        0,
        1,
        2,
        6,
        7,
        8,
    ]
    assert restored.covers(0, 9) and restored.covers(1, 5) and not restored.covers(1, 6)
