"""Tests that chained jobs can reuse each other's inputs and saved outputs."""

import pytest

from moodmill.domain import CLASSIFIERS, LINEAR_MODELS
from moodmill.operators import model_views
from moodmill.plans import clustering, clustering_sql, end_to_end, evaluation_sql
from moodmill.sources.lines import text_file_lines
from moodmill.sources.models import Model, ModelStore, ModelTables
from moodmill.streaming.line_folders import train_and_score
from moodmill.streaming.training import ClassifierTraining
from tests.support import brute_force
from tests.support.awkward_tables import make_envelope
from tests.support.dataset import collect_rows
from tests.support.streams import crash_and_resume


def update_stored_centres(dataset, rows):
    save = dataset.current_save("kmeans")
    centres = save["slots"]
    counts = [save["rows_0"], save["rows_1"]]
    for _, batch in brute_force.group_by_batch(rows):
        centres, counts = brute_force.kmeans_step(batch, centres, counts)
    return centres, counts


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.txt").write_text("\n".join(lines))
    return str(folder)


def test_store_preserves_models_and_progress_of_other_trainers(spark, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.save([Model.untrained("kmeans")], {"batch_id": 7})
    store.save([Model.untrained("pa")])
    store.save([])
    stored = store.latest()
    assert {name: save.save_id for name, save in stored.saves.items()} == {
        "kmeans": 0,
        "pa": 1,
    }
    assert stored.progress == {"batch_id": 7} and store.table.versions() == [0, 1]
    store.save([Model.untrained("kmeans")])
    assert store.latest().progress == {}


def test_cluster_stream_resumes_from_initial_centres(spark, awkward, tmp_path):
    clustering.kmeans_init(spark, awkward.folder, tmp_path)
    seeds = collect_rows(
        model_views.centres_by_feature(ModelStore(spark, tmp_path).latest())
    )
    centres = [
        {row["feature"]: row[f"centre_{cluster}"] for row in seeds}
        for cluster in (0, 1)
    ]
    counts = [0, 0]
    for _, batch in brute_force.group_by_batch(awkward.records("train")):
        centres, counts = brute_force.kmeans_step(batch, centres, counts)
    row = clustering.train_clusters_stream(spark, awkward.folder, tmp_path).first()
    assert [row.rows_0, row.rows_1] == counts


def test_cluster_stream_resumes_from_stored_centres(spark, awkward):
    records = awkward.records("train")
    save = awkward.current_save("kmeans")
    centres, counts = update_stored_centres(awkward, records)
    rows = clustering.resume_clusters_stream(spark, awkward.folder).collect()
    features = {*save["slots"][0], *save["slots"][1], *brute_force.sum_vectors(records)}
    assert sorted(row.feature for row in rows) == sorted(features)
    batches_seen = save["batches_seen"] + len(brute_force.group_by_batch(records))
    for feature, *values in rows:
        coordinates = [centre.get(feature, 0) for centre in centres]
        assert values == pytest.approx(
            [*coordinates, *counts, sum(counts), batches_seen]
        )


def test_rescoring_returns_old_and_new_predictions(spark, awkward):
    actual = end_to_end.retrain_then_rescore(spark, awkward.folder).collect()
    rows = {(row.model, row.tweet_id): row for row in actual}
    train_tweets = awkward.tweets("train")
    test_tweets = awkward.tweets("test")
    assert len(actual) == len(rows) == 5 * len(test_tweets)
    for old in awkward.sql(evaluation_sql.PREDICTION_TABLE):
        assert all(
            rows[m, old["tweet_id"]].old_prediction == old[m] for m in CLASSIFIERS
        )
    for old in awkward.sql(clustering_sql.NEAREST_CENTRES):
        assert rows["kmeans", old["tweet_id"]].old_prediction == old["cluster"]

    labelled_train = brute_force.labelled(train_tweets)
    labelled_test = brute_force.labelled(test_tweets)
    correct = [
        rows["nb", row["tweet_id"]].prediction == row["sentiment"]
        for row in labelled_test
    ]
    assert sum(correct) / len(correct) == brute_force.naive_bayes_accuracy(
        labelled_train, labelled_test
    )
    for name in LINEAR_MODELS:
        model = brute_force.train_minibatch_model(labelled_train, name)
        scores = [
            brute_force.dot(row["vector"] | {-1: 1}, model) for row in test_tweets
        ]
        assert [
            rows[name, row["tweet_id"]].score for row in test_tweets
        ] == pytest.approx(scores)
    centres, _ = update_stored_centres(awkward, train_tweets)
    for cluster, members in enumerate(brute_force.split(test_tweets, centres)):
        assert all(
            rows["kmeans", row["tweet_id"]].prediction == cluster for row in members
        )


def test_training_from_text_files_processes_lines_exactly_once_across_restarts(
    spark, tmp_path
):
    # All lines are synthetic, including the truncated one.
    positive = make_envelope((4, "good"))
    negative = make_envelope((0, "bad"), (0, "worse"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    folder = write_files(
        tmp_path / "in", a=[positive] * 40 + ["{cut"], b=[negative, "", "{cut"], c=[]
    )

    def make_job():
        return ClassifierTraining(text_file_lines(session, folder), tmp_path / "out")

    crash_and_resume(make_job, "out/version=1")
    write_files(tmp_path / "in", d=[positive, "{cut"])
    job = make_job().run()
    saves = job.store.latest().saves.values()
    assert {(save.rows_0, save.rows_1, save.batches_seen) for save in saves} == {
        (2, 41, 3)
    }
    rejects = job.quarantine.read_all().select("batch_id", "line_id").collect()
    assert sorted(rejects) == [(0, 40), (1, 43), (2, 45)]


def test_all_four_streams_run_from_text_files(spark, awkward, tmp_path):
    lines = [make_envelope((4, "good"), (0, "bad")), make_envelope((2, "meh"))]
    train_dir = write_files(tmp_path / "training", a=lines[:1] * 3, b=lines[1:])
    eval_dir = write_files(tmp_path / "evaluation", a=lines[1:], b=lines, c=lines * 2)
    centres = ModelTables(spark, awkward.folder)
    rows = train_and_score(
        spark, train_dir, eval_dir, centres, tmp_path / "out"
    ).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(actual) == 10
    assert [actual["nb", 1], actual["nb", 2]] == [
        (6, 1, 2, 1, 0, 0, 1),
        (6, 1, 4, 2, 0, 0, 2),
    ]
    assert actual["kmeans", 2][:3] == (7, 2, 4)
