"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from moodmill import cli
from moodmill.plans import ingest_sql
from moodmill.sources.tables import table_path
from tests.support import brute_force
from tests.support.awkward_tables import make_envelope


def test_evaluate_uses_models_saved_by_train(spark, awkward, tmp_path, capsys):
    feeds = {
        name: table_path(awkward.folder, f"{name}_lines") for name in ("train", "test")
    }
    common_args = ["--models", str(tmp_path / "models"), "--batch-seconds", "15"]
    cli.main(["train", "--source", feeds["train"], *common_args])
    capsys.readouterr()
    output_args = ["--out", str(tmp_path / "out"), "--report-at", "2"]
    cli.main(["evaluate", "--source", feeds["test"], *common_args, *output_args])
    report = capsys.readouterr().out
    assert all(
        word in report for word in ("precision_0", "nb|", "sgd|", "perceptron|", "pa|")
    )


def test_analyse_clusters_uses_centres_saved_by_train_clusters(
    spark, awkward, tmp_path, capsys
):
    feed = table_path(awkward.folder, "train_lines")
    common_args = ["--source", feed, "--models", str(tmp_path / "models")]
    cli.main(
        [
            "train-clusters",
            *common_args,
            "--snapshot-every",
            "1",
            "--thresholds",
            "9",
            "9",
        ]
    )
    assert "true|" in capsys.readouterr().out
    cli.main(["analyse-clusters", *common_args, "--out", str(tmp_path / "out")])
    assert "running_n" in capsys.readouterr().out
    points = spark.read.parquet(str(tmp_path / "out" / "points"))
    assert points.count() == len(awkward.records("train"))


def test_ingest_files_flattens_text_files(spark, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "made-up.txt").write_text(make_envelope((4, "fine day")))
    cli.main(
        [
            "ingest-files",
            "--source",
            str(tmp_path / "files"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert "fine day" in capsys.readouterr().out


def test_run_writes_result_alongside_job_tables(spark, awkward, tmp_path):
    cli.main(
        ["run", "quarantine_rejects", "--data", awkward.folder, "--out", str(tmp_path)]
    )
    result = spark.read.parquet(str(tmp_path / "result" / "version=0"))
    awkward.assert_gives(result, ingest_sql.FEED_REJECTS)
    assert "raw" in spark.read.parquet(str(tmp_path / "quarantine")).columns


def test_run_scores_with_previously_trained_model(spark, awkward, tmp_path):
    models_dir = str(tmp_path / "models")
    out_dir = str(tmp_path / "out")
    cli.main(["run", "nb_train", "--data", awkward.folder, "--out", models_dir])
    cli.main(
        [
            "run",
            "compare_models",
            "--data",
            awkward.folder,
            "--models",
            models_dir,
            "--out",
            out_dir,
        ]
    )
    rows = spark.read.parquet(f"{out_dir}/result").collect()
    train_rows, test_rows = (
        brute_force.labelled(awkward.tweets(name)) for name in ("train", "test")
    )
    expected_correct = len(test_rows) * brute_force.naive_bayes_accuracy(
        train_rows, test_rows
    )
    assert sum(row.tweets * row.accuracy for row in rows) == pytest.approx(
        expected_correct
    )


def test_unknown_job_exits_and_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", "anywhere"])
    assert "nb_holdout_report" in capsys.readouterr().err
