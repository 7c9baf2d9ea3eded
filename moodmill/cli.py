"""Command-line interface: one subcommand per streaming job, and ``run`` for built-in batch jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import BATCH_SECONDS
from moodmill.operators.convergence import StopRule, read_drift_log
from moodmill.operators.metrics import REPORT_AT_BATCH
from moodmill.plans import (
    clustering,
    end_to_end,
    evaluation,
    experiments,
    ingest,
    text,
    training,
)
from moodmill.session import build_session
from moodmill.sources import lines
from moodmill.sources.models import ModelStore, ModelTables
from moodmill.sources.storage import SharedPath
from moodmill.sources.tables import table_path
from moodmill.sources.versioned import VersionedTable, publish_result
from moodmill.streaming.evaluation import ClassifierEvaluation, ClusterAnalysis
from moodmill.streaming.job import StreamJob
from moodmill.streaming.landing import LineReceiver, TextFileIngest
from moodmill.streaming.training import ClassifierTraining, ClusterTraining

_MAX_COLUMN_WIDTH = 60


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs in ``moodmill.plans``, keyed by name."""
    return {
        name: job
        for module in (
            ingest,
            text,
            training,
            evaluation,
            experiments,
            clustering,
            end_to_end,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _receive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write lines from a TCP socket to a log for downstream jobs to consume."""
    socket_df = lines.read_socket_lines(spark, options.host, options.port)
    LineReceiver(socket_df, options.out, replayable=False).run(live=True)


def _ingest_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flatten a directory of text files, one message envelope per line, into a tweet table."""
    source_df = lines.text_file_lines(spark, options.source, options.files_per_trigger)
    job = TextFileIngest(source_df, options.out)
    _run_streaming_job(job, options, job.tweets.read_latest)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the four classifiers, saving them after every batch."""
    initial_models = _models(spark, options.start_from) if options.start_from else None
    job = ClassifierTraining(
        _read_feed(spark, options),
        options.models,
        options.batch_seconds,
        start_from=initial_models,
    )
    _run_streaming_job(job, options, lambda: job.store.latest().headers())


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate the current classifiers on a feed, with per-batch metrics and a final report."""
    feed_df = _read_feed(spark, options)
    models = _models(spark, options.models)
    job = ClassifierEvaluation(
        feed_df, models, options.out, options.report_at, options.batch_seconds
    )
    _run_streaming_job(
        job,
        options,
        lambda: _order_by_latest_batch(job.batches),
        job.report.read_latest,
    )


def _train_clusters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train two k-means centroids until they converge."""
    convergence_args = (options.snapshot_every, tuple(options.thresholds))
    initial_models = _models(spark, options.start_from) if options.start_from else None
    job = ClusterTraining(
        _read_feed(spark, options),
        options.models,
        *convergence_args,
        options.batch_seconds,
        start_from=initial_models,
    )
    _run_streaming_job(job, options, lambda: read_drift_log(spark, job.store.latest()))


def _analyse_clusters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assign tweets to the current centroids, project them and count classes per cluster."""
    feed_df = _read_feed(spark, options)
    models = _models(spark, options.models)
    job = ClusterAnalysis(feed_df, models, options.out, options.batch_seconds)
    _run_streaming_job(job, options, lambda: _order_by_latest_batch(job.counts))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in batch job on a directory of tables."""
    job = get_table_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"out_dir": options.out} if "out_dir" in parameters else {}
    if options.models is not None:
        if "models" not in parameters:
            raise SystemExit(f"{options.job} takes no --models")
        job_kwargs["models"] = _models(spark, options.models)
    result_df = job(spark, options.data, **job_kwargs)
    if options.out is not None:
        result_df = publish_result(result_df, options.out, "result")
    result_df.show(options.rows, _MAX_COLUMN_WIDTH)


def _run_streaming_job(
    job: StreamJob, options: argparse.Namespace, *views: Callable[[], DataFrame]
) -> None:
    """Run a streaming job and print the given views after each epoch."""

    def show_views(_: int) -> None:
        for view in views:
            view().show(options.rows, _MAX_COLUMN_WIDTH)

    job.run(live=options.live, after_epoch=show_views if options.rows else None)


def _order_by_latest_batch(table: VersionedTable) -> DataFrame:
    df = table.read_latest()
    return df.orderBy(df.batch_id.desc(), *df.columns)


def _read_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    read_lines = lines.text_file_lines if options.text else lines.logged_lines
    return read_lines(spark, options.source, options.files_per_trigger)


def _models(spark: SparkSession, model_dir: str) -> ModelTables | ModelStore:
    has_tables = SharedPath(spark, table_path(model_dir, "model_saves")).exists()
    return ModelTables(spark, model_dir) if has_tables else ModelStore(spark, model_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodmill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        if "source" in path_options:
            subparser.add_argument(
                "--live", action="store_true", help="keep waiting for new input"
            )
            subparser.add_argument("--files-per-trigger", type=int, metavar="N")
        if "models" in path_options:
            subparser.add_argument(
                "--batch-seconds", type=int, default=BATCH_SECONDS, metavar="N"
            )
            subparser.add_argument(
                "--text", action="store_true", help="the source has text files"
            )
        return subparser

    receive_parser = add_command("receive", _receive, "out")
    receive_parser.add_argument("--host", default=lines.DEFAULT_HOST)
    receive_parser.add_argument("--port", type=int, default=lines.DEFAULT_PORT)
    add_command("ingest-files", _ingest_files, "source", "out")
    train_parser = add_command("train", _train, "source", "models")
    train_parser.add_argument("--start-from", metavar="PATH", help="models to continue")
    evaluate_parser = add_command("evaluate", _evaluate, "source", "models", "out")
    evaluate_parser.add_argument(
        "--report-at", type=int, default=REPORT_AT_BATCH, metavar="N"
    )
    cluster_parser = add_command("train-clusters", _train_clusters, "source", "models")
    cluster_parser.add_argument(
        "--snapshot-every", type=int, default=StopRule.snapshot_every
    )
    cluster_parser.add_argument(
        "--thresholds", type=float, nargs=2, default=StopRule.thresholds
    )
    cluster_parser.add_argument(
        "--start-from", metavar="PATH", help="centres to continue"
    )
    add_command("analyse-clusters", _analyse_clusters, "source", "models", "out")
    run_parser = add_command("run", _run, "data")
    run_parser.add_argument(
        "job", choices=get_table_jobs(), metavar="job", help="one of %(choices)s"
    )
    run_parser.add_argument(
        "--out", metavar="PATH", help="where to write the result and any models"
    )
    run_parser.add_argument(
        "--models", metavar="PATH", help="models to use instead of the folder's own"
    )
    return parser
