"""Ingestion jobs for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.domain import BATCH_SECONDS, LONG_BATCH_SECONDS
from moodmill.operators import envelopes
from moodmill.operators.ordering import with_row_number
from moodmill.sources.storage import materialize, resolve_output_folder
from moodmill.sources.tables import read_table, stream_table
from moodmill.sources.versioned import publish_result
from moodmill.streaming.landing import TweetIngest

_RECORD_KEY = ("line_id", "piece", "record_key", "batch_id")


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split training payloads on line feeds and assign each piece to a five-second batch."""
    lines = read_table(spark, data_dir, "train_lines")
    return envelopes.split_lines(envelopes.deduplicate_lines(lines))


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training feed and return its valid records, one row per tweet."""
    records = envelopes.parse_feed(read_table(spark, data_dir, "train_lines"))
    return envelopes.filter_valid_records(records).selectExpr(
        *_RECORD_KEY, "sentiment", "tweet"
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed training records to a quarantine table and return their keys and reasons."""
    records = envelopes.parse_feed(read_table(spark, data_dir, "train_lines"))
    quarantine = publish_result(
        envelopes.filter_rejected_records(records), out_dir, "quarantine"
    )
    return quarantine.selectExpr(*_RECORD_KEY, "reason")


def envelope_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label and text field names in each batch to detect schema drift."""
    return envelopes.summarize_layouts(
        envelopes.parse_feed(read_table(spark, data_dir, "train_lines"))
    )


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the non-empty training batches and count their records, for both batch intervals."""
    lines = read_table(spark, data_dir, "train_lines")
    return envelopes.batch_progress(lines, (BATCH_SECONDS, LONG_BATCH_SECONDS))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training tweet a row number within its batch, ordered by ascending ID."""
    tweets = read_table(spark, data_dir, "train_tweets").filter("tweet IS NOT NULL")
    ids = materialize(tweets.select("tweet_id", "batch_id"))
    return with_row_number(ids, "batch_id", "tweet_id", "row_idx").select(
        *ids.columns, "row_idx"
    )


def land_tweets_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both feeds into one deduplicated tweet table and return its contents."""
    feeds = {
        feed: stream_table(spark, data_dir, f"{feed}_lines")
        for feed in ("train", "test")
    }
    return (
        TweetIngest(feeds, resolve_output_folder(spark, out_dir))
        .run()
        .tweets.read_all()
    )
