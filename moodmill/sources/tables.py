"""Batch and streaming readers, with explicit schemas, for the input tables in a data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodmill.sources.storage import SharedPath

LINE_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, payload STRING"
TWEET_SCHEMA = "tweet_id BIGINT, batch_id BIGINT, sentiment INT, tweet STRING"

SCHEMAS = {
    "train_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
    "train_tweets": TWEET_SCHEMA,
    "test_tweets": TWEET_SCHEMA,
    "model_saves": (
        "save_id BIGINT, model STRING, saved_at TIMESTAMP, complete BOOLEAN,"
        " batches_seen BIGINT, rows_0 BIGINT, rows_1 BIGINT, intercept DOUBLE"
    ),
    "model_weights": "save_id BIGINT, slot INT, feature INT, weight DOUBLE",
    "stop_words": "word STRING",
}

# Spark's minimum scan split is 4 MiB, but 256 KiB of compressed tweets already justifies a task.
_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_TEXT_TASK_BYTES = 256 << 10
_EPOCH_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tweets(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = True
) -> DataFrame:
    """Read non-null tweets. ``spread`` repartitions small tables; skip it if a shuffle follows."""
    tweets_df = read_table(spark, data_dir, name).filter("tweet IS NOT NULL")
    return (
        _repartition_if_small(tweets_df, table_path(data_dir, name))
        if spread
        else tweets_df
    )


def file_stream_reader(
    spark: SparkSession, files_per_trigger: int | None
) -> DataStreamReader:
    """Return a reader that limits each epoch by file count, or to one task's input per core.

    This bounds scratch table size and reprocessing after a crash. No backlog files are skipped.
    """
    if files_per_trigger:
        return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    epoch_bytes = _EPOCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", epoch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory that may receive new files."""
    reader = file_stream_reader(spark, files_per_trigger).schema(schema)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = re.sub(r"(\w)(\W*)$", r"[\1]\2", str(path))
    return reader.parquet(str(path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table using its schema from ``SCHEMAS``."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_tweets(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a tweet table, repartitioning small inputs to parallelize text processing."""
    return _repartition_if_small(
        stream_table(spark, data_dir, name), table_path(data_dir, name)
    )


def _repartition_if_small(tweets_df: DataFrame, path: str) -> DataFrame:
    """Repartition tables too small for one input split per core. Larger ones are not shuffled."""
    spark = tweets_df.sparkSession
    size_bytes, _ = SharedPath(spark, path).usage()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TEXT_TASK_BYTES)
    if num_partitions > 1 and size_bytes < num_cores * _MIN_SCAN_SPLIT_BYTES:
        return tweets_df.repartition(num_partitions, "tweet_id")
    return tweets_df
