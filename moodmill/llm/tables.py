"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.storage import SharedPath
from moodmill.sources.tables import table_path

# Spark's minimum scan split is 4 MiB, but 512 KiB of compressed text already justifies a task.
_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_TEXT_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small for one split per core."""
    docs_df = read_table(spark, data_dir, "documents")
    size_bytes, _ = SharedPath(spark, table_path(data_dir, "documents")).usage()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TEXT_TASK_BYTES)
    if num_partitions > 1 and size_bytes < num_cores * _MIN_SCAN_SPLIT_BYTES:
        return docs_df.repartition(num_partitions)
    return docs_df
