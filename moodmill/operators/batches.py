"""Partitioning helpers for processing and writing rows by batch."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.arrow import create_lookup_df

_MIN_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 8_000_000


def compute_task_count(
    spark: SparkSession, amount: int, smallest: int, largest: int
) -> int:
    """Target one task per core, keeping the work per task between ``smallest`` and ``largest``."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(cores, amount // smallest), amount // largest + 1)


def count_rows_per_batch(rows: DataFrame) -> dict[int, int]:
    """Collect row counts in ``batch_id`` order. The result grows with time, not data volume."""
    return dict(sorted(rows.groupBy("batch_id").count().collect()))


def tasks_for_rows(spark: SparkSession, rows: int) -> int:
    return compute_task_count(spark, rows, _MIN_TASK_ROWS, _MAX_TASK_ROWS)


def repartition_by_batch(
    rows: DataFrame, sizes: Mapping[int, int] | None = None
) -> DataFrame:
    """Repartition rows into evenly sized partitions that each cover consecutive batches.

    A skewed batch spans many tasks, while each task handles few batches and so writes few files.
    A row's partition depends only on its content, so a retried task gets the same rows. Pass
    ``sizes`` if ``rows`` is too expensive to compute twice.
    """
    sizes = count_rows_per_batch(rows) if sizes is None else sizes
    return (
        _repartition_batches(rows, sizes, 1)
        .drop("_draw", "_group")
        .sortWithinPartitions("batch_id")
    )


def repartition_into_groups(
    rows: DataFrame, sizes: Mapping[int, int], group_rows: int
) -> DataFrame:
    """Like ``repartition_by_batch``, but add a ``_group`` of about ``group_rows`` co-located rows.

    Group membership and row order are pseudorandom and depend only on the batch's rows. The number
    of cores only affects which partition a group is assigned to.
    """
    partitioned_df = _repartition_batches(rows, sizes, group_rows)
    return partitioned_df.sortWithinPartitions("batch_id", "_group", "_draw").drop(
        "_draw"
    )


def _repartition_batches(
    rows: DataFrame, sizes: Mapping[int, int], group_rows: int
) -> DataFrame:
    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    num_partitions = tasks_for_rows(rows.sparkSession, total_rows)
    batch_ranges = create_lookup_df(
        rows.sparkSession,
        [
            {
                "batch_id": batch_id,
                "_start": offset,
                "_size": size,
                "_groups": -(-size // group_rows),
            }
            for (batch_id, size), offset in zip(sizes.items(), offsets)
        ],
        "batch_id BIGINT, _start BIGINT, _size BIGINT, _groups BIGINT",
    )
    partition_id_sql = f"int((_start + _group * (_size / _groups)) / {total_rows // num_partitions + 1})"
    return (
        rows.selectExpr("*", "xxhash64(*) AS _draw")
        .join(batch_ranges, "batch_id")
        .selectExpr("*", "pmod(_draw, _groups) AS _group")
        .repartitionById(num_partitions, F.expr(partition_id_sql))
        .drop("_start", "_size", "_groups")
    )
