"""Aggregation of count tables. Windows run over one row per batch, never over individual tweets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 64


def sketch_merge_salt() -> Column:
    """Return a grouping salt so that no single task merges the sketches from every partition."""
    return F.expr(f"spark_partition_id() % {_NUM_SALT_BUCKETS}")


def merge_counts(existing: DataFrame, delta: DataFrame, *keys: str) -> DataFrame:
    """Add ``delta`` to ``existing`` by key, summing the non-key columns of ``delta``."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in delta.columns if name not in keys
    ]
    return (
        existing.selectExpr(*delta.columns)
        .unionByName(delta)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def with_running_totals(
    batches: DataFrame, columns: Sequence[str], *keys: str
) -> DataFrame:
    """Add ``batch_number`` and ``running_<column>`` sums. Expects one row per key and batch."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY batch_id ROWS UNBOUNDED PRECEDING)"
    return batches.selectExpr(
        "*",
        f"count(*) {window} AS batch_number",
        *(f"sum({column}) {window} AS running_{column}" for column in columns),
    )


def unpivot_cells(
    counts: DataFrame, cells: dict[str, tuple[int, int]], outcome_col: str, *keys: str
) -> DataFrame:
    """Unpivot counts to one row per key, batch and cell.

    Each row has ``sentiment``, ``outcome_col``, ``n`` and ``running_n``.
    """
    values = ", ".join(
        f"{row}, {column}, {cell}" for cell, (row, column) in cells.items()
    )
    stack_sql = f"stack({len(cells)}, {values}) AS (sentiment, {outcome_col}, n)"
    long_df = counts.selectExpr(*keys, "batch_id", stack_sql)
    return with_running_totals(long_df, ["n"], *keys, "sentiment", outcome_col).drop(
        "batch_number"
    )
