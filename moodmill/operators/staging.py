"""Staging for vectors that are computed once and read repeatedly by iterative algorithms.

In every pass, a model is broadcast, each task computes partial sums per feature for its partition,
and Spark aggregates the partial sums. Network traffic depends on the hash space and the number of
tasks, not on the number of tweets or the frequency of any word or text.

The vectors are stored in a table under ``spark.checkpoint.dir``, so losing an executor only loses
its running tasks. Each table row holds one serialized Arrow batch, which avoids converting arrays
element by element on every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter, methodcaller
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from moodmill.domain import CLASSES, FEATURE_COUNT, POSITIVE
from moodmill.functions.arrow import small_arrow_batches
from moodmill.functions.sparse import FeatureMatrix, SparseRows
from moodmill.operators.batches import (
    count_rows_per_batch,
    repartition_by_batch,
    repartition_into_groups,
    compute_task_count,
    tasks_for_rows,
)
from moodmill.operators.features import map_vectors, with_vectors
from moodmill.sources.storage import SharedPath, scratch_folder

# Used as both the file open cost and the minimum split size, as in Spark's file scans.
_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 4 << 30

# Maximum number of partial vectors (at most 8 MiB each) to sum without a shuffle.
_MOST_UNSHUFFLED_VECTORS = 32
# Always shuffle above this staged size, or each task would send nearly the same large vocabulary.
_MOST_UNSHUFFLED_BYTES = 32 << 20

_BLOCK_SCHEMA = StructType().add("block", BinaryType())

# Readers buffer one row group at a time, so limit row groups to a few blocks.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.row.count.limit": 4,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Block:
    """A task-side view of one Arrow batch or one group of staged tweets."""

    columns: pa.RecordBatch

    @cached_property
    def vectors(self) -> SparseRows:
        return SparseRows.from_arrow(self.columns["vector"])

    @cached_property
    def signs(self) -> np.ndarray:
        """+1 for each positive tweet and -1 for each negative one."""
        return np.where(self.columns["sentiment"].to_numpy() == POSITIVE, 1.0, -1.0)

    @cached_property
    def classes(self) -> np.ndarray:
        """One-hot encoded labels, with one column per class."""
        return (self.columns["sentiment"].to_numpy()[:, None] == CLASSES).astype(float)


@dataclass(frozen=True)
class Sums:
    """The aggregates of a pass: per-feature sums and a few named fixed-length arrays."""

    by_feature: FeatureMatrix
    totals: dict[str, np.ndarray] = field(default_factory=dict)


class StagedVectors:
    """The staged tweet vectors for one table or one batch."""

    def __init__(
        self,
        blocks: DataFrame,
        schema: StructType,
        max_tasks: int,
        staged_bytes: int = 0,
    ) -> None:
        self.spark = blocks.sparkSession
        self._blocks = blocks
        self._schema = schema
        self._most_tasks = max_tasks
        self._is_large = staged_bytes > _MOST_UNSHUFFLED_BYTES

    @classmethod
    def read(cls, folder: SharedPath, schema: StructType) -> StagedVectors:
        size_bytes, num_files = folder.usage()
        scan_cost = size_bytes + num_files * _MIN_TASK_BYTES
        num_tasks = compute_task_count(
            folder.spark, scan_cost, _MIN_TASK_BYTES, _MAX_TASK_BYTES
        )
        blocks = folder.spark.read.schema(_BLOCK_SCHEMA).parquet(str(folder))
        return cls(blocks, schema, num_tasks, size_bytes)

    def rows(self) -> DataFrame:
        """Return the staged columns and ``vector``, one row per tweet."""
        return self._blocks.mapInArrow(_deserialize_blocks, self._schema)

    def sum_blocks(
        self,
        kernel: Callable[[Block, Any], Sums],
        model: Any,
        width: int,
        *,
        sparse: bool = False,
    ) -> Sums:
        """Sum ``kernel(block, model)``, which has ``width`` values per feature, over all blocks.

        Empty input produces no features and no totals. Set ``sparse`` when the sums are mostly
        zero, to omit the zeros when collecting sums that Spark has aggregated.
        """
        value_cols = [f"value_{index}" for index in range(width)]
        schema = StructType().add("total", StringType()).add("feature", IntegerType())
        for name in value_cols:
            schema.add(name, DoubleType())
        model_bc = self.spark.sparkContext.broadcast(model)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sums in _merge_sums(
                kernel(Block(rows), model_bc.value)
                for rows in _deserialize_blocks(batches)
            ):
                yield from _sums_to_rows(sums, value_cols)

        try:
            sums_df = self._blocks.coalesce(self._most_tasks).mapInArrow(
                sum_partition, schema
            )
            collect = methodcaller("toArrow")
            if self._is_large or self._most_tasks * width > _MOST_UNSHUFFLED_VECTORS:
                sums_df = sums_df.groupBy("total", "feature").sum(*value_cols)
                collect = _collect_sparse if sparse else collect
            with small_arrow_batches(self.spark):
                return _sums_from_rows(collect(sums_df))
        finally:
            model_bc.destroy()


@contextmanager
def staged(
    tweets: DataFrame, *keep: str, lasting: bool = False
) -> Iterator[StagedVectors]:
    """Stage the tweets' vectors with the ``keep`` columns.

    The table is deleted when the context exits or, if ``lasting``, when the application ends.
    """
    schema = with_vectors(tweets).selectExpr(*keep, "vector").schema
    with scratch_folder(tweets.sparkSession, lasting=lasting) as folder:
        blocks = map_vectors(tweets, keep, _serialize_blocks, _BLOCK_SCHEMA)
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(str(folder))
        yield StagedVectors.read(folder, schema)


@contextmanager
def staged_batches(
    tweets: DataFrame, *keep: str, group_rows: int | None = None, one_pass: bool = False
) -> Iterator[Iterator[tuple[int, StagedVectors]]]:
    """Stage vectors partitioned by batch, providing ``(batch_id, vectors)`` in ascending order.

    Processing a batch then reads only its partition. With ``group_rows``, each block is one group
    from ``repartition_into_groups``, deterministic across clusters. With ``one_pass``, single-batch
    input is not written to disk and is computed lazily on read.
    """
    spark = tweets.sparkSession
    sizes = count_rows_per_batch(tweets)
    if not sizes:
        yield iter(())
        return
    if group_rows:
        partitioned = repartition_into_groups(tweets, sizes, group_rows)
        keys = ["batch_id", "_group"]
        serialize = partial(_serialize_by_group, 2 * group_rows)
    else:
        partitioned = repartition_by_batch(tweets, sizes)
        keys = ["batch_id"]
        serialize = _serialize_by_batch
    schema = with_vectors(partitioned).selectExpr(*keys, *keep, "vector").schema
    blocks = map_vectors(
        partitioned, [*keys, *keep], serialize, "block BINARY, batch_id BIGINT"
    )
    if one_pass and len(sizes) == 1:
        [(batch_id, size)] = sizes.items()
        yield iter(
            [(batch_id, StagedVectors(blocks, schema, tasks_for_rows(spark, size)))]
        )
        return
    with scratch_folder(spark) as folder:
        blocks.write.options(**_BLOCK_FILE_OPTIONS).partitionBy("batch_id").parquet(
            str(folder)
        )
        yield (
            (batch_id, StagedVectors.read(folder / f"batch_id={batch_id}", schema))
            for batch_id in sizes
        )


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [_serialize_block(batch)]})


def _serialize_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (batch_id,), rows in _split_by_keys(batches, "batch_id"):
        yield pa.record_batch(
            {"block": [_serialize_block(rows)], "batch_id": [batch_id]}
        )


def _serialize_by_group(
    most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize one block per group, split at ``most_rows`` (only reached with duplicate rows)."""
    for (batch_id, _), runs in groupby(
        _split_by_keys(batches, "batch_id", "_group"), itemgetter(0)
    ):
        for rows in _rechunk(map(itemgetter(1), runs), most_rows):
            yield pa.record_batch(
                {"block": [_serialize_block(rows)], "batch_id": [batch_id]}
            )


def _split_by_keys(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each Arrow batch into runs of consecutive rows with the same key values."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(key_values)]):
            yield tuple(key_values[start]), batch.slice(start, end - start)


def _rechunk(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_chunks, tail = (
            rows.slice(start, length) for start in range(0, len(rows), length)
        )
        yield from full_chunks
        remainder = [tail]
    yield from remainder


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())


def _merge_sums(partial_sums: Iterable[Sums]) -> list[Sums]:
    """Merge partial sums into a single-element list, or an empty list if there are none.

    Sums are accumulated in place as they arrive, so the inputs are not retained in memory.
    """
    feature_to_row = np.full(FEATURE_COUNT, -1, np.int32)
    count, values, totals = 0, None, {}
    for sums in partial_sums:
        features = sums.by_feature.features
        new_features = features[feature_to_row[features] < 0]
        feature_to_row[new_features] = np.arange(count, count + len(new_features))
        count += len(new_features)
        if values is None:
            values = np.zeros((count, sums.by_feature.width))
        elif count > len(values):
            values = np.pad(
                values, [(0, min(count * 3 // 2, FEATURE_COUNT) - len(values)), (0, 0)]
            )
        values[feature_to_row[features]] += sums.by_feature.values
        totals = {
            name: totals.get(name, 0) + elements
            for name, elements in sums.totals.items()
        }
    if values is None:
        return []
    features = np.flatnonzero(feature_to_row >= 0)
    return [Sums(FeatureMatrix(features, values[feature_to_row[features]]), totals)]


def _sums_to_rows(sums: Sums, value_cols: list[str]) -> Iterator[pa.RecordBatch]:
    """Encode sums as Arrow rows.

    Feature rows have a null ``total``. Named totals store their elements in the first value column.
    """

    def build_batch(
        total_name: str | None, indexes: np.ndarray, columns: Iterable[np.ndarray]
    ):
        keys = [
            pa.repeat(pa.scalar(total_name, pa.string()), len(indexes)),
            indexes.astype(np.int32),
        ]
        return pa.record_batch([*keys, *columns], ["total", "feature", *value_cols])

    yield build_batch(None, sums.by_feature.features, sums.by_feature.values.T)
    for name, elements in sums.totals.items():
        padded = np.zeros((len(value_cols), np.size(elements)))
        padded[0] = elements
        yield build_batch(name, np.arange(np.size(elements)), padded)


def _collect_sparse(sums: DataFrame) -> pa.Table:
    """Collect like ``sums.toArrow()``, but transfer only non-zero values over the network."""
    names = sums.columns[2:]
    cells = ", ".join(
        f"({index}S AS place, `{name}` AS value)" for index, name in enumerate(names)
    )
    nonzero_cells = f"filter(array({cells}), cell -> cell.value != 0) AS cells"
    table = sums.selectExpr("total", "feature", nonzero_cells).toArrow()
    cell_lists = table["cells"].combine_chunks()
    col_indexes, values = (
        column.to_numpy() for column in cell_lists.flatten().flatten()
    )
    columns = np.zeros((len(names), len(table)))
    columns[col_indexes, pc.list_parent_indices(cell_lists).to_numpy()] = values
    return pa.table([table["total"], table["feature"], *columns], sums.columns)


def _sums_from_rows(table: pa.Table) -> Sums:
    def build_matrix(condition: pc.Expression) -> FeatureMatrix:
        _, features, *values = table.filter(condition).columns
        columns = np.column_stack([column.to_numpy() for column in values])
        return FeatureMatrix.from_entries(features.to_numpy(), columns)

    names = table["total"].drop_null().unique().to_pylist()
    totals = {
        name: build_matrix(pc.field("total") == name).values[:, 0] for name in names
    }
    return Sums(build_matrix(pc.field("total").is_null()), totals)
