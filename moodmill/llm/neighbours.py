"""Exact nearest neighbour search by inner product, using a block matrix join over int8 tiles.

Each pair of a query block and a candidate block is processed in one task, where products of int8
codes give lower and upper bounds on the exact products. Only pairs whose upper bound reaches a
query's k-th best lower bound are rescored from the original vectors, so pruning is lossless. Each
block pair produces one shortlist per query, and the shortlists are merged with a heap.

The candidates are replicated for every query block. Query blocks therefore run in waves just large
enough to saturate the cluster, and a wave's shuffle files are freed once its result is written.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.functions.arrow import to_list_array
from moodmill.llm.frames import (
    checkpoint_and_clean_shuffle,
    quoted_col,
    get_shuffle_partitions,
)
from moodmill.llm.skew import group_round_robin, hash_bucket
from moodmill.operators.batches import compute_task_count
from moodmill.session import ship_package
from moodmill.sources.storage import scratch_folder

_ROW_BYTES = 32
_SMALLEST_BLOCK_BYTES = 1 << 20
_MEETINGS_PER_CORE = 4
_TILE_QUERIES = 128
_TILE_CANDIDATES = 2048
_RESCORED_VALUES = 1 << 19
_MAX_INT8_CODE = 127
# Allows for rounding error in the bounds and the exact products, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-9

_SHORTLIST_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "digest": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Output columns: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in
    double precision. Ids are integers. Ties go to the smaller id, and a query never matches its own
    id. ``block_bytes`` limits the size of a vector block and does not affect the result.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated on
    id and vector, so different vectors with the same id remain separate rows. If either input is
    empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    ship_package(spark)
    with scratch_folder(spark) as scratch_dir, scratch_folder(
        spark, lasting=True
    ) as output_dir:
        queries = checkpoint_and_clean_shuffle(
            _select_valid_vectors(queries, id_col, vector_col), scratch_dir
        )
        candidates = checkpoint_and_clean_shuffle(
            _select_valid_vectors(candidates, id_col, vector_col), scratch_dir
        )
        # Each query also needs memory for its shortlist.
        query_blocks = (
            _estimate_task_bytes(queries, _ROW_BYTES + 16 * k) // block_bytes + 1
        )
        candidate_bytes = _estimate_task_bytes(candidates, _ROW_BYTES)
        candidate_blocks = compute_task_count(
            spark, candidate_bytes, _SMALLEST_BLOCK_BYTES, block_bytes
        )
        queries = queries.withColumn("asks", _assign_block(query_blocks))
        candidates = candidates.withColumn("answers", _assign_block(candidate_blocks))
        pairs_per_wave = _MEETINGS_PER_CORE * spark.sparkContext.defaultParallelism
        for wave in batched(
            range(query_blocks), math.ceil(pairs_per_wave / candidate_blocks)
        ):
            checkpoint_and_clean_shuffle(
                _search_wave(queries, wave, candidates, candidate_blocks, k), output_dir
            )
    reader = spark.read.schema(from_arrow_schema(_NEIGHBOUR_SCHEMA))
    return reader.parquet(str(output_dir), recursiveFileLookup=True)


def _search_wave(
    queries: DataFrame,
    wave: tuple[int, ...],
    candidates: DataFrame,
    candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Return the nearest neighbours for the consecutive query blocks in ``wave``."""
    n_tasks = min(len(wave) * candidate_blocks, get_shuffle_partitions(queries))

    def group_by_block_pair(rows: DataFrame) -> GroupedData:
        keyed_df = rows.withColumn(
            "meeting", F.col("asks") * candidate_blocks + F.col("answers")
        )
        # Cost grows with the product of the block sizes, so tasks must not be coalesced by bytes.
        return group_round_robin(keyed_df, "meeting", n_tasks)

    wave_df = queries.where(F.col("asks").between(wave[0], wave[-1]))
    return (
        group_by_block_pair(
            wave_df.withColumn("answers", _explode_blocks(0, candidate_blocks - 1))
        )
        .cogroup(
            group_by_block_pair(
                candidates.withColumn("asks", _explode_blocks(wave[0], wave[-1]))
            )
        )
        .applyInArrow(
            lambda left, right: _search_block_pair(k, left, right),
            from_arrow_schema(_SHORTLIST_SCHEMA),
        )
        .repartition("query_id", "digest")
        .sortWithinPartitions("query_id", "digest")
        .mapInArrow(partial(_merge_shortlists, k), from_arrow_schema(_NEIGHBOUR_SCHEMA))
    )


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the distinct rows with a non-null id and a finite, non-zero vector, plus its hash."""
    vectors_df = rows.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    valid_df = vectors_df.where(
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return valid_df.distinct().withColumn("digest", F.xxhash64("vector"))


def _estimate_task_bytes(vectors_df: DataFrame, row_overhead: int) -> int:
    """Estimate the total size of the rows in task memory, in bytes."""
    return (
        vectors_df.agg(F.sum(8 * F.array_size("vector") + row_overhead)).first()[0] or 0
    )


def _assign_block(n_blocks: int) -> Column:
    return hash_bucket(n_blocks, "id", "digest")


def _explode_blocks(first: int, last: int) -> Column:
    return F.expr(f"explode(sequence({first}L, {last}L))")


class QuantisedVectors(NamedTuple):
    """Vectors with int8 approximations ``scale * code``. ``errors`` bounds each residual norm."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_INT8_CODE
        codes = np.rint(scaled).astype(np.int8)
        scales = max_abs / _MAX_INT8_CODE
        norms = scales * np.linalg.norm(scaled, axis=1)
        errors = (
            scales * np.linalg.norm(scaled - codes, axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(ids, vectors, codes, scales, errors, norms)

    def tiles(self, rows: int) -> Iterator[tuple[int, QuantisedVectors]]:
        for start in range(0, len(self.vectors), rows):
            yield start, QuantisedVectors(
                *(array[start : start + rows] for array in self)
            )

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise inner products, using Cauchy-Schwarz."""
        # NumPy has no fast integer matmul, but floats represent these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates = products * np.outer(self.scales, other.scales)
        error_factors = np.column_stack([self.norms + self.errors, self.errors])
        error_bounds = error_factors @ np.vstack([other.errors, other.norms])
        return estimates - error_bounds, estimates + error_bounds


def _search_block_pair(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Search one candidate block and return a top-k shortlist for each query in a query block."""
    shortlists = []
    for dim in pc.unique(pc.list_value_length(queries["vector"])).to_pylist():
        (query_rows, query_vectors), (_, candidate_vectors) = _quantise_by_dimension(
            queries, dim
        ), _quantise_by_dimension(candidates, dim)
        for start, tile in query_vectors.tiles(_TILE_QUERIES):
            rows = query_rows.slice(start, _TILE_QUERIES)
            query_indices, ids, scores = _find_top_k_pairs(k, tile, candidate_vectors)
            sizes = np.bincount(query_indices, minlength=len(rows))
            columns = [
                rows["id"],
                rows["digest"],
                to_list_array(sizes, ids),
                to_list_array(sizes, scores),
            ]
            shortlists.append(pa.table(columns, schema=_SHORTLIST_SCHEMA))
    return (
        pa.concat_tables(shortlists) if shortlists else _SHORTLIST_SCHEMA.empty_table()
    )


def _quantise_by_dimension(
    rows: pa.Table, dim: int
) -> tuple[pa.Table, QuantisedVectors]:
    rows = rows.filter(pc.equal(pc.list_value_length(rows["vector"]), dim))
    values = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
    return rows, QuantisedVectors.of(rows["id"].to_numpy(), values.reshape(-1, dim))


def _find_top_k_pairs(
    k: int, queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate ids and exact scores of each query's top ``k`` pairs."""
    query_indices = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    thresholds = np.full(len(queries.vectors), -np.inf)
    for _, tile in candidates.tiles(_TILE_CANDIDATES):
        lower, upper = queries.product_bounds(tile)
        ids_differ = queries.ids[:, None] != tile.ids
        if len(tile.ids) >= k and np.isneginf(thresholds).any():
            valid_lower = np.where(ids_differ & np.isfinite(lower), lower, -np.inf)
            thresholds = np.maximum(
                thresholds, np.partition(valid_lower, -k, axis=1)[:, -k]
            )
        rows, columns = np.nonzero(ids_differ & ~(upper < thresholds[:, None]))
        query_indices = np.append(query_indices, rows)
        ids = np.append(ids, tile.ids[columns])
        scores = np.concatenate(
            [
                scores,
                *_compute_inner_products(queries.vectors, rows, tile.vectors, columns),
            ]
        )
        order = np.lexsort([ids, -scores, query_indices])
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_indices[kth_best]] = scores[kth_best]
        query_indices = query_indices[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return query_indices, ids, scores


def _compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of inner products, summed in component order so equal vectors tie exactly."""
    batch_size = max(1, _RESCORED_VALUES // left.shape[1])
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        yield np.cumsum(left[left_rows[batch]] * right[right_rows[batch]], axis=1)[
            :, -1
        ].copy()


def _merge_shortlists(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each query's shortlists with a top-k heap. A query's rows must be contiguous."""

    def iter_neighbours() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (query_id, _), shortlists in groupby(rows, key=itemgetter(0, 1)):
            entries = (
                entry for *_, ids, scores in shortlists for entry in zip(ids, scores)
            )
            top_k = heapq.nsmallest(k, entries, key=lambda entry: (-entry[1], entry[0]))
            yield from ((query_id, rank, *entry) for rank, entry in enumerate(top_k, 1))

    for rows in batched(iter_neighbours(), 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_NEIGHBOUR_SCHEMA)
