"""Interop helpers for Spark columns, Arrow arrays and NumPy."""

from __future__ import annotations

import hashlib
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from moodmill.functions.sparse import SparseRows
from moodmill.session import ship_package

_MAX_BROADCAST_ROWS = 1_000_000
_BROADCAST_CACHE_SIZE = 8

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = str(4 << 20)
_batch_size_lock = threading.Lock()

# Broadcast variables keyed by application id and content hash.
_broadcast_cache: dict[tuple[str, bytes], Broadcast] = {}
_broadcasts = ContextVar("broadcasts", default=_broadcast_cache)


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast a model, or reuse the cached broadcast of an identical one.

    Outside ``releasing_broadcasts``, cleanup is left to Spark because a lazy result may need it.
    """
    sc = SparkSession.active().sparkContext
    cache = _broadcasts.get()
    key = sc.applicationId, hashlib.sha256(pickle.dumps(model)).digest()
    broadcast = cache[key] = cache.pop(key, None) or sc.broadcast(model)
    for stale_key in list(_broadcast_cache)[:-_BROADCAST_CACHE_SIZE]:
        _broadcast_cache.pop(stale_key, None)
    return broadcast


@contextmanager
def releasing_broadcasts() -> Iterator[None]:
    """Destroy the block's model broadcasts on exit. Materialize dependent results inside it."""
    scoped_broadcasts: dict[tuple[str, bytes], Broadcast] = {}
    reset_token = _broadcasts.set(scoped_broadcasts)
    try:
        yield
    finally:
        _broadcasts.reset(reset_token)
        for broadcast in scoped_broadcasts.values():
            broadcast.destroy()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at 4 MiB instead of 64 MiB, for processing large rows.

    If blocks overlap across threads, the one that changed the setting restores it.
    """
    with _batch_size_lock:
        previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
        spark.conf.set(_BATCH_BYTES_CONF, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit != _SMALL_BATCH_BYTES:
            with _batch_size_lock:
                spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def apply_arrow(
    func: Callable[..., pa.Array], result_type: DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF, one batch at a time on the executors."""
    ship_package(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), result_type)(*columns)


def score_vectors(
    score_func: Callable[[SparseRows, Any], np.ndarray],
    model: Any,
    vector: Column | str = "vector",
) -> Column:
    """Return each vector's row of ``score_func(vectors, model)`` as an array of doubles.

    ``model`` is broadcast, so it must consist of a fixed number of vectors over the hash space.
    """
    broadcast = broadcast_model(model)

    def score_batch(vectors: pa.Array) -> pa.Array:
        scores = score_func(SparseRows.from_arrow(vectors), broadcast.value)
        return to_list_array(np.full(len(scores), scores.shape[1]), scores.ravel())

    return apply_arrow(score_batch, ArrayType(DoubleType()), vector)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def create_local_df(
    spark: SparkSession,
    rows: Iterable[dict[str, Any]],
    schema: str,
    rows_per_task: int = 10_000,
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    batches = table.to_batches(rows_per_task)
    return spark.createDataFrame(
        pa.Table.from_batches(batches) if batches else table, spark_schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a lookup DataFrame of small rows, with a broadcast hint if within the row limit."""
    df = create_local_df(spark, rows, schema)
    return F.broadcast(df) if len(rows) <= _MAX_BROADCAST_ROWS else df
