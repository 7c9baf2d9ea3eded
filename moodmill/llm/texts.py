"""Helpers for applying Python functions to Arrow batches of long texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodmill.functions.arrow import apply_arrow

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
ASCII_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_SLICE_BYTES = 1 << 20


def byte_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into slices that exceed ``slice_bytes`` by at most their last text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their n + 1 offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Reduce texts to lowercase words surrounded by single spaces; return the bytes and sizes."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = flatten_bytes(padded)
    data = np.frombuffer(data.tobytes().translate(ASCII_NORMALISATION_TABLE), np.uint8)
    is_extra_space = data == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def apply_per_slice(
    func: Callable[..., pa.Array],
    result_type: DataType,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to aligned Arrow slices of the non-null ``text`` and any ``extra_cols``."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        row_slices = byte_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in row_slices]
        )

    return apply_arrow(process_batch, result_type, text, *extra_cols)


def apply_per_text(
    func: Callable[..., Any], result_type: DataType, text: Column, *extra_cols: Column
) -> Column:
    """Like ``apply_per_slice``, but call ``func`` once per document with Python values."""
    arrow_type = to_arrow_type(result_type)

    def process_slice(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_per_slice(process_slice, result_type, text, *extra_cols)
