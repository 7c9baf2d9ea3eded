"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Documents are split into chunks that fit in a sequence. The chunks are hash-partitioned into shards
of a few thousand, regardless of their source, and each shard is packed by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.llm.differencing import pack_bins
from moodmill.llm.frames import (
    checkpoint_and_clean_shuffle,
    quoted_col,
    get_shuffle_partitions,
    text_or_empty,
)
from moodmill.llm.skew import hash_bucket, split_large_groups
from moodmill.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    byte_slices,
    concatenated_ranges,
)
from moodmill.llm.tokenizing import get_id_encoder, broadcast_vocabulary
from moodmill.session import ship_package

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 8 << 20
_SHARD_SEQUENCES = 1 << 20
_CHUNK_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    rest_tokens: int | None = None,
    word_by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Output columns: ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A remainder too short to fill a sequence is
    kept as one chunk, or split every ``rest_tokens`` tokens if that is set: shorter chunks keep
    less context but need less padding. See ``IdEncoder`` for ``word_by_word``.

    Null and empty texts produce only ``end_id``. Every token of a long text is in exactly one
    chunk. Rows are not deduplicated, and ids may be null. Empty input gives empty output. Other
    columns are ignored.
    """
    rest_tokens = capacity if rest_tokens is None else rest_tokens
    if not 0 < rest_tokens <= capacity:
        raise ValueError("rest_tokens must lie between 1 and the capacity")
    ship_package(docs.sparkSession)
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    chunk_batches = partial(
        _tokenize_and_chunk_batches,
        definition,
        word_by_word,
        end_id,
        capacity,
        rest_tokens,
    )
    return texts_df.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, *, shard_pieces: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    A sequence's chunks are contiguous from offset 0, longest first, and total at most ``capacity``
    tokens; a longer chunk is an error. Sequence ids are unique but not consecutive. Ties are broken
    by ``doc_id`` and ``start``, so the result does not depend on input partitioning. Duplicate
    chunks are each packed. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_df = checkpoint_and_clean_shuffle(
        chunks.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    n_shards = max(1, math.ceil(indexed_df.count() / shard_pieces))
    sharded_df = indexed_df.withColumn(
        "shard", hash_bucket(n_shards, "piece.doc_id", "piece.start")
    )
    sharded_df = split_large_groups(
        sharded_df, "shard", "row", 2 * shard_pieces
    ).select("piece", (F.col("part") * n_shards + F.col("shard")).alias("shard"))
    schema = (
        StructType([sharded_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Shards are small but expensive to pack, so their partitions must not be coalesced by size.
    return (
        sharded_df.repartition(min(n_shards, get_shuffle_partitions(chunks)), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, capacity), schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and the chunk ``lengths`` for masking.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"))
        .withColumn(
            "ids", F.expr("aggregate(pieces.ids, binary(''), (all, ids) -> all || ids)")
        )
        .select(
            "sequence_id",
            F.when(F.bit_count(F.length("ids")) == 1, F.col("ids"))
            .otherwise(F.rpad("ids", 4 * capacity, padding))
            .alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_chunk_batches(
    definition: Broadcast,
    word_by_word: bool,
    end_id: int,
    capacity: int,
    rest_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in byte_slices(batch["text"], _SLICE_BYTES):
            encoded = get_id_encoder(definition.value, word_by_word).encode(
                batch["text"][row_slice]
            )
            # Otherwise Arrow's pool holds the encoder's freed tables (200 MB) until worker exit.
            pa.default_memory_pool().release_unused()
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
            doc_tokens = np.diff(doc_offsets) + 1
            doc_indices, starts, lengths = _compute_chunk_ranges(
                doc_tokens, capacity, rest_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
                    ),
                }
            )


def _compute_chunk_ranges(
    doc_tokens: np.ndarray, capacity: int, rest_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and length of each chunk."""
    n_full_chunks, remainders = np.divmod(doc_tokens, capacity)
    chunk_counts = n_full_chunks - (-remainders // rest_tokens)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = concatenated_ranges(np.zeros_like(chunk_counts), chunk_counts)
    n_full_before = np.minimum(chunk_indices, n_full_chunks[doc_indices])
    starts = capacity * n_full_before + rest_tokens * (chunk_indices - n_full_before)
    max_lengths = np.where(
        chunk_indices < n_full_chunks[doc_indices], capacity, rest_tokens
    )
    return (
        doc_indices,
        starts,
        np.minimum(max_lengths, doc_tokens[doc_indices] - starts),
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    chunks = pa.Table.from_struct_array(shard["piece"]).sort_by(sort_keys)
    sequences = sorted(map(sorted, pack_bins(chunks["length"].to_pylist(), capacity)))
    chunks = chunks.take(np.concatenate(sequences))
    chunk_counts = np.array(list(map(len, sequences)))
    sequence_indices = np.repeat(np.arange(len(sequences)), chunk_counts)
    offsets = sizes_to_offsets(chunks["length"].to_numpy())
    return pa.table(
        {
            "piece": chunks.to_struct_array(),
            "sequence_id": shard["shard"][0].as_py() * _SHARD_SEQUENCES
            + sequence_indices,
            "offset": offsets[:-1]
            - offsets[sizes_to_offsets(chunk_counts)[sequence_indices]],
        }
    )
