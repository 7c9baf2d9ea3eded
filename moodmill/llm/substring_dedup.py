"""Substring deduplication: remove repeated passages, found by doubling the window length.

A window can repeat only if all the shorter windows inside it do. The first level therefore compares
short windows across the whole corpus, using 32-bit fingerprints that are cheap to shuffle. Each
later level doubles the length and searches only the remaining candidate spans, until the full
length is reached or no candidates remain. A hash collision at a short length only retains an extra
candidate. At the final level, two windows must match on their bucket and on 96 bits of hash.

Windows are shuffled in packets, one per document block and hash bucket. Each block deduplicates its
windows first, so even a passage that makes up a third of the corpus adds only one entry per block
to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from moodmill.functions.arrow import to_list_array
from moodmill.llm.findings import inner_join_findings, left_join_findings
from moodmill.llm.frames import (
    checkpoint_and_clean_shuffle,
    document_key,
    quoted_col,
    get_shuffle_partitions,
    text_or_empty,
)
from moodmill.llm.skew import group_round_robin
from moodmill.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    byte_slices,
    concatenated_ranges,
    flatten_bytes,
    apply_per_slice,
)
from moodmill.operators.batches import compute_task_count
from moodmill.session import ship_package
from moodmill.sources.storage import scratch_folder

_BLOCK_BYTES = 4 << 20
# Target minimum and maximum number of windows per bucket.
_BUCKET_WINDOWS = (1 << 6, 1 << 19)
_BYTES_PER_WORD = 5

_SPANS = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
# Packets set names (fingerprints), checks (verification hashes) and places (word positions).
# Each block also emits one manifest, which instead holds its document keys, their word counts,
# and a bitmap of the positions whose window repeats within the block.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "names": pa.binary(),
        "checks": pa.binary(),
        "places": pa.binary(),
        "keys": pa.list_(pa.string()),
        "sizes": pa.list_(pa.int64()),
        "repeats": pa.binary(),
    }
)


def doubling_lengths(window: int) -> list[int]:
    """Return window lengths from 1 to ``window``, each at most twice the previous one."""
    return [1] if window == 1 else [*doubling_lengths((window + 1) // 2), window]


def find_repeated_spans(
    docs_df: DataFrame,
    window: int = 35,
    *,
    levels: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find documents with ``window`` consecutive words that also occur elsewhere in the corpus.

    Returns ``key``, ``spans`` (disjoint word ranges, end exclusive) and ``copies`` (rows per key).
    The search starts ``levels - 1`` doublings below ``window``; this affects cost, not results.
    """
    if window < 1 or levels < 1:
        raise ValueError("window and levels must be positive")
    ship_package(docs_df.sparkSession)
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    candidates_df = texts_df
    num_words = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    lengths = doubling_lengths(window)[-levels:]
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        for length in lengths:
            num_buckets = compute_task_count(
                docs_df.sparkSession, num_words, *_BUCKET_WINDOWS
            )
            spans_df = checkpoint_and_clean_shuffle(
                _Level(length, window, num_buckets).survivors(candidates_df)
            )
            num_words = (
                spans_df.selectExpr("inline(spans)")
                .selectExpr("sum(end - start)")
                .first()[0]
            )
            if not num_words or length == window:
                break
            candidates_df = inner_join_findings(texts_df, spans_df, "spans")
            if length == lengths[0]:
                candidates_df = checkpoint_and_clean_shuffle(candidates_df, scratch_dir)
                texts_df = candidates_df.drop("spans")
    return spans_df


def remove_repeated_spans(
    docs_df: DataFrame,
    window: int = 35,
    *,
    levels: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, and add ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalisation. Every occurrence is
    removed, including the first, along with each word's trailing whitespace. The remaining text
    keeps its formatting.

    Null texts stay null and, like empty texts, have zero words. Long texts are not truncated.
    Duplicate rows count as repeats of each other, and ids may be null. Empty input returns no rows.
    Existing ``n_words`` and ``n_removed`` columns are overwritten; other columns are preserved.
    """
    spans_df = find_repeated_spans(
        docs_df, window, levels=levels, id_col=id_col, text_col=text_col
    )
    joined_df, temp_col_name = left_join_findings(
        docs_df, spans_df, "spans", id_col, text_col
    )
    result_type = StructType.fromDDL("kept BINARY, n_words BIGINT, n_removed BIGINT")
    temp_col = F.col(temp_col_name)
    return (
        joined_df.withColumn(
            temp_col_name,
            apply_per_slice(
                _remove_spans, result_type, text_or_empty(text_col), temp_col
            ),
        )
        .withColumns(
            {
                text_col: F.when(
                    quoted_col(text_col).isNotNull(), temp_col["kept"].cast("string")
                ),
                "n_words": temp_col["n_words"],
                "n_removed": temp_col["n_removed"],
            }
        )
        .drop(temp_col_name)
    )


@dataclass(frozen=True)
class _Level:
    """One search pass, which compares all candidate windows of ``length`` words."""

    length: int
    window: int
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    def survivors(self, candidates_df: DataFrame) -> DataFrame:
        """Return each document's spans of at least ``window`` words in which all windows repeat."""
        message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
        # Sort so that a retried task produces the same blocks.
        messages_df = candidates_df.sortWithinPartitions("key").mapInArrow(
            self._send, message_schema
        )
        return (
            group_round_robin(
                messages_df,
                "bucket",
                min(self.buckets, get_shuffle_partitions(messages_df)),
            )
            .applyInArrow(lambda bucket: self._compare(bucket), message_schema)
            .groupBy("block")
            .applyInArrow(
                lambda block: self._stretches(block), f"key STRING, spans {_SPANS}"
            )
            .groupBy("key", "spans")
            .agg(F.count("*").alias("copies"))
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in byte_slices(batch["text"], _BLOCK_BYTES):
                yield from self._block_messages(batch[row_slice], next(block_ids))

    def _block_messages(
        self, docs: pa.RecordBatch, block_id: int
    ) -> Iterator[pa.RecordBatch]:
        word_hashes, word_counts = _hash_words(docs["text"])
        positions = self._candidate_places(docs, word_counts)
        if not len(positions):
            return
        window_hashes = _hash_windows(word_hashes, self.length, _MULTIPLIERS[0])[
            positions
        ]
        # Store the bucket in the high 32 bits so that one sort orders by bucket, then fingerprint.
        sort_keys = [
            ((window_hashes >> 32) * self.buckets >> 32 << 32)
            | (window_hashes & 0xFFFFFFFF)
        ]
        if self.is_last:
            sort_keys.append(
                _hash_windows(word_hashes, self.length, _MULTIPLIERS[1])[positions]
            )
        order, is_first, is_repeated = _sort_and_flag_duplicates(sort_keys)
        unique_indices = order[is_first]
        packed_keys = sort_keys[0][unique_indices]
        bucket_starts = np.flatnonzero(
            np.diff((packed_keys >> 32).view(np.int64), prepend=-1)
        )
        bucket_offsets = np.append(bucket_starts, len(unique_indices))
        yield _build_message_batch(
            bucket=packed_keys[bucket_starts] >> 32,
            block=np.full(len(bucket_starts), block_id),
            names=to_binary_array(packed_keys.astype(np.uint32), bucket_offsets),
            checks=(
                to_binary_array(sort_keys[1][unique_indices], bucket_offsets)
                if self.is_last
                else None
            ),
            places=to_binary_array(positions[unique_indices], bucket_offsets),
        )
        repeat_mask = np.zeros(len(word_hashes), bool)
        repeat_mask[positions[order[is_repeated]]] = True
        yield _build_message_batch(
            bucket=[-1 - xxhash.xxh32_intdigest(str(block_id).encode())],
            block=[block_id],
            keys=[docs["key"].to_pylist()],
            sizes=[word_counts],
            repeats=[np.packbits(repeat_mask).tobytes()],
        )

    def _candidate_places(
        self, docs: pa.RecordBatch, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the start position of each candidate window, as a word offset within the block."""
        starts = sizes_to_offsets(word_counts)[:-1]
        if "spans" in docs.schema.names:
            doc_indices, span_starts, span_ends = _flatten_spans(docs["spans"])
            starts = starts[doc_indices] + span_starts
            word_counts = span_ends - span_starts
        return concatenated_ranges(
            starts, (word_counts - self.length + 1).clip(min=0)
        ).astype(np.uint32)

    def _compare(self, packets: pa.Table) -> pa.Table:
        """Return, for each packet, the positions whose window also occurs in another block.

        Manifests have their own negative bucket ids and pass through unchanged.
        """
        if packets["names"].null_count:
            return packets.select(_MESSAGE_SCHEMA.names).cast(_MESSAGE_SCHEMA)
        sort_keys = [flatten_bytes(packets["names"])[0].view(np.uint32)]
        if self.is_last:
            sort_keys.append(flatten_bytes(packets["checks"])[0].view(np.uint64))
        order, _, is_repeated = _sort_and_flag_duplicates(sort_keys)
        match_indices = np.sort(order[is_repeated])
        position_bytes, byte_offsets = flatten_bytes(packets["places"])
        match_offsets = np.searchsorted(match_indices, byte_offsets // 4)
        matches = _build_message_batch(
            block=packets["block"].to_numpy(),
            places=to_binary_array(
                position_bytes.view(np.uint32)[match_indices], match_offsets
            ),
        )
        return pa.table(matches).filter(np.diff(match_offsets) > 0)

    def _stretches(self, messages: pa.Table) -> pa.Table:
        manifest = messages.filter(messages["keys"].is_valid())
        keys = manifest["keys"][0].values
        doc_starts = sizes_to_offsets(manifest["sizes"][0].values.to_numpy())
        repeat_mask = np.unpackbits(flatten_bytes(manifest["repeats"])[0])
        repeat_mask[
            flatten_bytes(messages["places"].drop_null())[0].view(np.uint32)
        ] = 1
        positions = np.flatnonzero(repeat_mask)
        doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
        # Candidate spans need a repeat at every position; the final level merges overlapping or
        # adjacent windows into one span.
        max_gap = self.window if self.is_last else 1
        is_span_start = (np.diff(positions, prepend=0) > max_gap) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        starts = positions[is_span_start]
        ends = positions[np.roll(is_span_start, -1)] + self.length
        is_long_enough = ends - starts >= self.window
        doc_indices = doc_indices[is_span_start][is_long_enough]
        spans = pa.StructArray.from_arrays(
            [
                starts[is_long_enough] - doc_starts[doc_indices],
                ends[is_long_enough] - doc_starts[doc_indices],
            ],
            ["start", "end"],
        )
        unique_doc_indices, span_counts = np.unique(doc_indices, return_counts=True)
        return pa.table(
            {
                "key": keys.take(unique_doc_indices),
                "spans": to_list_array(span_counts, spans),
            }
        )


# Odd constants with well-mixed bits; each defines one family of window hashes.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    dict_encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    return hashes[dict_encoded.indices.to_numpy()], word_counts


def _hash_windows(word_hashes: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """Hash each sliding window of ``length`` words by combining the hashes of its two halves."""
    if length == 1:
        return word_hashes
    half_hashes = _hash_windows(word_hashes, (length + 1) // 2, multiplier)
    shift = length // 2
    mixed = half_hashes[:-shift] * np.uint64(multiplier)
    mixed += half_hashes[shift:]
    mixed ^= mixed >> 29
    mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 32
    return mixed


def _sort_and_flag_duplicates(
    columns: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices and, in sorted order, first-occurrence and repeated-value masks."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    is_first = np.zeros(len(order), bool)
    is_first[0] = True
    for column in columns:
        values = column[order]
        is_first[1:] |= values[1:] != values[:-1]
    return order, is_first, ~(is_first & np.roll(is_first, -1))


def _build_message_batch(**columns: object) -> pa.RecordBatch:
    nulls = [None] * len(columns["block"])
    all_columns = {name: columns.get(name) for name in _MESSAGE_SCHEMA.names}
    return pa.record_batch(
        {
            name: nulls if values is None else values
            for name, values in all_columns.items()
        },
        _MESSAGE_SCHEMA,
    )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return row_indices, starts, ends


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    can_start_word = np.append(True, ~in_word)
    can_start_word[offsets] = True
    word_starts = np.append(np.flatnonzero(in_word & can_start_word[:-1]), len(data))
    doc_word_offsets = np.searchsorted(word_starts, offsets)

    doc_indices, starts, ends = _flatten_spans(spans)
    byte_starts = word_starts[doc_word_offsets[doc_indices] + starts]
    byte_ends = np.minimum(
        word_starts[doc_word_offsets[doc_indices] + ends], offsets[doc_indices + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    return pa.StructArray.from_arrays(
        [
            to_binary_array(
                retained_bytes,
                offsets - sizes_to_offsets(sum_per_document(byte_ends - byte_starts)),
            ),
            np.diff(doc_word_offsets),
            sum_per_document(ends - starts),
        ],
        ["kept", "n_words", "n_removed"],
    )
