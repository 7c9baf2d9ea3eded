import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm import jobs, tokenizing
from moodmill.llm.differencing import partition_balanced, pack_bins
from moodmill.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    generate_text,
)

VOCABULARY = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


def load(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def tokenizer():
    return load(VOCABULARY)


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return tokenizing.IdEncoder(tokenizer.to_str(), word_by_word=True)


def token_id_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total <= capacity
    return sequences


def test_differencing_matches_textbook_partitions():
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_pack_bins_adds_bins_as_needed_and_rejects_oversized_items():
    assert sorted(pack_bins([6] * 5, 10)) == [[0], [1], [2], [3], [4]]
    with pytest.raises(ValueError, match="capacity"):
        pack_bins([11], 10)


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), max_size=80))
def test_pack_bins_assigns_each_item_once_within_capacity(sizes):
    bins = pack_bins(sizes, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in bin_items) <= 50 for bin_items in bins)


SNIPPETS = st.sampled_from(
    [
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "\u0301",
        "'s",
        "Σ",
        "<|endoftext|>",
        "12",
        "Word",
        ".",
        ",",
    ]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(SNIPPETS | st.text(max_size=4)).map("".join), min_size=1, max_size=3
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(
    tokenizer, word_encoder, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        word_encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    )


def test_word_cache_overflow_preserves_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)
    for text in (generate_text(1, 50), generate_text(2, 50), generate_text(1, 80)):
        assert (
            word_encoder.encode(pa.array([text]))[0].as_py()
            == tokenizer.encode(text).ids
        )


def test_sequence_packing_round_trip(spark, tokenizer):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((size, generate_text(size, size)) for size in [*range(60), 20_000]),
    ]
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, rows), VOCABULARY, 1, capacity=100
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS offset", "'mine' AS shard"),
        100,
        shard_pieces=200,
    )
    sequences = validate_and_group_sequences(packed_df.collect(), 100)
    unpacked = Counter()
    for sequence in assemble_sequences(packed_df, 100, pad_id=7).collect():
        chunks = sequences.pop(sequence.sequence_id)
        n_tokens = sum(sequence.lengths)
        padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert sequence.ids[4 * n_tokens :] == b"\7\0\0\0" * padding
        for chunk in chunks:
            ids = sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            unpacked[
                chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(ids), chunk.shard
            ] += 1
    encoded = [(doc_id, token_id_bytes(tokenizer, text)) for doc_id, text in rows]
    assert unpacked == Counter(
        (doc_id, start // 4, len(ids) // 4, ids[start : start + 400], "mine")
        for doc_id, ids in encoded
        for start in range(0, len(ids), 400)
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 3 + doc_id % 4) for doc_id in range(200)]
    single_partition_df = make_df(spark, rows, PIECE_SCHEMA, 1)
    multi_partition_df = make_df(spark, rows[::-1], PIECE_SCHEMA, 5)
    assert sorted(
        pack_chunks(single_partition_df, 16, shard_pieces=50).collect()
    ) == sorted(pack_chunks(multi_partition_df, 16, shard_pieces=50).collect())


def test_heavily_duplicated_chunk_is_distributed_across_shards(spark):
    chunks = pack_chunks(
        make_df(spark, [(1, 0, 1)] * 600, PIECE_SCHEMA), 1000, shard_pieces=25
    ).collect()
    sizes = list(map(len, validate_and_group_sequences(chunks, 1000).values()))
    assert sum(sizes) == 600 and max(sizes) < 100


def test_empty_table(spark):
    assert assemble_sequences(
        pack_chunks(tokenize_into_chunks(make_documents_df(spark, []), VOCABULARY, 1))
    ).isEmpty()


def test_job_packs_each_token_once_with_low_padding_overhead(
    spark, sample, sample_rows, tokenizer
):
    chunks = sorted(jobs.packed_pieces(spark, sample.folder).collect())
    encoded = {
        row["doc_id"]: token_id_bytes(tokenizer, row["text"])
        for row in sample_rows("documents")
    }
    token_counts = Counter()
    for chunk in chunks:
        ids = encoded[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(ids) // 4,
        )
        assert chunk.ids_crc32 == zlib.crc32(ids[4 * chunk.start :][: 4 * chunk.length])
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) // 4 for doc_id, ids in encoded.items()}
    assert token_counts.total() > 0.99 * 2048 * len(
        validate_and_group_sequences(chunks, 2048)
    )
