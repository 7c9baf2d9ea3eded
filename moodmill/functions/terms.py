"""Arrow UDFs for stemming, term extraction and feature hashing.

``tokens`` arguments expect the space-separated text returned by ``token_text``. Each Arrow batch
is dictionary-encoded, so Python processes each distinct word once per batch and words are never
shuffled. Skewed word frequencies therefore do not affect the cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from moodmill.domain import FEATURE_COUNT, HASH_BITS
from moodmill.functions.arrow import apply_arrow, to_list_array
from moodmill.functions.hashing import term_hash
from moodmill.functions.porter import stem

MIN_TERM_LENGTH = 2

# Stored models were trained with the literal stop word "english", not an English stop word list.
DEFAULT_STOP_WORDS = frozenset({"english"})

VECTOR_TYPE = (
    StructType()
    .add("features", ArrayType(IntegerType()))
    .add("weights", ArrayType(DoubleType()))
)
_COUNTS_FIELD = StructField("occurrences", ArrayType(LongType()))
_TERM_COUNT_TYPE = StructType().add("term", StringType()).add("occurrences", LongType())


@dataclass(frozen=True)
class TermConfig:
    """Settings for normalizing lowercase tokens to terms and hashing terms to feature indices."""

    stemming: bool = True
    stop_words: frozenset[str] = DEFAULT_STOP_WORDS
    bits: int = HASH_BITS

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= HASH_BITS:
            raise ValueError(f"bits must be between 1 and {HASH_BITS}, not {self.bits}")

    def term(self, token: str) -> str | None:
        """Return the token's normalized term, or None if it is too short or a stop word."""
        word = stem(token) if self.stemming else token
        return (
            word
            if len(word) >= MIN_TERM_LENGTH and word not in self.stop_words
            else None
        )

    def feature(self, token: str) -> int | None:
        """Return the hash bucket of the token's term, or None if the token is filtered out."""
        term = self.term(token)
        return None if term is None else term_hash(term) % (1 << self.bits)


DEFAULT_TERM_CONFIG = TermConfig()


def token_stem(token: Column | str) -> Column:
    """Return the stem of a lowercase token."""
    return apply_arrow(
        lambda words: _map_distinct_words(stem, words, pa.string()), StringType(), token
    )


def token_term(token: Column | str, config: TermConfig = DEFAULT_TERM_CONFIG) -> Column:
    """Return the normalized term of a lowercase token, or null if it is filtered out."""
    return apply_arrow(
        lambda words: _map_distinct_words(config.term, words, pa.string()),
        StringType(),
        token,
    )


def token_feature(
    token: Column | str, config: TermConfig = DEFAULT_TERM_CONFIG
) -> Column:
    """Return the feature index of a lowercase token, or null if it is filtered out."""
    return apply_arrow(
        lambda words: _map_distinct_words(config.feature, words, pa.int32()),
        IntegerType(),
        token,
    )


def term_feature(term: Column | str) -> Column:
    """Return the feature index of a term."""

    def hash_terms(terms: pa.Array) -> pa.Array:
        return _map_distinct_words(
            lambda word: term_hash(word) % FEATURE_COUNT, terms, pa.int32()
        )

    return apply_arrow(hash_terms, IntegerType(), term)


def stemmed_text(tokens: Column | str) -> Column:
    """Stem the tokens and join them with single spaces, preserving order."""

    def stem_batch(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        stems = _map_distinct_words(stem, words.values, pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, stems), " ")

    return apply_arrow(stem_batch, StringType(), tokens)


def term_counts(
    tokens: Column | str, config: TermConfig = DEFAULT_TERM_CONFIG
) -> Column:
    """Count each distinct term, returning an array of ``(term, occurrences)`` structs."""

    def count_terms(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        terms = _map_distinct_words(
            config.term, words.values, pa.string()
        ).dictionary_encode()
        row_indices, codes, counts = _count_per_row(words, terms.indices)
        pairs = pa.StructArray.from_arrays(
            [terms.dictionary.take(codes), counts], _TERM_COUNT_TYPE.names
        )
        return to_list_array(np.bincount(row_indices, minlength=len(texts)), pairs)

    return apply_arrow(count_terms, ArrayType(_TERM_COUNT_TYPE), tokens)


def hashed_vector(
    tokens: Column | str,
    config: TermConfig = DEFAULT_TERM_CONFIG,
    *,
    with_counts: bool = False,
) -> Column:
    """Build an L2-normalized term-frequency vector of ascending ``features`` and their ``weights``.

    Text without terms yields two empty arrays. ``with_counts`` adds the raw ``occurrences``.
    """
    result_type = (
        StructType([*VECTOR_TYPE, _COUNTS_FIELD]) if with_counts else VECTOR_TYPE
    )
    return apply_arrow(
        lambda texts: vectorize(texts, config, result_type), result_type, tokens
    )


def vectorize(
    texts: pa.Array,
    config: TermConfig = DEFAULT_TERM_CONFIG,
    result_type: StructType = VECTOR_TYPE,
) -> pa.StructArray:
    """Compute ``hashed_vector`` directly on an Arrow array, for tasks already running in Python."""
    words = _split_lowercase_words(texts)
    buckets = _map_distinct_words(config.feature, words.values, pa.int32())
    row_indices, features, counts = _count_per_row(words, buckets)
    norms = np.sqrt(np.bincount(row_indices, weights=counts**2))
    fields = {
        "features": features,
        "weights": counts / norms[row_indices],
        "occurrences": counts,
    }
    lengths = np.bincount(row_indices, minlength=len(texts))
    field_arrays = [to_list_array(lengths, fields[name]) for name in result_type.names]
    return pa.StructArray.from_arrays(field_arrays, result_type.names)


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(pc.ascii_lower(texts), " ")


def _map_distinct_words(func, words: pa.Array, result_type: pa.DataType) -> pa.Array:
    """Map ``func`` over the words, calling it only once per distinct word."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array([func(word) for word in distinct_words], result_type).take(
        encoded.indices
    )


def _count_per_row(words: pa.ListArray, codes: pa.Array) -> tuple[np.ndarray, ...]:
    """Count non-null word codes per row; return (row, code, count) arrays sorted by row, code."""
    row_indices = pc.list_parent_indices(words).filter(codes.is_valid()).to_numpy()
    packed_keys, counts = np.unique(
        row_indices << 32 | codes.drop_null().to_numpy(), return_counts=True
    )
    return packed_keys >> 32, packed_keys.astype(np.int32), counts
