"""Per-field or per-section token counts that sum to the document's total.

Encoding each part separately would produce different tokens at the boundaries than a model sees.
Instead, each document is encoded once, token character spans are joined to the part intervals, and
an attribution rule allocates tokens that overlap multiple parts. The join is local to each document
and needs no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions.arrow import to_list_array
from moodmill.llm.frames import unique_column_name, with_struct_fields
from moodmill.llm.texts import sizes_to_offsets, concatenated_ranges, apply_per_slice
from moodmill.llm.tokenizing import (
    GPT2_PATTERN,
    get_offset_encoder,
    broadcast_vocabulary,
)

ATTRIBUTION_RULES = ("first", "last", "most", "split")

_RESULT_SCHEMA = "n_tokens BIGINT, n_crossing BIGINT, part_tokens ARRAY<DOUBLE>"
_SLICE_BYTES = 256 << 10


def split_sentences(text: Column | str) -> Column:
    """Split the text after every newline and every space that follows ``.``, ``!`` or ``?``."""
    return F.regexp_extract_all(
        text, F.lit(r"(?!\z)(?:[^.!?\n]++|[.!?](?! ))*+(?:[.!?] |\n)?"), 0
    )


def count_tokens(
    docs_df: DataFrame,
    parts: Column,
    rank_file: str = "byte_bpe_50k.tiktoken",
    *,
    rule: str = "most",
    pattern: str = GPT2_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing`` and ``part_tokens`` (one token count per part).

    ``parts`` is an array of strings that concatenate to the document, such as
    ``split_sentences("text")`` or ``array("title", "body")``. Depending on ``rule``, a token that
    crosses a boundary is attributed to its ``first`` part, its ``last`` part, the part with
    ``most`` of its characters (the earlier one on ties), or is ``split`` by character overlap.

    A null array has no parts, and null or empty parts have no tokens. Long texts are not truncated,
    and special tokens are encoded as ordinary text. Rows are processed independently, so duplicate
    rows and nulls in other columns pass through, and empty input returns no rows. Existing columns
    with the same names as the output columns are overwritten.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    temp_col_name = unique_column_name(docs_df, "parts")
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    counts_struct = apply_per_slice(
        partial(
            _attribute_tokens,
            broadcast_vocabulary(docs_df.sparkSession, rank_file),
            pattern,
            rule,
        ),
        result_type,
        F.array_join(temp_col_name, ""),
        F.transform(temp_col_name, lambda part: F.coalesce(F.length(part), F.lit(0))),
        slice_bytes=_SLICE_BYTES,
    )
    with_parts_df = docs_df.withColumn(
        temp_col_name, F.coalesce(parts.cast("array<string>"), F.array())
    )
    return with_struct_fields(with_parts_df, counts_struct, result_type.names).drop(
        temp_col_name
    )


def _attribute_tokens(
    ranks: Broadcast, pattern: str, rule: str, texts: pa.Array, part_sizes: pa.Array
) -> pa.Array:
    n_tokens, starts, ends = get_offset_encoder(ranks.value, pattern).spans(texts)
    sizes = part_sizes.flatten().to_numpy()
    char_to_part = np.repeat(np.arange(len(sizes)), sizes)
    first_part = char_to_part[starts]
    last_part = char_to_part[ends - 1]
    crossing_tokens = np.flatnonzero(first_part < last_part)

    # Explode each boundary-crossing token into one (token, part) pair per part that it spans.
    parts_per_token = last_part[crossing_tokens] - first_part[crossing_tokens] + 1
    token_indices = np.repeat(crossing_tokens, parts_per_token)
    part_indices = concatenated_ranges(first_part[crossing_tokens], parts_per_token)
    part_offsets = sizes_to_offsets(sizes)
    overlap = ends[token_indices].clip(max=part_offsets[part_indices + 1]) - starts[
        token_indices
    ].clip(min=part_offsets[part_indices])
    match rule:
        case "first":
            weights = part_indices == first_part[token_indices]
        case "last":
            weights = part_indices == last_part[token_indices]
        case "most":
            weights = np.zeros(len(part_indices))
            weights[
                np.lexsort([-overlap, token_indices])[
                    sizes_to_offsets(parts_per_token)[:-1]
                ]
            ] = 1
        case _:
            weights = overlap / (ends - starts)[token_indices]

    token_counts = np.bincount(
        first_part[first_part == last_part], minlength=len(sizes)
    ).astype(np.float64)
    token_counts += np.bincount(part_indices, weights, len(sizes))
    n_crossing = np.diff(np.searchsorted(crossing_tokens, sizes_to_offsets(n_tokens)))
    part_tokens = to_list_array(
        pc.list_value_length(part_sizes).to_numpy(), token_counts
    )
    return pa.StructArray.from_arrays(
        [n_tokens, n_crossing, part_tokens], ["n_tokens", "n_crossing", "part_tokens"]
    )
