"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's reference text. Encoding
a phrase costs log2 of the reference length, so the total cost per byte estimates the cross-entropy.
The language with the lowest cross-entropy is predicted. Reference texts are sampled and compiled
into suffix automata on the executors. The automata are broadcast, so prediction needs no shuffle.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions.arrow import create_lookup_df
from moodmill.llm.frames import quoted_col, text_or_empty, with_struct_fields
from moodmill.llm.suffix_automaton import PADDING, SuffixAutomaton
from moodmill.llm.texts import sizes_to_offsets, apply_per_slice, normalise_texts
from moodmill.session import ship_package

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARACTERS = 256
# Parsing restarts at this interval so that a long text can be processed in parallel lanes.
_LANE_BYTES = 256
_SLICE_BYTES = 8 << 20
_OVERSAMPLING = 4


class LanguageProfile(NamedTuple):
    name: str
    specimen_bytes: int
    automaton: SuffixAutomaton


def fit_languages(
    labelled_docs: DataFrame,
    *,
    bytes_per_language: int = 64 << 10,
    total_bytes: int = 4 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageProfile]:
    """Build one profile per language from a uniform, hash-based sample of its passages.

    The sample is capped at ``bytes_per_language`` for each language and ``total_bytes`` overall.
    The model uses at most 36 bytes per sampled byte, which bounds the broadcast size.
    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    spark = labelled_docs.sparkSession
    ship_package(spark)
    texts = (
        labelled_docs.select(
            quoted_col(lang_col).cast("string").alias("lang"),
            quoted_col(text_col).alias("text"),
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumns({"digest": F.xxhash64("text"), "characters": F.length("text")})
    )
    max_languages = total_bytes // _PASSAGE_CHARACTERS
    sizes = (
        texts.drop("text")
        .distinct()
        .groupBy("lang")
        .sum("characters")
        .take(max_languages + 1)
    )
    if len(sizes) > max_languages:
        raise ValueError(
            f"total_bytes={total_bytes} is enough for {max_languages} languages only"
        )
    if not sizes:
        return []
    max_bytes = min(bytes_per_language, total_bytes // len(sizes))
    target_chars = _OVERSAMPLING * max(max_bytes, 16 * _PASSAGE_CHARACTERS)
    sample_rates = [
        {"lang": lang, "share": target_chars / num_chars} for lang, num_chars in sizes
    ]
    profiles = (
        texts.join(
            create_lookup_df(spark, sample_rates, "lang STRING, share DOUBLE"), "lang"
        )
        .selectExpr(
            "*", f"explode(sequence(1, characters, {_PASSAGE_CHARACTERS})) AS start"
        )
        .selectExpr("*", "xxhash64(digest, start) / pow(2, 64) + 0.5 AS draw")
        .where("draw <= share")
        .selectExpr(
            "lang", "draw", f"substring(text, start, {_PASSAGE_CHARACTERS}) AS passage"
        )
        .distinct()
        .repartition(len(sizes), "lang")
        .groupBy("lang")
        .applyInArrow(
            lambda passages: _build_profile(passages, max_bytes), _PROFILE_SCHEMA
        )
        .toArrow()
        .sort_by("lang")
    )
    return [
        LanguageProfile(
            lang.as_py(),
            size.as_py(),
            SuffixAutomaton(*(a.values.to_numpy() for a in edges)),
        )
        for lang, size, *edges in zip(*profiles.columns)
    ]


def identify_language(
    docs: DataFrame, profiles: list[LanguageProfile], *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and ``bits_per_byte`` columns.

    Null texts and texts without letters get ``und``, a score of 0 and null ``bits_per_byte``, as do
    all texts if ``profiles`` is empty. Texts are never truncated. Ties are broken by language name.
    Each prediction depends only on the row's text, so duplicate rows and nulls in other columns are
    preserved, and empty input returns no rows. Existing columns with the output names are replaced.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    result_schema = StructType.fromDDL(
        "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    )
    prediction = apply_per_slice(
        lambda texts: _predict_languages(texts, broadcast_profiles.value),
        result_schema,
        text_or_empty(text_col),
        slice_bytes=_SLICE_BYTES,
    )
    return with_struct_fields(docs, prediction, result_schema.names)


_PROFILE_SCHEMA = "lang STRING, size BIGINT, sources ARRAY<INT>, symbols ARRAY<INT>, targets ARRAY<INT>"


def _build_profile(passages: pa.Table, max_bytes: int) -> pa.Table:
    sample = passages.sort_by([("draw", "ascending"), ("passage", "ascending")])[
        "passage"
    ]
    reference = normalise_texts(pa.array([" ".join(sample.to_pylist())]))[0][
        :max_bytes
    ].tobytes()
    edges = {
        name: [array] for name, array in SuffixAutomaton.of(reference)._asdict().items()
    }
    return pa.table({"lang": passages["lang"][:1], "size": [len(reference)], **edges})


def _predict_languages(texts: pa.Array, profiles: list[LanguageProfile]) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    if profiles and has_letter.any():
        content, sizes = normalise_texts(texts.filter(has_letter))
        phrase_bits = np.array(
            [math.log2(profile.specimen_bytes + 1) for profile in profiles]
        )
        bits = _count_phrases(content, sizes, profiles) * phrase_bits
        min_bits = bits.min(axis=1)
        labels[has_letter] = np.array([profile.name for profile in profiles])[
            bits.argmin(axis=1)
        ]
        # Softmax: each extra phrase relative to the best language divides a language's odds by e.
        scores[has_letter] = 1 / np.exp(
            (min_bits[:, None] - bits) / phrase_bits.max()
        ).sum(axis=1)
        entropies[has_letter] = min_bits / sizes
    columns = [
        pa.array(labels, pa.string()),
        scores,
        pa.array(entropies, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _count_phrases(
    content: np.ndarray, sizes: np.ndarray, profiles: list[LanguageProfile]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    lane_offsets = sizes_to_offsets(-(-sizes // _LANE_BYTES))
    lane_lengths = np.full(lane_offsets[-1], _LANE_BYTES, np.int16)
    lane_lengths[lane_offsets[1:] - 1] = (sizes - 1) % _LANE_BYTES + 1
    lanes = np.full((len(lane_lengths), _LANE_BYTES), PADDING, np.uint8)
    lanes[np.arange(_LANE_BYTES, dtype=np.int16) < lane_lengths[:, None]] = content
    # Transpose in square tiles so that each copy fits in the CPU cache.
    tiles = np.split(lanes, range(_LANE_BYTES, len(lanes), _LANE_BYTES))
    lanes = np.hstack([tile.T.copy() for tile in tiles])
    phrase_counts = (profile.automaton.count_phrases(lanes) for profile in profiles)
    return np.column_stack(
        [np.add.reduceat(counts, lane_offsets[:-1]) for counts in phrase_counts]
    )
