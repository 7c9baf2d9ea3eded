"""Detect benchmark contamination in training documents using only built-in Spark functions.

The hashes of all benchmark windows are broadcast as a set and probed at every word position during
the corpus scan. Only hash matches are kept as candidates. These are then verified against the
benchmark word for word, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.findings import left_join_findings
from moodmill.llm.frames import (
    checkpoint_and_clean_shuffle,
    document_key,
    quoted_col,
    text_or_empty,
)
from moodmill.llm.skew import salted_join

# ASCII alphanumerics and all non-ASCII characters. Explicit ranges are much slower in Java regex.
_WORD_CHARS = r"\p{Alnum}\P{ASCII}"
# Per-row overhead in a broadcast hash table, excluding string data.
_ROW_BYTES = 64

# Hashing lowercases all letters for speed. Verification lowercases only A-Z.
_WINDOW_HASH = "xxhash64(slice(codes, start + 1, length))"
_WINDOW_TEXT = (
    "translate(array_join(slice(words, start + 1, length), ' '),"
    f" '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items (``item_id``, ``text``) and contamination detection settings.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Items without words never match. A document is contaminated if windows cover at least
    ``contaminated_percent`` of its words. Broadcasts are capped at ``broadcast_bytes``: a larger
    hash set is sharded, with one scan per shard, and candidates are verified with a shuffle join.
    """

    items: DataFrame
    window_words: int = 13
    contaminated_percent: float = 5
    broadcast_bytes: int = 256 << 20


def detect_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report which words of each document are covered by a benchmark window.

    Columns: ``doc_id``, ``key``, ``n_words``, ``n_hit``, ``spans`` (disjoint word ranges, end
    exclusive), ``items`` (sorted string ids), ``contaminated`` and ``copies`` (input row count).

    Null and empty texts have no words and are clean. Texts are never truncated. Rows are
    deduplicated by id and text, with a null id treated as a regular value. Items with a null id
    count towards hits but are not listed, and duplicate items are listed once. With an empty
    benchmark all documents are clean, and empty input returns no rows. Other columns in either
    table are ignored.
    """
    windows = checkpoint_and_clean_shuffle(_build_benchmark_windows(benchmark))
    row_text_bytes = F.octet_length(F.concat_ws("", "window", "item"))
    num_windows, text_bytes = windows.agg(F.count("*"), F.sum(row_text_bytes)).first()
    tokenized = docs.select(
        quoted_col(id_col).alias("doc_id"),
        document_key(id_col, text_col).alias("key"),
        _words(text_or_empty(text_col)).alias("words"),
    )
    num_shards = max(1, math.ceil(num_windows * _ROW_BYTES / benchmark.broadcast_bytes))
    shards = (
        windows.filter(F.pmod("hash", F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    scans = [
        checkpoint_and_clean_shuffle(_find_candidate_windows(tokenized, shard))
        for shard in shards
    ]

    candidates = reduce(DataFrame.union, scans).filter("window IS NOT NULL")
    window_lookup = windows.drop("opener", "hash")
    if num_windows * _ROW_BYTES + (text_bytes or 0) <= benchmark.broadcast_bytes:
        hits = candidates.join(F.broadcast(window_lookup), "window")
    else:
        hits = salted_join(candidates, window_lookup, "window", spread_by="key")
    all_docs = scans[0].filter("is_first").select("doc_id", "key", "n_words")
    return _aggregate_hits(
        hits.unionByName(all_docs, allowMissingColumns=True), benchmark
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``detect_contamination``. Duplicates are kept or dropped together."""
    report = detect_contamination(docs, benchmark, id_col=id_col, text_col=text_col)
    findings = checkpoint_and_clean_shuffle(
        report.filter("contaminated").select("key", "copies", "contaminated")
    )
    joined, flag_col = left_join_findings(
        docs, findings, "contaminated", id_col, text_col
    )
    return joined.filter(F.isnull(flag_col)).drop(flag_col)


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: Benchmark,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows.

    Texts without hits (including nulls) and all other columns are unchanged.
    """
    report = detect_contamination(docs, benchmark, id_col=id_col, text_col=text_col)
    findings = checkpoint_and_clean_shuffle(
        report.filter("n_hit > 0").select("key", "copies", "spans")
    )
    joined, spans_col = left_join_findings(docs, findings, "spans", id_col, text_col)
    text = quoted_col(text_col)
    spans = F.col(spans_col)
    cleaned_text = F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    return joined.withColumn(text_col, cleaned_text).drop(spans_col)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{_WORD_CHARS}]+"), 0)


def _explode_word_positions(rows: DataFrame) -> DataFrame:
    """Hash ``words`` into ``codes`` and emit one row per ``start`` position (at least one)."""
    hashed = rows.selectExpr(
        "*", "transform(words, word -> xxhash64(lower(word))) AS codes"
    )
    return hashed.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS start"
    )


def _build_benchmark_windows(benchmark: Benchmark) -> DataFrame:
    items = benchmark.items.select(
        F.col("item_id").cast("string").alias("item"),
        _words(text_or_empty("text")).alias("words"),
    )
    return (
        _explode_word_positions(items)
        .withColumn("length", F.least(F.size("words"), F.lit(benchmark.window_words)))
        .filter("length > 0 AND start + length <= size(words)")
        .selectExpr(
            "item",
            "length",
            "codes[start] AS opener",
            f"{_WINDOW_HASH} AS hash",
            f"{_WINDOW_TEXT} AS window",
        )
        .distinct()
    )


def _find_candidate_windows(tokenized: DataFrame, windows: DataFrame) -> DataFrame:
    """Return document windows matching a benchmark hash, plus one ``is_first`` row per document.

    Each position is checked only at the lengths of windows that start with the same word, so
    short items of varying lengths do not multiply the work.
    """
    first_word_lookup = windows.groupBy("opener").agg(
        F.collect_set("length").alias("lengths")
    )
    hash_set = windows.select(F.col("hash").alias("known")).distinct()
    return (
        _explode_word_positions(tokenized)
        .join(
            F.broadcast(first_word_lookup), F.expr("get(codes, start) = opener"), "left"
        )
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn(
            "hash", F.expr(f"if(start + length <= size(words), {_WINDOW_HASH}, NULL)")
        )
        .join(F.broadcast(hash_set), F.expr("hash = known"), "left")
        .withColumn("is_first", F.expr("start = 0 AND length <=> get(lengths, 0)"))
        .filter("known IS NOT NULL OR is_first")
        .selectExpr(
            "doc_id",
            "key",
            "bigint(size(words)) AS n_words",
            "is_first",
            "start",
            f"if(known IS NULL, NULL, {_WINDOW_TEXT}) AS window",
        )
    )


def _aggregate_hits(hits: DataFrame, benchmark: Benchmark) -> DataFrame:
    hit_span = "if(length IS NULL, NULL, struct(start, start + length AS end))"
    # Merge intervals: with bounds sorted separately, a start beyond the previous end marks a gap.
    starts = "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true))"
    ends = "filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true))"
    n_hit = F.col("n_hit")
    threshold_percent = benchmark.contaminated_percent
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= threshold_percent * F.col("n_words")
    )
    return (
        hits.groupBy("doc_id", "key", "n_words")
        .agg(
            F.expr(f"collect_set({hit_span}) AS places"),
            F.sort_array(F.collect_set("item")).alias("items"),
            F.expr("count_if(length IS NULL) AS copies"),
        )
        .withColumns(
            {"starts": F.sort_array("places.start"), "ends": F.sort_array("places.end")}
        )
        .selectExpr(
            "*", f"zip_with({starts}, {ends}, (start, end) -> struct(start, end)) spans"
        )
        .selectExpr(
            "*", "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit"
        )
        .withColumn("contaminated", is_contaminated)
        .select(
            "doc_id",
            "key",
            "n_words",
            "n_hit",
            "spans",
            "items",
            "contaminated",
            "copies",
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    words = F.regexp_extract_all(text, F.lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0)
    # Passing the words as a lambda argument splits the text once instead of once per span.
    body = F.transform(F.array(words), concat_unmatched_words)[0]
    return F.concat(F.regexp_extract(text, f"^[^{_WORD_CHARS}]*", 0), body)
