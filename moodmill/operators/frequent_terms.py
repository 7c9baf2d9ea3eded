"""Frequent terms per class, using a mergeable Misra-Gries summary (Agarwal et al. 2012).

A summary has at most ``MAX_COUNTERS`` rows per class, regardless of vocabulary size. A term's
counter never exceeds its true count and underestimates it by at most ``total / MAX_COUNTERS``,
no matter how the tweets were split across updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.features import explode_tweet_terms
from moodmill.operators.ordering import top_per_group
from moodmill.operators.tallies import merge_counts

MAX_COUNTERS = 1000
SUMMARY_SCHEMA = "sentiment INT, term STRING, occurrences BIGINT, total BIGINT"


def summarize_partitions(tweets: DataFrame) -> DataFrame:
    """Summarize labelled tweets within each partition to avoid shuffling the full vocabulary.

    Occurrences pruned from the counters are recorded under a null ``term``.
    """
    term_counts = explode_tweet_terms(tweets, "sentiment")
    return term_counts.mapInArrow(
        _summarize_batches, "sentiment INT, term STRING, occurrences BIGINT"
    )


def update(summary: DataFrame, partition_summaries: DataFrame) -> DataFrame:
    """Merge the output of ``summarize_partitions`` into a summary.

    Keeps the top ``MAX_COUNTERS`` counters per class. If that limit is reached, the smallest
    retained count is subtracted from each.
    """
    totals = merge_counts(
        summary.select("sentiment", "total").distinct(),
        partition_summaries.selectExpr("sentiment", "occurrences AS total"),
        "sentiment",
    )
    merged = merge_counts(
        summary, partition_summaries.filter("term IS NOT NULL"), "sentiment", "term"
    )
    decrement_sql = (
        f"max(IF(place = {MAX_COUNTERS}, occurrences, 0)) OVER (PARTITION BY sentiment)"
    )
    return (
        top_per_group(merged, "sentiment", "occurrences DESC, term", MAX_COUNTERS)
        .selectExpr(
            "sentiment", "term", f"occurrences - {decrement_sql} AS occurrences"
        )
        .join(F.broadcast(totals), "sentiment")
    )


def report(summary: DataFrame) -> DataFrame:
    """Return all terms with at least 0.2% of their class's occurrences, and none below 0.1%."""
    return summary.filter(f"occurrences * {MAX_COUNTERS} >= total")


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        merged = pa.Table.from_batches([*summary, batch]).group_by(
            ["sentiment", "term"]
        )
        merged = merged.aggregate([("occurrences", "sum")]).rename_columns(
            batch.schema.names
        )
        summary = [
            _prune_counters(
                merged.filter(pc.field("sentiment") == sentiment), batch.schema
            )
            for sentiment in merged["sentiment"].unique()
        ]
    yield from summary


def _prune_counters(term_counts: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Prune one class's counters as in ``update``, recording the pruned count under a null term."""
    ranked = term_counts.drop_null().sort_by(
        [("occurrences", "descending"), ("term", "ascending")]
    )
    counters = ranked["occurrences"][:MAX_COUNTERS].to_numpy()
    if len(counters) == MAX_COUNTERS:
        counters = counters - counters[-1]
    pruned_count = pc.sum(term_counts["occurrences"]).as_py() - counters.sum()
    terms = [*ranked["term"][:MAX_COUNTERS].to_numpy(), None]
    sentiments = pa.repeat(term_counts["sentiment"][0], len(terms))
    return pa.record_batch(
        [sentiments, terms, [*counters, pruned_count]], schema=schema
    )
