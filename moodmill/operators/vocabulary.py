"""Corpus-wide reports on cleaning, tokens and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.cleaning import CLEANING_RULES
from moodmill.functions.terms import (
    term_counts,
    term_feature,
    token_feature,
    token_stem,
    token_term,
)
from moodmill.functions.tokens import split_words, token_text
from moodmill.operators.features import with_vectors
from moodmill.operators.tallies import sketch_merge_salt

DICTIONARY_SCHEMA = (
    "token STRING, stem STRING, feature INT, occurrences BIGINT, first_batch_id BIGINT,"
    " last_batch_id BIGINT"
)

# 2^15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def cleaning_steps(tweets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per tweet and cleaning rule that changed it, with the resulting ``text``."""
    change_exprs = [
        f"nullif(text_{n + 1}, text_{n})" for n in range(len(CLEANING_RULES))
    ]
    steps_expr = f"posexplode(array({', '.join(change_exprs)})) AS (rule_number, text)"
    return (
        _with_cleaning_steps(tweets)
        .selectExpr(*keep_cols, steps_expr)
        .filter("text IS NOT NULL")
    )


def cleaning_rule_impact(tweets: DataFrame) -> DataFrame:
    """Count the tweets changed and characters removed by each cleaning rule."""
    impact_exprs = [
        f"""struct({n} AS rule_number,
                   count_if(text_{n} != text_{n + 1}) AS tweets_changed,
                   coalesce(sum(length(text_{n}) - length(text_{n + 1})), 0) AS chars_removed)"""
        for n in range(len(CLEANING_RULES))
    ]
    return _with_cleaning_steps(tweets).selectExpr(
        f"inline(array({', '.join(impact_exprs)}))"
    )


def count_tokens(tweets: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last batch ID of each lowercased token."""
    tokens = F.explode(split_words(F.lower(token_text("tweet"))))
    return (
        tweets.select("batch_id", tokens.alias("token"))
        .groupBy("token")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min(batch_id) AS first_batch_id"),
            F.expr("max(batch_id) AS last_batch_id"),
        )
    )


def build_stem_table(tweets: DataFrame) -> DataFrame:
    """Return the vocabulary with stems, aggregating first so each token is stemmed only once."""
    return count_tokens(tweets).select(
        "token", token_stem("token").alias("stem"), "occurrences"
    )


def build_term_table(tweets: DataFrame) -> DataFrame:
    """Return each distinct term with its feature index and occurrence count."""
    return (
        count_tokens(tweets)
        # The explode blocks predicate pushdown, which would otherwise stem every token twice.
        .select(F.explode(F.array(token_term("token"))).alias("term"), "occurrences")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.expr("sum(occurrences) AS occurrences"))
        .select("term", term_feature("term").alias("feature"), "occurrences")
    )


def find_hash_collisions(terms: DataFrame) -> DataFrame:
    """Return the rows from ``build_term_table`` that share a feature index with another term."""
    return terms.selectExpr(
        "*", "count(*) OVER (PARTITION BY feature) AS terms_in_feature"
    ).filter("terms_in_feature > 1")


def build_dictionary_entries(tweets: DataFrame) -> DataFrame:
    """Build dictionary entries from the given tweets only."""
    return count_tokens(tweets).withColumns(
        {"stem": token_stem("token"), "feature": token_feature("token")}
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge dictionary entries by token, summing occurrences and combining batch ID ranges."""
    return entries.groupBy("token", "stem", "feature").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("min(first_batch_id) AS first_batch_id"),
        F.expr("max(last_batch_id) AS last_batch_id"),
    )


def vocabulary_growth(tweets: DataFrame) -> DataFrame:
    """Return cumulative counts of tweets, distinct terms and distinct features by batch.

    Tweet counts are exact and distinct counts are approximate. Only HyperLogLog sketches are
    shuffled, and the running union processes two sketches per batch.
    """
    cumulative_window = "OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING)"
    return (
        with_vectors(tweets)
        .withColumn("counts", term_counts(token_text("tweet")))
        .selectExpr(
            "batch_id",
            "posexplode_outer(arrays_zip(counts.term, vector.features)) AS (place, pair)",
        )
        .withColumn("lane", sketch_merge_salt())
        .groupBy("batch_id", "lane")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS tweets"),
            F.expr(f"hll_sketch_agg(pair.term, {_HLL_LG_CONFIG_K}) AS terms"),
            F.expr(f"hll_sketch_agg(pair.features, {_HLL_LG_CONFIG_K}) AS features"),
        )
        .groupBy("batch_id")
        .agg(
            F.expr("sum(tweets) AS tweets"),
            F.expr("hll_union_agg(terms) AS terms"),
            F.expr("hll_union_agg(features) AS features"),
        )
        .selectExpr(
            "batch_id",
            f"sum(tweets) {cumulative_window} AS tweets",
            f"hll_sketch_estimate(hll_union_agg(terms) {cumulative_window}) AS terms",
            f"hll_sketch_estimate(hll_union_agg(features) {cumulative_window}) AS features",
        )
    )


def _with_cleaning_steps(tweets: DataFrame) -> DataFrame:
    """Add ``text_<n>`` columns holding the tweet after the first ``n`` cleaning rules."""
    steps_df = tweets.selectExpr("*", "tweet AS text_0")
    for rule_number, rule in enumerate(CLEANING_RULES):
        steps_df = steps_df.withColumn(
            f"text_{rule_number + 1}", rule(f"text_{rule_number}")
        )
    return steps_df
