"""Custom stop word filtering for space-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.terms import (
    MIN_TERM_LENGTH,
    TermConfig,
    hashed_vector,
    stemmed_text,
)

MAX_INLINE_WORDS = 10_000
_NUM_SALT_BUCKETS = 32


class StopList:
    """Stop words from a single-column DataFrame, trimmed and lower-cased but not stemmed.

    Small lists are inlined in the query plan to avoid a shuffle. Larger lists remain a DataFrame
    and are applied with a join.
    """

    def __init__(
        self, words: DataFrame, largest_inline: int = MAX_INLINE_WORDS
    ) -> None:
        # Cleaned text has only these characters, so other entries could never match.
        self._words = (
            words.selectExpr("lower(trim(word)) AS word")
            .filter(r"word RLIKE r'\A[a-z_]+\z'")
            .distinct()
        )
        head = sorted(row.word for row in self._words.take(largest_inline + 1))
        self._inline = head if len(head) <= largest_inline else None

    def apply(self, df: DataFrame, text_col: str, key: str) -> DataFrame:
        """Remove stop words and words shorter than ``MIN_TERM_LENGTH`` from ``text_col``.

        ``key`` must be unique per row. The added ``removed`` column counts occurrences of stop
        words that meet the minimum length.
        """
        words_sql = (
            f"filter(split({text_col}, ' '), word -> length(word) >= {MIN_TERM_LENGTH})"
        )
        df = df.withColumn("words", F.expr(words_sql))
        if self._inline is None:
            df = df.join(self._listed_words(df, key), key, "left")
            is_stop_word = "coalesce(array_contains(listed, word), false)"
        else:
            literals = ", ".join(map(repr, self._inline))
            is_stop_word = f"word IN ({literals})" if literals else "false"
        return (
            df.withColumn(
                "unlisted", F.expr(f"filter(words, word -> NOT {is_stop_word})")
            )
            .withColumn(
                "removed", F.expr("CAST(size(words) - size(unlisted) AS BIGINT)")
            )
            .withColumn(text_col, F.array_join("unlisted", " "))
            .drop("words", "listed", "unlisted")
        )

    def with_vector(
        self,
        df: DataFrame,
        tokens_col: str,
        key: str,
        alias: str,
        *,
        stemming: bool = True,
    ) -> DataFrame:
        """Add column ``alias``: the hashed vector of ``tokens_col``, excluding these stop words."""
        if self._inline is not None:
            config = TermConfig(stemming, frozenset(self._inline))
            return df.withColumn(alias, hashed_vector(tokens_col, config))
        words = df.withColumn(
            alias, stemmed_text(tokens_col) if stemming else F.lower(tokens_col)
        )
        passthrough_config = TermConfig(stemming=False, stop_words=frozenset())
        filtered = self.apply(words, alias, key).drop("removed")
        return filtered.withColumn(alias, hashed_vector(alias, passthrough_config))

    def _listed_words(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's stop words. The join is salted to reduce skew from frequent words."""
        salt_sql = f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt"
        return (
            df.selectExpr(key, "explode(array_distinct(words)) AS word")
            .withColumn("salt", F.pmod(F.hash(key), F.lit(_NUM_SALT_BUCKETS)))
            .join(
                self._words.selectExpr("word", salt_sql), ["word", "salt"], "left_semi"
            )
            .groupBy(key)
            .agg(F.collect_list("word").alias("listed"))
        )
