"""Tokens and hashtags of raw tweets, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.cleaning import clean_text

# Fused words that count as two tokens, cut after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_CONTRACTION_PREFIX = rf"(?i) (?=(?:{'|'.join(CONTRACTIONS)})\b)..."


def token_text(tweet: Column | str) -> Column:
    """A raw tweet's tokens in order, case kept, joined by single spaces.

    The term functions take tokens in this form: one string is much cheaper to hand to a Python
    worker than an array of strings.
    """
    spaced = F.concat(F.lit(" "), clean_text(tweet))
    return F.ltrim(F.regexp_replace(spaced, _CONTRACTION_PREFIX, "$0 "))


def split_words(text: Column | str) -> Column:
    """The words of a space-separated text; an empty text has none."""
    return F.array_remove(F.split(text, " "), "")


def tokenize(tweet: Column | str) -> Column:
    """A raw tweet's tokens as an array."""
    return split_words(token_text(tweet))


def hashtags(tweet: Column | str) -> Column:
    """A raw tweet's distinct hashtags, lower-cased and without the mark."""
    tags = F.regexp_extract_all(tweet, F.lit(r"#(\w+)"), 1)
    return F.array_distinct(F.transform(tags, F.lower))
