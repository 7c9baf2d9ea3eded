"""Small synthetic corpora and comparison helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.arrow import create_local_df

Document = tuple[int | None, str | None]

# Null, empty and blank texts, null ids, a duplicate row, a reused id, and unusual characters.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, "a text without an id"),
    (903, "this row comes twice"),
    (903, "this row comes twice"),
    (903, "but its id has another text too"),
    (-904, "ÉCOLE école İstanbul ΟΔΟΣ 日本語 😀 nul\x00byte\x1fend\x85"),
    (2**62, "word"),
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key KEY_ finding result place part parts spans word words number copies salt start fingerprint"
    " original a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words. Texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, tasks: int = 3
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = [dict(zip(column_names, row)) for row in rows]
    return create_local_df(spark, records, schema, len(records) // tasks + 1).coalesce(
        tasks
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the ``COLLIDING_COLUMN_NAMES`` columns."""
    extra_columns = {name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES}
    return make_df(spark, rows, "doc_id BIGINT, text STRING").withColumns(extra_columns)


def collect_documents(df: DataFrame) -> Counter[Document]:
    """Count the ``(doc_id, text)`` pairs, asserting that the extra columns are unchanged."""
    assert df.columns[: 2 + len(COLLIDING_COLUMN_NAMES)] == [
        "doc_id",
        "text",
        *COLLIDING_COLUMN_NAMES,
    ]
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES)
    return Counter((row.doc_id, row.text) for row in rows)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
