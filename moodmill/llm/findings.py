"""Join findings back to their source documents while shuffling as little text as possible.

A plain join would shuffle the whole corpus, even if only one document in a thousand has a finding.
Instead, a size-bounded Bloom filter is broadcast first, and only rows that pass it are joined.
Only built-in Spark functions are used.

A *findings* table is materialized and has one row per document ``key``. Its ``copies`` column is
the number of input rows with that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.frames import document_key, unique_column_name
from moodmill.llm.skew import hash_bucket

_MOST_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3

_COPIES_PER_PART = 10_000
_MAX_SKEWED_KEYS = 100_000


class KeyBloomFilter:
    """A blocked Bloom filter on the ``key`` column, stored as a table of up to 2^22 64-bit words.

    There are no false negatives, and the false positive rate is about 1%. The rate increases
    beyond 16 million keys, reaching one third at 100 million.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._size = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        self._words = keys.groupBy(hash_bucket(self._size, "key")).agg(
            F.bit_or(_bloom_mask("key"))
        )

    def passed(self, rows: DataFrame, key: str = "key") -> DataFrame:
        """Return rows whose key may be in the filter."""
        return self._join(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, key: str = "key") -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        bucket_col = unique_column_name(rows, "number")
        word_col = unique_column_name(rows, "word")
        missing_bits = _bloom_mask(key).bitwiseAND(F.bitwise_not(word_col))
        might_contain = (hash_bucket(self._size, key) == F.col(bucket_col)) & (
            missing_bits == 0
        )
        return rows.join(
            F.broadcast(self._words.toDF(bucket_col, word_col)), might_contain, how
        )


def left_join_findings(
    docs: DataFrame, findings: DataFrame, finding_col: str, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left join ``finding_col`` onto ``docs``, with null for documents that have no finding.

    Returns the joined DataFrame and the unique name of the added column. ``docs`` is read twice.
    """
    key = unique_column_name(docs, "key")
    output_col = unique_column_name(docs, "finding")
    keyed = docs.withColumn(key, document_key(id_col, text_col))
    bloom = KeyBloomFilter(findings)
    joined = _join_with_skew_handling(
        bloom.passed(keyed, key), key, findings, finding_col, output_col, "left"
    )
    null_finding = F.lit(None).cast(findings.schema[finding_col].dataType)
    unmatched = bloom.stopped(keyed, key).withColumn(output_col, null_finding)
    return joined.drop(key).union(unmatched.drop(key)), output_col


def inner_join_findings(
    rows: DataFrame, findings: DataFrame, finding_col: str
) -> DataFrame:
    """Inner join ``rows`` with ``findings`` on ``key``, adding ``finding_col``."""
    candidates = KeyBloomFilter(findings).passed(rows)
    return _join_with_skew_handling(
        candidates, "key", findings, finding_col, finding_col, "inner"
    )


def _bloom_mask(key: str) -> Column:
    positions = (
        F.pmod(F.hash(key, F.lit(seed)), F.lit(64)) for seed in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _join_with_skew_handling(
    rows: DataFrame,
    key: str,
    findings: DataFrame,
    finding_col: str,
    output_col: str,
    how: str,
) -> DataFrame:
    """Join ``finding_col`` onto ``rows`` as ``output_col``, salting heavily duplicated keys.

    Duplicates cannot be distinguished by content, so the salt is derived from the source partition
    id. Each finding is replicated across all salt values for its key.
    """
    total_copies, max_copies = findings.agg(F.sum("copies"), F.max("copies")).first()
    columns = [F.col("key").alias(key), F.col(finding_col).alias(output_col)]
    if (max_copies or 0) <= _COPIES_PER_PART:
        return rows.join(findings.select(*columns), key, how)
    salt_col = unique_column_name(rows, "part")
    num_salts_col = unique_column_name(rows, "parts")
    # Scale the rows per salt with the total row count to bound the number of salted keys.
    num_salts = F.ceil(
        F.col("copies") / max(_COPIES_PER_PART, total_copies / _MAX_SKEWED_KEYS)
    )
    skewed_keys = findings.filter(num_salts > 1).select(
        columns[0], num_salts.alias(num_salts_col)
    )
    salted = rows.join(F.broadcast(skewed_keys), key, "left").withColumn(
        salt_col, F.spark_partition_id() % F.coalesce(num_salts_col, F.lit(1))
    )
    replicated = findings.select(
        *columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(salt_col)
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col, num_salts_col)
