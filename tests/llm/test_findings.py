from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.llm import findings
from moodmill.llm.findings import (
    KeyBloomFilter,
    inner_join_findings,
    left_join_findings,
)
from moodmill.llm.frames import checkpoint_and_clean_shuffle, document_key
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, collect_documents


def keys(spark, count):
    return spark.range(count).selectExpr("id", "string(id) AS key")


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and AQE to simulate tables too large to broadcast or fit one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter(keys(spark, 2000))
    df = keys(spark, 22_000)
    accepted_ids = [row.id for row in bloom_filter.passed(df).collect()]
    rejected_ids = [row.id for row in bloom_filter.stopped(df).collect()]
    assert sorted(accepted_ids + rejected_ids) == list(range(22_000))
    assert min(rejected_ids) >= 2000 and len(accepted_ids) < 2000 + 0.02 * 20_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert KeyBloomFilter(keys(spark, 0)).stopped(keys(spark, 50)).count() == 50


def test_saturated_bloom_filter_accepts_all_rows(spark, monkeypatch):
    monkeypatch.setattr(findings, "_MOST_WORDS", 2)
    assert KeyBloomFilter(keys(spark, 2000)).passed(keys(spark, 3000)).count() == 3000


@pytest.mark.parametrize("copies_per_part", [1000, 1])
def test_left_join_adds_matching_finding_or_null(spark, monkeypatch, copies_per_part):
    monkeypatch.setattr(findings, "_MOST_WORDS", 1)
    monkeypatch.setattr(findings, "_COPIES_PER_PART", copies_per_part)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, "ab"[n % 2] * n) for n in range(60)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = make_documents_df(spark, rows)
    lengths = (
        docs.filter(F.col("text").contains("a"))
        .groupBy(document_key("doc_id", "text").alias("key"))
        .agg(F.count("*").alias("copies"), F.max(F.length("text")).alias("length"))
    )
    joined_df, finding_col = left_join_findings(
        docs, checkpoint_and_clean_shuffle(lengths), "length", "doc_id", "text"
    )
    assert collect_documents(joined_df) == Counter(rows) and joined_df.columns == [
        *docs.columns,
        finding_col,
    ]
    for row in joined_df.collect():
        assert row[finding_col] == (len(row.text) if "a" in (row.text or "") else None)


def test_skewed_join_key_is_spread_across_partitions(spark, shuffled_joins):
    skewed_df = spark.range(0, 240_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    hot_key_df = spark.sql("SELECT 'hot' AS key, 80000L AS copies, true AS flag")
    partition_ids_df = inner_join_findings(skewed_df, hot_key_df, "flag").select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 40_000
