import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodmill.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    collect_documents,
    generate_text,
)

# The insult and the password are synthetic test values.
INSULT = "zorgwurst"
LEAK = "password = 'm4de-up!'"
MASKED = "password = '[REDACTED]'"
QUESTION = generate_text("question", 20)
ARTICLE = generate_text("article", 30_000)

CLEAN = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(100)]
TOXIC = [
    (doc_id, f"{generate_text(doc_id, 40)} {INSULT}") for doc_id in range(100, 140)
]
ORIGINAL = [(200, ARTICLE)]
COPIES = [(201, ARTICLE), (202, f"{ARTICLE} postscript")]
CONTAMINATED = [(300, f"{generate_text(300, 40)} {QUESTION}")]
QUOTING = [(301, f"{generate_text(301, 1000)} {QUESTION}")]
ROWS = [
    *CLEAN,
    *TOXIC,
    *ORIGINAL,
    *COPIES,
    *CONTAMINATED,
    *QUOTING,
    (400, LEAK),
    *EDGE_CASE_DOCUMENTS,
]
# Deduplication drops these, keeping the first null or blank text and one copy of the repeated row.
EDGE_CASE_DUPLICATES = [
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, None),
    (903, "this row comes twice"),
]


def table(spark, rows):
    null_string = F.lit(None).cast("string")
    n_chars = F.when(F.col("doc_id") > 0, F.length("text")).cast("long")
    columns = {"lang": null_string, "source": null_string, "n_chars": n_chars}
    return make_documents_df(spark, rows).withColumns(columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, int(INSULT in text)) for doc_id, text in CLEAN + TOXIC[:35]]
    tables = {
        "documents": table(spark, ROWS),
        "labels": make_df(
            spark, [*labels, (None, 1), (200, None)], "doc_id BIGINT, toxic INT"
        ),
        "benchmark": make_df(
            spark, [(1, QUESTION), (2, None)], "item_id BIGINT, text STRING"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_changes_only_expected_rows(spark, folder):
    docs_df = table(spark, ROWS)
    expected = Counter(ROWS)
    changes = [(TOXIC, []), (COPIES + EDGE_CASE_DUPLICATES, []), (CONTAMINATED, [])]
    changes.append(([(400, LEAK)], [(400, MASKED)]))
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = materialize(result_df)
        expected = expected - Counter(removed) + Counter(added)
        assert collect_documents(docs_df) == expected
    assert docs_df.filter("doc_id = 400").first().n_chars == len(MASKED)


def test_run_packs_retained_documents(spark, folder):
    removed = Counter(TOXIC + COPIES + EDGE_CASE_DUPLICATES + CONTAMINATED)
    first_chunks = corpus_pipeline.run(spark, folder).filter("start = 0").collect()
    expected = Counter(doc_id for doc_id, _ in (Counter(ROWS) - removed).elements())
    assert Counter(chunk.doc_id for chunk in first_chunks) == expected
    assert all(zlib.crc32(chunk.ids) == chunk.ids_crc32 for chunk in first_chunks)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, table(spark, []), folder).collect()
        == []
    )
