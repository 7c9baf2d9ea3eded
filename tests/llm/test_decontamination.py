import hashlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from moodmill.llm import decontamination, jobs
from moodmill.llm.decontamination import (
    Benchmark,
    detect_contamination,
    drop_contaminated,
    remove_benchmark_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalized_words,
    make_df,
    collect_documents,
    generate_text,
    word_ngrams,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = generate_text("question", 30)
WINDOW = generate_text("window", 13)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, WINDOW),
    (3, "Short, Item"),
    (4, "la la la"),
    (None, "nameless"),
    (5, None),
    (6, "?!"),
    (7, "école"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, QUESTION.upper().replace(" ", ",\n")),
    (2, f"{generate_text(2, 247)} {WINDOW}"),
    (3, f"{WINDOW} {generate_text(3, 248)}"),
    (4, WINDOW.rpartition(" ")[0]),
    (5, "short item_short-item, then la la la la and nameless short"),
    (5, "short item_short-item, then la la la la and nameless short"),
    (5, "a clean text under a contaminated id"),
    (None, WINDOW),
    (6, f"{generate_text(6, 60_000)} {QUESTION} {WINDOW}"),
]


@cache
def items_by_window(items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in word_ngrams(words, min(13, len(words))) if words else []:
            ids_by_ngram[ngram].add(item_id)
    return ids_by_ngram


def brute_force_contamination(text, items):
    """Return the word count, matched word count, matched item ids and contamination flag.

    This reference implementation checks every n-gram at every position.
    """
    ids_by_ngram = items_by_window(tuple(items))
    words = normalized_words(text)
    hits = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start, ngram in enumerate(word_ngrams(words, length)):
            if ngram in ids_by_ngram:
                hits.update(range(start, start + length))
                matched_ids |= ids_by_ngram[ngram]
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return len(words), len(hits), item_ids, bool(hits) and 20 * len(hits) >= len(words)


@pytest.fixture
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 800])
def test_report_matches_brute_force(spark, items, broadcast_bytes):
    benchmark = Benchmark(items, broadcast_bytes=broadcast_bytes)
    report = detect_contamination(
        make_documents_df(spark, DOCUMENTS), benchmark
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
        for r in report
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in set(DOCUMENTS)
    ]
    assert Counter(actual) == Counter(expected)
    expected_copies = [
        (doc_id, count) for (doc_id, _), count in Counter(DOCUMENTS).items()
    ]
    assert Counter((row.doc_id, row.copies) for row in report) == Counter(
        expected_copies
    )
    assert (2, 260, 13, ("2",), True) in actual and (
        3,
        261,
        13,
        ("2",),
        False,
    ) in actual


def test_splits_words_only_on_non_alphanumeric_ascii(spark, items):
    characters = [*map(chr, range(0x250)), "\u2028", "\uffff", "😀"]
    rows = [(doc_id, f"x{character}y") for doc_id, character in enumerate(characters)]
    report = detect_contamination(
        make_documents_df(spark, rows), Benchmark(items)
    ).select("doc_id", "n_words")
    assert dict(report.collect()) == {
        doc_id: len(normalized_words(text)) for doc_id, text in rows
    }


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOW_HASH", "bigint(length)")
    benchmark = Benchmark(make_df(spark, [(1, "two words")], ITEM_SCHEMA))
    [row] = detect_contamination(
        make_documents_df(spark, [(1, "not these two words here")]), benchmark
    ).collect()
    assert [tuple(span) for span in row.spans] == [(2, 4)]


def test_drops_only_contaminated_rows(spark, items):
    clean_df = drop_contaminated(make_documents_df(spark, DOCUMENTS), Benchmark(items))
    expected = [
        row
        for row in DOCUMENTS
        if not brute_force_contamination(row[1], BENCHMARK_ITEMS)[-1]
    ]
    assert collect_documents(clean_df) == Counter(expected)


def test_removes_spans_and_preserves_remaining_text(spark, items):
    rows = [
        (1, '"Keep THIS: short item, and\nthat" la la la!'),
        (2, "Short item"),
        (3, None),
    ]
    clean_df = remove_benchmark_spans(make_documents_df(spark, rows), Benchmark(items))
    assert collect_documents(clean_df) == Counter(
        [(1, '"Keep THIS: and\nthat" '), (2, ""), (3, None)]
    )


def test_empty_tables(spark, items):
    empty_benchmark = Benchmark(make_df(spark, [], ITEM_SCHEMA))
    [row] = detect_contamination(
        make_documents_df(spark, [(1, "two words")]), empty_benchmark
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert detect_contamination(
        make_documents_df(spark, []), Benchmark(items)
    ).isEmpty()


def test_job_matches_brute_force(spark, sample, sample_rows):
    items = [(item["item_id"], item["text"]) for item in sample_rows("benchmark")]
    expected = []
    for document in sample_rows("documents"):
        n_words, n_hit, item_ids, contaminated = brute_force_contamination(
            document["text"], items
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (document["doc_id"], n_words, n_hit, len(item_ids), digest, contaminated)
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        jobs.benchmark_contamination(spark, sample.folder).collect()
    ) == sorted(expected)
