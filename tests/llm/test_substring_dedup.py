import hashlib
import random
from collections import Counter

import pytest

from moodmill.llm import jobs, substring_dedup
from moodmill.llm.substring_dedup import (
    doubling_lengths,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_documents,
    split_on_whitespace,
    generate_text,
    word_ngrams,
)

PASSAGE = generate_text("passage", 35)
NEARLY = generate_text("nearly", 34)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, f"{generate_text(1, 50)} {PASSAGE} {generate_text(-1, 3)} {NEARLY}"),
    (2, PASSAGE.replace(" ", " \n")),
    (3, PASSAGE.upper()),
    (None, f"{NEARLY} {generate_text(4, 80_000)} {PASSAGE}"),
    (5, "echo " * 36),
    (6, "only " * 35),
    (7, f"{generate_text(7, 40)} between {generate_text(7, 40)}"),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
]


def reference_substring_dedup(rows, window):
    """Return (doc_id, word count, removed word count, deduplicated text) for each row."""
    tokenized_docs = [split_on_whitespace(text) for _, text in rows]
    ngram_counts = Counter(
        ngram for words in tokenized_docs for ngram in word_ngrams(words, window)
    )
    result = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            index for start in starts for index in range(start, start + window)
        }
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduplicated_text))
    return result


def run_substring_dedup(spark, rows, window, **options):
    result = remove_repeated_spans(
        make_documents_df(spark, rows), window, **options
    ).collect()
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in result
    )


def test_matches_brute_force(spark):
    assert run_substring_dedup(spark, DOCUMENTS, 35) == Counter(
        reference_substring_dedup(DOCUMENTS, 35)
    )


@pytest.mark.parametrize("window, levels, letters", [(1, 3, 2000), (11, 5, 2)])
def test_matches_brute_force_on_repetitive_random_texts(spark, window, levels, letters):
    rng = random.Random(window)
    tokenized_docs = (
        rng.choices(range(letters), k=rng.randrange(40)) for _ in range(60)
    )
    rows = [
        (doc_id, " ".join(map(str, words)))
        for doc_id, words in enumerate(tokenized_docs)
    ]
    assert run_substring_dedup(spark, rows, window, levels=levels) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Title\n\nsame old  words\tend.\n"),
        (2, "é same old words"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'x' AS n_words")
    result_df = remove_repeated_spans(docs_df, 3, levels=1)
    assert collect_documents(result_df) == Counter(
        [(1, " Title\n\nend.\n"), (2, "é "), (3, None)]
    )
    assert result_df.dtypes[-2:] == [("n_words", "bigint"), ("n_removed", "bigint")]


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    lengths = []
    original_survivors = substring_dedup._Level.survivors

    def survivors_spy(level, candidates):
        lengths.append(level.length)
        return original_survivors(level, candidates)

    monkeypatch.setattr(substring_dedup._Level, "survivors", survivors_spy)
    assert find_repeated_spans(
        make_documents_df(spark, [(1, NEARLY), (2, NEARLY)])
    ).isEmpty()
    assert lengths == [9] and doubling_lengths(35) == [1, 2, 3, 5, 9, 18, 35]


def test_empty_table(spark):
    assert not run_substring_dedup(spark, [], 35)


def test_job_matches_brute_force(spark, sample, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = [
        (*fields, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *fields, deduplicated_text in reference_substring_dedup(rows, 35)
    ]
    assert sorted(jobs.repeated_passages(spark, sample.folder).collect()) == sorted(
        expected
    )
