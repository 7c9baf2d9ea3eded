import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.language_id import fit_languages, identify_language
from moodmill.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    collect_documents,
    generate_text,
)

SCHEMA = "lang STRING, text STRING"
LETTERS = {"aa": "abcdefg", "bb": "defghij", "el": "αβγδεζη"}
EXAMPLES = [
    (lang, generate_text(seed, 100, LETTERS[lang]))
    for lang in LETTERS
    for seed in range(20)
]


def greedy_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abé", max_size=40),
    st.lists(st.text("abcé", max_size=30), min_size=1, max_size=4),
)
def test_automaton_parses_into_longest_matches(reference, texts):
    reference, texts = reference.encode(), [text.encode() for text in texts]
    padded_bytes = np.array(
        [list(text.ljust(64, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    counts = SuffixAutomaton.of(reference).count_phrases(padded_bytes)
    assert counts.tolist() == [greedy_phrases(text, reference) for text in texts]


@pytest.fixture(scope="module")
def languages(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123 ?!"),
        *EXAMPLES[:1] * 500,
    ]
    return fit_languages(
        make_df(spark, EXAMPLES + edge_cases, SCHEMA), total_bytes=9000
    )


def test_byte_budget_is_split_evenly_across_languages(languages):
    assert [language[:2] for language in languages] == [
        ("aa", 3000),
        ("bb", 3000),
        ("el", 3000),
    ]


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, languages):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text("new", 10, LETTERS["aa"])),
        (2, generate_text("new", 10, LETTERS["el"]).upper()),
        (
            3,
            f"{generate_text('start', 2_000, LETTERS['aa'])} {generate_text('rest', 60_000, LETTERS['bb'])}",
        ),
        (4, "12 + 3 = 15 €"),
    ]
    result = identify_language(
        make_documents_df(spark, rows).selectExpr("*", "1 AS lang_pred"), languages
    )
    assert collect_documents(result) == Counter(rows)
    predictions = {
        r.doc_id: (r.lang_pred, r.score, r.bits_per_byte) for r in result.collect()
    }
    assert [predictions[doc_id][0] for doc_id in (1, 2, 3)] == ["aa", "el", "bb"]
    assert {predictions[doc_id] for doc_id in (4, 900, 901, 902)} == {
        ("und", 0.0, None)
    }
    assert predictions[-904][0] in LETTERS
    assert all(0 <= score <= 1 for _, score, _ in predictions.values())


def test_breaks_ties_alphabetically(spark):
    tied_languages = fit_languages(
        make_df(spark, [("zz", "same text"), ("mm", "same text")], SCHEMA)
    )
    row = identify_language(
        make_documents_df(spark, [(1, "some text")]), tied_languages
    ).first()
    assert (row.lang_pred, row.score) == ("mm", 0.5)


def test_empty_tables(spark, languages):
    assert fit_languages(make_df(spark, [], SCHEMA)) == []
    assert (
        identify_language(make_documents_df(spark, [(1, "text")]), []).first().lang_pred
        == "und"
    )
    assert not collect_documents(
        identify_language(make_documents_df(spark, []), languages)
    )


def test_job_accuracy_on_held_out_documents(spark, sample, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = jobs.languages(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
