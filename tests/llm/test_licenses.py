from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.licenses import NOTICES, LicenseNotice, NoticeScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalized_words,
    collect_documents,
    generate_text,
    word_ngrams,
)

STANDARD_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SCANNER = NoticeScanner(NOTICES)


def scan_matches(text, scanner=SCANNER):
    _, matches = scanner.scan(text.encode())
    return [
        (match["label"], text[match["start"] : match["end"]], match["edits"])
        for match in matches
    ]


def find_standard_phrases(text):
    words = normalized_words(text)
    return sorted(
        (start, label)
        for phrase, label in STANDARD_PHRASES.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("É 😀 Under  the\nMIT-License.", [("mit", "Under  the\nMIT-License", 0)]),
        ("under the MIT Licence", [("mit", "under the MIT Licence", 1)]),
        ("x Apachi Licnse, Version 2.0", [("apache-2", "Apachi Licnse, Version 2", 2)]),
        ("the GNU GeneralPublic License", [("gpl", "GNU GeneralPublic License", 1)]),
        (
            "GNU Lesser General Public License",
            [("lgpl", "GNU Lesser General Public License", 0)],
        ),
        (
            "CC BY-NC cc by nc",
            [("cc-by-nc", "CC BY-NC", 0), ("cc-by-nc", "cc by nc", 0)],
        ),
        ("under the MPL license; Apache License Version 1.1; acc by nc", []),
        ("undr te mit licnse", []),
    ],
)
def test_scanner_finds_exact_and_fuzzy_matches(text, expected):
    assert scan_matches(text) == expected


EDITS = st.tuples(st.integers(0, 34), st.sampled_from(["", "q"]), st.integers(0, 1))


@settings(deadline=None)
@given(st.lists(EDITS, max_size=3))
def test_finds_notices_within_max_edit_distance(edits):
    phrase = mutated = "permission is hereby granted free of charge"
    for position, inserted, n_deleted in edits:
        mutated = mutated[:position] + inserted + mutated[position + n_deleted :]
    scanner = NoticeScanner([LicenseNotice("mit", phrase)])
    if mutated == " ".join(mutated.split()):
        [(_, _, edit_distance)] = scan_matches(f"before {mutated} after", scanner)
        assert edit_distance <= len(edits)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*STANDARD_PHRASES, "cc", "under the", "s", "0", " ", " ", "-", "é"]
        )
    )
)
def test_exact_matches_agree_with_ngram_search(fragments):
    text = "".join(fragments)
    n_words, matches = SCANNER.scan(text.encode())
    exact_matches = [
        (match["word"], match["label"]) for match in matches if match["edits"] == 0
    ]
    assert (n_words, exact_matches) == (
        len(normalized_words(text)),
        find_standard_phrases(text),
    )


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{generate_text(1, 300_000)} All rights reservd"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows).selectExpr("*", "'x' AS notices")
    )
    assert collect_documents(result_df) == Counter(rows)
    for row in result_df.collect():
        assert row.n_words == len(normalized_words(row.text))
        expected = [("all-rights-reserved", 300_000, 1)] if row.doc_id == 1 else []
        assert [
            (notice.label, notice.word, notice.edits) for notice in row.notices
        ] == expected


def test_empty_table(spark):
    assert not collect_documents(scan_licenses(make_documents_df(spark, [])))


def test_job_matches_brute_force(spark, sample, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in jobs.license_notices(spark, sample.folder).collect()
    }
    for document in sample_rows("documents"):
        row, matches = rows_by_id.pop(document["doc_id"]), find_standard_phrases(
            document["text"]
        )
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row.n_words, row.n_base) == (
            len(normalized_words(document["text"])),
            len(matches),
        )
        assert row.first_word == min(starts, default=None)
        assert row.last_word == max(starts, default=None)
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert not rows_by_id
