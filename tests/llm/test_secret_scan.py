"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_documents,
    generate_text,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2


def pattern_matches(text):
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "api_key",
                "toKen",
                "=",
                ":",
                " ",
                '"',
                "abc",
                "é",
                ACCESS_KEY,
                HEX_KEY[:21],
            ]
        )
    )
)
def test_fixed_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [secret[:3] for secret in find_secrets(text) if secret.kind in PATTERNS]
    assert actual == pattern_matches(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("It's here: db_pwd = 'correct horse'", [("literal", "correct horse")]),
        ('{"user": "ann", "clientSecret": "s3 \\"cr3t"}', [("literal", 's3 \\"cr3t')]),
        ("export AWS_SECRET_ACCESS_KEY=m4de/up+k3y", [("literal", "m4de/up+k3y")]),
        ("run --password=pa$$w0rd! now", [("literal", "pa$$w0rd!")]),
        ("db:\n  passphrase: m4de-up!", [("literal", "m4de-up!")]),
        ("<password>made up 1</password>", [("literal", "made up 1")]),
        ('env["PRIVATE_KEY"] = """made\nup 1"""', [("literal", "made\nup 1")]),
        ('token: str = "made-up-1"', [("literal", "made-up-1")]),
        ("'auth' => 'made-up-1'", [("literal", "made-up-1")]),
        (
            'a = "m4de"\nb := a\npassword = b + "-up"',
            [("constant", "m4de"), ("literal", "-up")],
        ),
        ('x = "0ld-one"; x = "n3w-one"; secret = x', [("constant", "n3w-one")]),
        ("PART=m4de-up\nAPI_KEY=${PART}", [("constant", "m4de-up")]),
        (
            'k = "m4de-up"\nauth = f"Bearer {k}"',
            [("constant", "m4de-up"), ("literal", "Bearer ")],
        ),
        (
            'password_file = "/etc/made-up1"; max_tokens = "1234567"; title = "m4de-up"',
            [],
        ),
        (
            'password = getpass("Enter 1"); token = self.token; secret = "${UNSET_1}"',
            [],
        ),
        ('password = "<your password>"; token = "xxxxxxxx"; pwd = "ab1"', []),
        ('the secret: patience. if password == "m4de-up": pass', []),
    ],
)
def test_lexer_detects_secret_assignments(text, expected):
    lexer_findings = [
        secret for secret in find_secrets(text) if secret.kind not in PATTERNS
    ]
    assert [
        (secret.kind, text[secret.start : secret.end]) for secret in lexer_findings
    ] == expected


def test_constant_propagation_avoids_exponential_growth():
    text = 'a = "m4de"\n' + "a = a + a\n" * 20_000 + "password = a"
    assert [secret[:3] for secret in find_secrets(text)] == [("constant", 5, 9)]


LONG_TEXT = generate_text("long", 300_000, "ghijklmn")
REDACTION_CASES = [
    (
        1,
        f'😀 token = "{HEX_KEY}" and {ACCESS_KEY}',
        '😀 token = "[REDACTED]" and [REDACTED]',
    ),
    (None, HEX_KEY, "[REDACTED]"),
    (
        3,
        f"{LONG_TEXT} x = 'm4de up'; pwd = x",
        f"{LONG_TEXT} x = '[REDACTED]'; pwd = x",
    ),
]


def test_scan_preserves_all_rows(spark):
    rows = [row[:2] for row in REDACTION_CASES] + EDGE_CASE_DOCUMENTS
    result_df = scan_secrets(
        make_documents_df(spark, rows).selectExpr("*", "1 AS secrets")
    )
    assert collect_documents(result_df) == Counter(rows)
    for row in result_df.collect():
        assert list(map(tuple, row.secrets)) == find_secrets(row.text or "")


def test_redaction_masks_all_detectable_secrets(spark):
    redacted_df = redact_secrets(
        make_documents_df(
            spark, [row[:2] for row in REDACTION_CASES] + EDGE_CASE_DOCUMENTS
        )
    )
    expected = [
        (doc_id, masked) for doc_id, _, masked in REDACTION_CASES
    ] + EDGE_CASE_DOCUMENTS
    assert collect_documents(redacted_df) == Counter(expected)
    assert not any(find_secrets(masked) for *_, masked in REDACTION_CASES)


def test_empty_table(spark):
    assert not collect_documents(
        scan_secrets(redact_secrets(make_documents_df(spark, [])))
    )


def test_job_matches_brute_force(spark, sample, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in jobs.secret_findings(spark, sample.folder).collect()
    }
    assert any(row.spans for row in rows_by_id.values())
    for document in sample_rows("documents"):
        row, matches = rows_by_id.pop(document["doc_id"]), pattern_matches(
            document["text"]
        )
        kind_counts = Counter(kind for kind, *_ in matches)
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            kind_counts[kind] for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not rows_by_id
