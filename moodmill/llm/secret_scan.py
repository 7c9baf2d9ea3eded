"""Detect and redact credentials using regex patterns and analysis of variable assignments.

The patterns match common credential formats. Lexing finds what they miss: other variable names,
passphrases, and literals that reach a sensitive name only through constants or concatenation. The
scan is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from moodmill.llm.assignments import Assignment, lex_assignments
from moodmill.llm.frames import quoted_col, text_or_empty
from moodmill.llm.texts import apply_per_slice

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal", "constant")
# A text that does not match this pattern cannot produce a finding of any kind.
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{24}"

# How strongly the last one or two words of a name indicate that its value is a secret.
SENSITIVE_NAMES = {
    1.0: "password passwd passphrase secret secretkey privatekey apikey accesskey",
    0.9: "pwd token credential credentials authorization signingkey encryptionkey masterkey",
    0.7: "pass auth bearer dsn connectionstring sessionid",
    0.55: "key salt cookie",
}
_NAME_WEIGHTS = {
    name: weight for weight, names in SENSITIVE_NAMES.items() for name in names.split()
}
# Suffixes that are ignored when scoring a name because they do not change its meaning.
_QUALIFIERS = frozenset(
    "value str string b64 base64 hex prod production dev live old new".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|\{.*\}|%\(?\w+\)?[s%]|your[ _-].*"
    r"|change[ _-]?me|example|placeholder|redacted|required|undefined|password|string"
)
_MIN_VALUE_LENGTH = 6


class Secret(NamedTuple):
    """A finding that spans ``start`` to ``end``. The value to redact begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


_SECRETS_TYPE = pa.list_(
    pa.struct(
        zip(
            Secret._fields,
            [
                pa.string(),
                pa.int64(),
                pa.int64(),
                pa.int64(),
                pa.string(),
                pa.float64(),
            ],
        )
    )
)


def scan_secrets(
    docs: DataFrame, *, least_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each ``Secret`` found, sorted by start, then ``KINDS`` order.

    Offsets are in code points, with exclusive ends. Matches of ``PATTERNS`` score 1. A ``literal``
    is assigned to a sensitive name directly and a ``constant`` through other variables; both are
    reported only if they score at least ``least_score``. Findings of different kinds may overlap.

    Null and empty texts have no secrets. Long texts are never truncated. Rows are scanned
    independently, so duplicates and nulls in other columns pass through, and empty input gives
    empty output. An existing ``secrets`` column is replaced.
    """
    scan = partial(_scan_slice, least_score)
    findings = apply_per_slice(
        scan, from_arrow_type(_SECRETS_TYPE), text_or_empty(text_col)
    )
    return docs.withColumn("secrets", findings)


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = "[REDACTED]",
    least_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return all rows, replacing every value that ``scan_secrets`` finds with ``mask``.

    Overlapping values share one mask. Null texts, texts without secrets and all other columns are
    unchanged.
    """
    redact = partial(_redact_slice, least_score, mask)
    redacted_text = apply_per_slice(redact, StringType(), text_or_empty(text_col))
    return docs.withColumn(text_col, F.coalesce(redacted_text, quoted_col(text_col)))


def find_secrets(text: str, least_score: float = 0.5) -> list[Secret]:
    findings = [
        *_find_pattern_matches(text),
        *_find_assigned_secrets(text, least_score),
    ]
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def _find_pattern_matches(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            *name, value = match.groups()
            if len(value) >= min_length:
                value_start = match.end() - len(value)
                yield Secret(
                    kind, *match.span(), value_start, name[0] if name else None, 1.0
                )


def _find_assigned_secrets(text: str, least_score: float) -> Iterator[Secret]:
    """Scan assignments in reverse, propagating each score to the constants they reference."""
    inherited_scores: dict[Assignment, tuple[float, str]] = {}
    for assignment in reversed(lex_assignments(text)):
        direct_score = _name_weight(assignment.name) * _value_weight(assignment)
        score, name = inherited_scores.get(assignment, (0.0, ""))
        kind = "constant"
        if direct_score >= score:
            score = direct_score
            name = assignment.name
            kind = "literal"
        if not score or score < least_score:
            continue
        for constant in assignment.constants:
            inherited_scores[constant] = max(
                inherited_scores.get(constant, (0.0, "")), (score, name)
            )
        for start, end in assignment.literals:
            if not _PLACEHOLDER.fullmatch(text, start, end):
                yield Secret(kind, start, end, start, name, score)


def _name_weight(name: str) -> float:
    """Score a name by its suffix: ``db_password`` is sensitive, but ``password_file`` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    return max(_NAME_WEIGHTS.get("".join(words[-n_words:]), 0.0) for n_words in (1, 2))


def _value_weight(assignment: Assignment) -> float:
    """Score the assigned value from 0 to 1, higher for long values that mix letters and digits."""
    if assignment.length < _MIN_VALUE_LENGTH or len(assignment.alphabet) < 3:
        return 0.0
    has_digit = any(map(str.isdigit, assignment.alphabet))
    # An unquoted word without digits is usually prose, as in "the secret: patience".
    if not assignment.quoted and not has_digit:
        return 0.3
    has_letter_and_digit = has_digit and any(map(str.isalpha, assignment.alphabet))
    return 0.6 + 0.2 * has_letter_and_digit + 0.2 * min(assignment.length / 20, 1)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, with None for those that do not match the prefilter pattern."""
    match_flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, match_flags)
    ]


def _scan_slice(least_score: float, texts: pa.Array) -> pa.Array:
    findings = [
        find_secrets(text, least_score) if text else []
        for text in _prefilter_texts(texts)
    ]
    return pa.array(findings, _SECRETS_TYPE)


def _redact_slice(least_score: float, mask: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for those that need no redaction."""

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for secret in sorted(
            find_secrets(text, least_score), key=lambda s: s.value_start
        ):
            if secret.value_start > cursor or not parts:
                parts += [text[cursor : secret.value_start], mask]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:] if parts else None

    return pa.array(
        [text and redact(text) for text in _prefilter_texts(texts)], pa.string()
    )
