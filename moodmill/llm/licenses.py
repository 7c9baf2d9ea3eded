"""Detect short license notices with fuzzy matching, so misspelt notices are found too.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
One Aho-Corasick pass finds all seeds, and fuzzy matching verifies only the text around them.
The scan is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodmill.llm.frames import text_or_empty, with_struct_fields
from moodmill.llm.texts import ASCII_NORMALISATION_TABLE, apply_per_text

_CHARACTERS_PER_EDIT = 10
_MAX_EDITS = 3


def _normalise_text(text: bytes) -> tuple[str, int]:
    """Return the text with A-Z lower-cased and single spaces around words, and its word count."""
    words = text.translate(ASCII_NORMALISATION_TABLE).split()
    return f" {b' '.join(words).decode(errors='replace')} ", len(words)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license. Matches allow one edit per ten characters, up to three.

    Words in ``verbatim`` must match exactly, since an edit there would name a different license.
    """

    label: str
    phrase: str
    verbatim: str = ""

    @cached_property
    def wording(self) -> str:
        return _normalise_text(self.phrase.encode())[0]

    @cached_property
    def most_edits(self) -> int:
        return min(len(self.wording.strip()) // _CHARACTERS_PER_EDIT, _MAX_EDITS)

    @cached_property
    def pattern(self) -> regex.Pattern:
        fuzzy_pattern = f"(?:{regex.escape(self.wording)}){{e<={self.most_edits}}}"
        return regex.compile(fuzzy_pattern, regex.BESTMATCH)

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the normalised phrase into ``most_edits + 1`` seeds, each with its end offset."""
        n_seeds = self.most_edits + 1
        boundaries = (len(self.wording) * i // n_seeds for i in range(n_seeds + 1))
        return ((self.wording[start:end], end) for start, end in pairwise(boundaries))


# The three standard notices, followed by additional phrases for common licenses.
STANDARD_NOTICES = (
    LicenseNotice("mit", "under the mit license", "mit"),
    LicenseNotice("apache-2", "apache license version 2", "2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *STANDARD_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mit", "spdx license identifier mit", "mit"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", "apache 2"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc0", "cc0 1 0 universal", "cc0"),
    LicenseNotice("gpl", "gnu general public license", "gnu"),
    LicenseNotice("lgpl", "gnu lesser general public license"),
    LicenseNotice("agpl", "gnu affero general public license"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("unlicense", "free and unencumbered software"),
    LicenseNotice("all-rights-reserved", "all rights reserved", "all"),
)

_RESULT_SCHEMA = (
    "n_words BIGINT, notices ARRAY<STRUCT<label: STRING, phrase: STRING, word: BIGINT,"
    " start: BIGINT, end: BIGINT, edits: INT, similarity: DOUBLE>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``n_words`` and ``notices``, an array of all notice matches in text order.

    Each match has the notice's ``label`` and ``phrase``, the index of its first ``word``, its
    ``start`` and ``end`` as code point offsets in the original text, its number of ``edits`` and a
    ``similarity`` from 0 to 1. ASCII case, punctuation and spacing are ignored, so a match has zero
    edits if and only if the phrase's words appear consecutively. When matches of one notice
    overlap, all exact ones are kept; if none is exact, the first with the fewest edits is kept.

    Null and empty texts have no words and no notices. Long texts are never truncated. Rows are
    scanned independently, so duplicates and nulls in other columns pass through, and empty input
    gives empty output. Existing columns with the same names as the added ones are replaced.
    """
    if not notices or not all(notice.wording.strip() for notice in notices):
        raise ValueError("give at least one notice, each with at least one word")
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    text = text_or_empty(text_col).cast("binary")
    scan_result = apply_per_text(NoticeScanner(notices).scan, result_type, text)
    return with_struct_fields(docs, scan_result, result_type.names)


class _NoticeMatch(NamedTuple):
    """A span of normalised text that matches a notice, excluding the surrounding spaces."""

    start: int
    end: int
    edits: int


class NoticeScanner:
    """Finds the given notices in one UTF-8 text at a time."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = tuple(dict.fromkeys(notices))

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for notice in self._notices:
            for seed, end in notice.seeds():
                automaton.add_word(seed, [*automaton.get(seed, []), (notice, end)])
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        normalised, n_words = _normalise_text(text)
        candidates: dict[LicenseNotice, set[int]] = {}
        for last_index, seed_entries in self._seeds.iter(normalised):
            for notice, seed_end in seed_entries:
                candidates.setdefault(notice, set()).add(last_index + 1 - seed_end)
        matches = [
            (match, notice)
            for notice, starts in candidates.items()
            for match in _select_best_matches(
                {_verify_match(notice, normalised, start) for start in starts}
            )
        ]
        return n_words, _map_to_original_offsets(text, matches) if matches else []


def _verify_match(notice: LicenseNotice, text: str, start: int) -> _NoticeMatch | None:
    """Return the notice's match near the candidate offset ``start``, or None if there is none."""
    end, max_edits = start + len(notice.wording), notice.most_edits
    if start >= 0 and text.startswith(notice.wording, start):
        return _NoticeMatch(start + 1, end - 1, 0)
    offset = max(start - max_edits, 0)
    match = notice.pattern.search(text[offset : end + max_edits])
    if not match:
        return None
    start = offset + match.start() + match[0].startswith(" ")
    end = offset + match.end() - match[0].endswith(" ")
    if all(
        f" {word} " in text[start - 1 : end + 1] for word in notice.verbatim.split()
    ):
        return _NoticeMatch(start, end, sum(match.fuzzy_counts))
    return None


def _select_best_matches(matches: set[_NoticeMatch | None]) -> list[_NoticeMatch]:
    best: list[_NoticeMatch] = []
    for match in sorted(matches - {None}):
        if (
            not best
            or match.start >= best[-1].end
            or match.edits == best[-1].edits == 0
        ):
            best.append(match)
        elif match.edits < best[-1].edits:
            best[-1] = match
    return best


def _map_to_original_offsets(
    text: bytes, matches: list[tuple[_NoticeMatch, LicenseNotice]]
) -> list[dict]:
    """Build the result records, mapping offsets in the normalised text back to the original."""
    translated = text.translate(ASCII_NORMALISATION_TABLE).decode(errors="replace")
    word_spans = [word.span() for word in re.finditer("[^ ]+", translated)]
    normalised_starts = list(
        accumulate((end - start + 1 for start, end in word_spans), initial=1)
    )
    records = []
    for match, notice in sorted(
        matches, key=lambda pair: (pair[0], pair[1].phrase, pair[1].label)
    ):
        first_word = bisect_right(normalised_starts, match.start) - 1
        last_word = bisect_left(normalised_starts, match.end) - 1
        records.append(
            {
                "label": notice.label,
                "phrase": notice.phrase,
                "word": first_word,
                "start": word_spans[first_word][0]
                + match.start
                - normalised_starts[first_word],
                "end": word_spans[last_word][0]
                + match.end
                - normalised_starts[last_word],
                "edits": match.edits,
                "similarity": 1 - match.edits / len(notice.wording.strip()),
            }
        )
    return records
