"""Byte-level suffix automata and vectorised greedy longest-match parsing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads the shorter texts in a batch. This byte never occurs in valid UTF-8.
PADDING = 0xFF


class SuffixAutomaton(NamedTuple):
    """The minimal automaton of a text's suffixes, stored as transitions (at most three per byte).

    A string has a path from state 0 if and only if it is a substring of the text.
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        max_lengths, suffix_links = [0], [-1]

        def add_state(outgoing: dict[int, int], length: int, suffix_link: int) -> int:
            transitions.append(outgoing)
            max_lengths.append(length)
            suffix_links.append(suffix_link)
            return len(transitions) - 1

        last = 0
        for symbol in text:
            state, last = last, add_state({}, max_lengths[last] + 1, 0)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = add_state(
                    transitions[target].copy(),
                    max_lengths[state] + 1,
                    suffix_links[target],
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edges, np.int32).reshape(-1, 3).T.copy())

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of ``byte_matrix``.

        A byte that is absent from the automaton's text counts as its own phrase. All columns are
        processed together, with one vectorised table lookup per row.
        """
        table, byte_to_column, width = self._restarting_table()
        states = np.zeros(byte_matrix.shape[1], np.int32)
        phrase_counts = np.zeros(
            byte_matrix.shape[1], np.min_scalar_type(len(byte_matrix))
        )
        for symbols in byte_matrix:
            columns = np.frombuffer(
                symbols.tobytes().translate(byte_to_column), np.uint8
            )
            table.take(states + columns, out=states, mode="clip")
            phrase_counts += states < width * width
        return phrase_counts.astype(np.int64)

    def _restarting_table(self) -> tuple[np.ndarray, bytes, int]:
        """Build a flat transition table in which a missing transition starts a new phrase.

        Entries are row offsets. There is one column for unknown bytes, one per known byte and one
        for padding. The first rows, one per column, represent a phrase that just started with that
        byte; the remaining rows are the automaton's states.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 2
        byte_to_column = np.zeros(256, np.uint8)
        byte_to_column[[*alphabet, PADDING]] = np.arange(1, width)
        columns = byte_to_column[self.symbols]
        rows = self.targets + width
        table = np.empty((rows.max(initial=width) + 1, width), np.int32)
        table[:] = np.append(np.arange(width - 1), width) * width
        table[self.sources + width, columns] = rows * width
        is_from_root = self.sources == 0
        table[columns[is_from_root]] = table[rows[is_from_root]]
        return table.ravel(), byte_to_column.tobytes(), width
