"""Lexer for source code and configuration assignments embedded anywhere in a text.

Surrounding prose cannot be parsed, so lexing restarts at each assignment operator. It supports
``name = value``, ``:=``, ``=>``, ``name: value``, ``name: type = value``, quoted and subscripted
names, and ``<name>value</name>``. A value is an unquoted word, or strings and variables
concatenated with ``+`` or ``.``. Adjacent strings are implicitly concatenated, and strings may
interpolate ``$name``, ``${name}`` or ``{name}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""<(?P<tag>{_NAME})>(?=(?P<content>[^<>\n]++)</(?P=tag)>)
    | (?<![\w.]) (?<![\w.]-) (?<![\w.-]--) (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: :[ \t]*+ &?(?i:str|string|bytes|final|text) [ \t]*+ = | := | => | =(?!=) | :(?!:|//) )
      [ \t]*+""",
    re.VERBOSE | re.ASCII,
)
_STRING = re.compile(
    r"""(?:\(\s*+)? (?P<prefix>[bfru]{0,2})
    (?: \"\"\"((?:[^"]|"(?!""))*+)\"\"\" | '''((?:[^']|'(?!''))*+)'''
      | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`\n]*+)` )""",
    re.VERBOSE,
)
_VARIABLE = re.compile(
    r"\$?([A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+)*+)(?![^\s,;)\]}+])", re.ASCII
)
_UNQUOTED_VALUE = re.compile(r"""(?:\$\{\w++\}|[^\s"'`,;&(){}\[\]<>])++""")
_CONCATENATION = re.compile(
    r"""[ \t]*+\+\s*+|[ \t]++\.[ \t]++|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
_SHELL_INTERPOLATION = re.compile(r"\$\{([\w.]++)\}|\$([A-Za-z_]\w*+)")
_FORMAT_INTERPOLATION = re.compile(r"\{([\w.]++)\}")
_ATTRIBUTE_PATH = re.compile(r"[A-Za-z_]++(?:\.[A-Za-z_]++)++")


@dataclass(eq=False)
class Assignment:
    """A variable name and the parts of its value: literal spans and references to prior constants.

    ``length`` and ``alphabet`` describe the constant-folded value. The value itself is never
    materialized, since repeating ``a = a + a`` would make it grow exponentially.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    constants: list[Assignment] = field(default_factory=list, repr=False)
    quoted: bool = False
    length: float = 0.0
    alphabet: set[str] = field(default_factory=set)


def lex_assignments(text: str) -> list[Assignment]:
    """Extract assignments in source order. Variables resolve to their most recent assignment."""
    return _Lexer(text).assignments()


class _Lexer:
    def __init__(self, text: str) -> None:
        self._text = text
        self._known: dict[str, Assignment] = {}
        self._bare_until = 0

    def assignments(self) -> list[Assignment]:
        results = []
        for target_match in _TARGET.finditer(self._text):
            assignment = Assignment(target_match["name"] or target_match["tag"])
            if target_match["tag"]:
                self._read_template(
                    assignment, *target_match.span("content"), _SHELL_INTERPOLATION
                )
                assignment.quoted = True
            else:
                self._read_value(assignment, target_match.end())
            self._known[assignment.name] = assignment
            results.append(assignment)
        return results

    def _read_value(self, assignment: Assignment, start: int) -> None:
        end = self._read_term(assignment, start)
        if end is None:
            self._read_bare(assignment, start)
        while end is not None and (
            concat_match := _CONCATENATION.match(self._text, end)
        ):
            end = self._read_term(assignment, concat_match.end())

    def _read_term(self, assignment: Assignment, start: int) -> int | None:
        """Consume a string literal or known variable; return its end offset, or None if absent."""
        if string_match := _STRING.match(self._text, start):
            placeholder_pattern = (
                _FORMAT_INTERPOLATION
                if "f" in string_match["prefix"]
                else _SHELL_INTERPOLATION
            )
            self._read_template(
                assignment,
                *string_match.span(string_match.lastindex),
                placeholder_pattern,
            )
            assignment.quoted = True
            return string_match.end()
        if (variable_match := _VARIABLE.match(self._text, start)) and variable_match[
            1
        ] in self._known:
            self._add_constant(assignment, self._known[variable_match[1]])
            return variable_match.end()
        return None

    def _read_bare(self, assignment: Assignment, start: int) -> None:
        """Consume an unquoted value, unless it is code or part of the previous unquoted value."""
        if start < self._bare_until or not (
            value_match := _UNQUOTED_VALUE.match(self._text, start)
        ):
            return
        self._bare_until = value_match.end()
        is_call_or_subscript = self._text.startswith(("(", "["), value_match.end())
        if not is_call_or_subscript and not _ATTRIBUTE_PATH.fullmatch(value_match[0]):
            self._read_template(assignment, *value_match.span(), _SHELL_INTERPOLATION)

    def _read_template(
        self,
        assignment: Assignment,
        start: int,
        end: int,
        placeholder_pattern: re.Pattern,
    ) -> None:
        full_span = (start, end)
        for placeholder in placeholder_pattern.finditer(self._text, start, end):
            constant = self._known.get(placeholder[placeholder.lastindex])
            # An unknown ``$word`` within a value is more likely password text than a placeholder.
            if (
                constant
                or placeholder[0].endswith("}")
                or placeholder.span() == full_span
            ):
                self._add_literal(assignment, start, placeholder.start())
                start = placeholder.end()
            if constant:
                self._add_constant(assignment, constant)
        self._add_literal(assignment, start, end)

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        if start < end:
            assignment.literals.append((start, end))
            assignment.length += end - start
            assignment.alphabet.update(self._text[start:end])

    @staticmethod
    def _add_constant(assignment: Assignment, constant: Assignment) -> None:
        assignment.constants.append(constant)
        assignment.quoted |= constant.quoted
        assignment.length += constant.length
        assignment.alphabet |= constant.alphabet
