"""Lex assignments in source code and configuration files into names and literals.

A single lenient grammar covers ``name = value`` in most languages, with or without a type,
subscripts such as ``config["name"] = value``, JSON, YAML, INI and shell files, flags, query
strings, ``#define`` and XML elements. It accepts any text and runs in linear time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.$-]) (?P<name>[\w.$-]+) ["'`]? \]? [ \t]*
      (?: :[ \t]*(?P<type>[\w.&|\[\]]+)[ \t]+=(?!=) | := | => | =(?![=~]) | :(?!:|//) ) [ \t]*
    | \#define [ \t]+ (?P<macro>\w+) [ \t]+
    | < (?P<tag>[\w.-]+) >
    """,
    re.VERBOSE,
)
_TERM_PATTERN = re.compile(
    r"""
      [rbfu@]{0,2} (?: "{3} (?P<long_double>(?s:.*?)) "{3} | '{3} (?P<long_single>(?s:.*?)) '{3}
                     | " (?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*) "
                     | ' (?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*) '
                     | ` (?P<template>[^`\n]*) ` )
    | \$\{ (?P<variable>[\w.]+) \}
    | (?P<bare>[^\s"'`,;&?<>(){}\[\]=]+=*) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_OPEN_PAREN_PATTERN = re.compile(r"(?:\(\s*)?")
_CONCAT_PATTERN = re.compile(
    r"""[ \t]*(?:\+|\|\|)\s*|[ \t]+\.{1,2}[ \t]+|[ \t]*(?=["'])"""
)
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([\w.]+)\}|\$(\w+)")


@dataclass
class Assignment:
    """An assignment's target name, literal spans, and references to earlier assignments.

    In ``name: annotation = value``, the annotation is a type, or the target if ``name`` is a label.
    """

    name: str
    annotation: str = ""
    quoted: list[tuple[int, int]] = field(default_factory=list)
    bare: list[tuple[int, int]] = field(default_factory=list)
    reads: list[int] = field(default_factory=list)


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, even inside strings. Names resolve to their latest binding."""
    lexer = _Lexer(text)
    lexer.scan(0, len(text))
    return lexer.assignments


class _Lexer:
    def __init__(self, text: str):
        self.text = text
        self.assignments: list[Assignment] = []
        self._bound: dict[str, int] = {}

    def scan(self, pos: int, end: int) -> None:
        while target := _TARGET_PATTERN.search(self.text, pos, end):
            name = target["name"] or target["macro"] or target["tag"]
            assignment = Assignment(name.lstrip("$-"), target["type"] or "")
            pos = self._read_value(assignment, target.end(), end)
            self._bound[assignment.name] = len(self.assignments)
            self.assignments.append(assignment)
            for span in assignment.quoted:
                self.scan(*span)

    def _read_value(self, assignment: Assignment, pos: int, end: int) -> int:
        """Consume concatenated terms and return their end offset."""
        start = _OPEN_PAREN_PATTERN.match(self.text, pos, end).end()
        while term := _TERM_PATTERN.match(self.text, start, end):
            kind = term.lastgroup
            if kind == "call" or (
                kind == "bare" and self._begins_assignment(start, end)
            ):
                return term.end() if kind == "call" else pos
            if kind not in ("bare", "variable"):
                self._read_string(assignment, *term.span(kind))
            elif (source_index := self._bound.get(term[kind].lstrip("$"))) is not None:
                assignment.reads.append(source_index)
            elif kind == "bare":
                assignment.bare.append(term.span(kind))
            pos = term.end()
            if not (concat_match := _CONCAT_PATTERN.match(self.text, pos, end)):
                break
            start = concat_match.end()
        return pos

    def _begins_assignment(self, pos: int, end: int) -> bool:
        """Check whether a value starts another assignment, as after a label or in ``a = b = 1``."""
        target = _TARGET_PATTERN.match(self.text, pos, end)
        if target is None or target[0].endswith(":"):
            return False
        return _TERM_PATTERN.match(self.text, target.end(), end) is not None

    def _read_string(self, assignment: Assignment, start: int, end: int) -> None:
        """Split a string into literal spans and interpolated references to already bound names."""
        for placeholder in _INTERPOLATION_PATTERN.finditer(self.text, start, end):
            if (
                source_index := self._bound.get(placeholder[placeholder.lastindex])
            ) is not None:
                assignment.reads.append(source_index)
                if start < placeholder.start():
                    assignment.quoted.append((start, placeholder.start()))
                start = placeholder.end()
        if start < end:
            assignment.quoted.append((start, end))
