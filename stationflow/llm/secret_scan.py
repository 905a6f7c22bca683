"""Detect credentials in text by their format and by the names they are assigned to."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from stationflow.llm.assignments import Assignment, lex_assignments
from stationflow.llm.batches import map_values
from stationflow.llm.frames import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f][0-9a-f]{15,}"),
}
_ASSIGNMENT_MARKERS = ("=", ":", "</", "#define")

# How strongly a name's suffix indicates a secret, matched on its lower-case, space-separated words.
# Only suffixes count: names like "password file" or "token count" describe a secret but aren't one.
_SENSITIVE_NAME_WEIGHTS = (
    (re.compile(r"(password|passwd|passphrase|secret|\bpwd|\bpass)$"), 1.0),
    (
        re.compile(r"(api|access|secret|private|signing|encryption|master|auth) ?key$"),
        1.0,
    ),
    (re.compile(r"(token|credentials?|authorization|\bauth|\bbearer)$"), 0.8),
    (re.compile(r"\b(key|salt|signature|cookie)$"), 0.4),
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^a-zA-Z0-9\s]"))
)
_PLACEHOLDER_PATTERN = re.compile(
    r"[x*.#_ -]*|<.*>|\$?\{.*\}|\$[a-z_]+|%\(?\w*\)?s|true|false|none|null|todo|redacted"
    r"|(change|replace)[ _-]?(me|it|this)|(your|example|dummy|sample|enter)[ _-].*",
    re.IGNORECASE,
)
_WORD_OR_IDENTIFIER_PATTERN = re.compile(r"(?:[^\W\d]|[.:!-])+")
_FULL_SCORE_LENGTH = 12


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


def find_secrets(documents: DataFrame, *, min_score: float = 0.35) -> DataFrame:
    """Add a ``secrets`` column of :func:`scan_text` findings for each ``text``, without a shuffle.

    Null and empty texts have no findings. Rows are scanned independently, so null and duplicate ids
    have no effect, and duplicate rows get the same findings.
    """
    schema = "array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>"
    secrets = map_values(
        lambda text: scan_text(text, min_score), schema, text_or_empty()
    )
    return restore_input_columns(
        nest_input_columns(documents, secrets=secrets), "secrets"
    )


def scan_text(text: str, min_score: float = 0.35) -> list[Finding]:
    """Return the secrets found in ``text``, sorted by start offset and then by kind.

    Spans are measured in code points, are end-exclusive and may overlap. The kinds are:

    * ``assign``: a well-known name with a value of 12 or more characters; the span covers both.
    * ``access``: a cloud access key id of 18 or more characters.
    * ``hex``: 16 or more lower-case hexadecimal digits.
    * ``literal``: a literal whose value flows into a sensitive ``name``, directly or through other
      variables, concatenation or interpolation, with a ``score`` of at least ``min_score``.
    """
    findings = [
        Finding(kind, *match.span())
        for kind, pattern in _TOKEN_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    if any(marker in text for marker in _ASSIGNMENT_MARKERS):
        matches = (
            match
            for match in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        )
        findings += (Finding("assign", *match.span()) for match in matches)
        findings += (
            finding for finding in _score_literals(text) if finding.score >= min_score
        )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _score_literals(text: str) -> Iterator[Finding]:
    """Score each combined value in a forward pass, then propagate scores back to its literals."""
    assignments = lex_assignments(text)
    literals = [_get_candidate_literals(text, assignment) for assignment in assignments]
    lengths, char_classes, scored_names = [], [], []
    for assignment, spans in zip(assignments, literals):
        literal_text = "".join(text[start:end] for start, end in spans)
        length = len(literal_text) + sum(lengths[source] for source in assignment.reads)
        lengths.append(min(length, _FULL_SCORE_LENGTH))
        literal_classes = {
            pattern for pattern in _CHARACTER_CLASSES if pattern.search(literal_text)
        }
        char_classes.append(
            literal_classes.union(
                *(char_classes[source] for source in assignment.reads)
            )
        )
        strength = (
            lengths[-1]
            / _FULL_SCORE_LENGTH
            * min(1.0, 0.4 + 0.2 * len(char_classes[-1]))
        )
        name = max(assignment.name, assignment.annotation, key=_score_name_sensitivity)
        scored_names.append((strength * _score_name_sensitivity(name), name))

    for i in reversed(range(len(assignments))):
        score, name = scored_names[i]
        for source in assignments[i].reads:
            scored_names[source] = max(scored_names[source], scored_names[i])
        if score:
            yield from (
                Finding("literal", *span, name, round(score, 3)) for span in literals[i]
            )


def _get_candidate_literals(text: str, assignment: Assignment) -> list[tuple[int, int]]:
    """Return literal spans, skipping placeholders and unquoted words (prose or unknown variables)."""
    unquoted = [
        span
        for span in assignment.bare
        if not _WORD_OR_IDENTIFIER_PATTERN.fullmatch(text, *span)
    ]
    return [
        span
        for span in assignment.quoted + unquoted
        if not _PLACEHOLDER_PATTERN.fullmatch(text, *span)
    ]


@lru_cache(maxsize=4096)
def _score_name_sensitivity(name: str) -> float:
    normalised = " ".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAME_WEIGHTS
            if pattern.search(normalised)
        ),
        0.0,
    )
