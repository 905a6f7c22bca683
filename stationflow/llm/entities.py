"""Detect PII in text: email and street addresses, numeric identifiers and person names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from stationflow.llm.names import (
    GIVEN_NAMES,
    NAME_PARTICLES,
    STREET_PARTICLES,
    STREET_TYPES_AFTER_NAME,
    STREET_TYPES_AFTER_NUMBER,
    STREET_TYPES_BEFORE_NAME,
    STREET_TYPES_WITHIN_NAME,
    TITLES,
)

GIVEN_NAME_POOLS = {name: pool for pool in GIVEN_NAMES.values() for name in pool}

_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})"
)
_DIGIT_PATTERN = re.compile("[0-9]")
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# A phone's country code is outside the capture group, so it is preserved and not part of the value.
_NUMBER_PATTERN = re.compile(
    rf"""(?=[\dA-Z(+]|[a-f][\da-f]*:) (?<![\dA-Za-z]) (?:
        (?P<iban> [A-Z]{{2}}\d\d (?:\ ?[A-Z\d]{{4}}){{2,7}} (?:\ ?\d{{1,3}})? )
      | (?<!:) (?P<ipv6> [\dA-Fa-f]{{1,4}} (?:::?[\dA-Fa-f]{{1,4}}){{2,7}} )
      | (?<!\d\.) (?P<ipv4> {_OCTET_PATTERN} (?:\.{_OCTET_PATTERN}){{3}} ) (?!\.\d)
      | (?<!\d\.)
        (?P<card> \d{{13,19}} | \d{{4}} (?: (?:[ -]\d{{4}}){{3}} | [ -]\d{{6}}[ -]\d{{5}} ))
      | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
      | (?:\+?1[ .-]?)? (?P<phone> (?:\(\d{{3}}\)\ ?\d{{3}}[ .-]|\d{{3}}[.-]\d{{3}}[.-]) \d{{4}} )
      | \+ (?:\d{{1,3}}(?=[ .(-])|[17]|\d\d) [ .-]?
        (?P<phone_abroad> (?:\(\d{{1,4}}\)\ ?)? \d (?:[ .-]?\d){{6,11}} ) (?!\.\d)
    ) (?![\dA-Za-z])""",
    re.VERBOSE | re.ASCII,
)
_PROPER_NOUN_PATTERN = r"[A-ZÀ-ÖØ-Þ][^\W\d_]+"
_STREET_NAME_PATTERN = rf"(?:(?:{'|'.join(STREET_PARTICLES)})\ ){{0,2}}{_PROPER_NOUN_PATTERN}(?:[ -]{_PROPER_NOUN_PATTERN}){{0,2}}"
_HOUSE_NUMBER_PATTERN = r"[1-9][0-9]{0,4}[A-Za-z]?(?![\w@]|[ .,:-][0-9])"
# A trailing street type is outside the capture group, so "St" and "Street" give the same value.
_ADDRESS_PATTERN = re.compile(
    rf"""(?<!\w) (?<![0-9][.,:-]) (?:
        ( {_HOUSE_NUMBER_PATTERN} \ {_STREET_NAME_PATTERN} ) \ (?:{"|".join(STREET_TYPES_AFTER_NAME)}) \b
      | ( {_HOUSE_NUMBER_PATTERN} ,? \ (?i:{"|".join(STREET_TYPES_AFTER_NUMBER)}) \ {_STREET_NAME_PATTERN} )
      | ( (?i:{"|".join(STREET_TYPES_BEFORE_NAME)}) \ {_STREET_NAME_PATTERN} ,? \ {_HOUSE_NUMBER_PATTERN} )
      | ( {_PROPER_NOUN_PATTERN} (?:[ -](?=[A-Z]))? (?i:{"|".join(STREET_TYPES_WITHIN_NAME)}) \ {_HOUSE_NUMBER_PATTERN} )
    )""",
    re.VERBOSE,
)
_NAME_PREFIX_PATTERN = re.compile(rf"(?:{'|'.join([*TITLES, *GIVEN_NAME_POOLS])})\.? ")
_NAME_WORD_PATTERN = re.compile(r"(?:[OD]['’])?[^\W\d_]+")
_NAME_PARTICLES_PATTERN = re.compile(rf"(?:(?:{'|'.join(NAME_PARTICLES)})[ -]){{0,2}}")
_MAX_NAME_WORDS = 4


class Mention(NamedTuple):
    """An entity mention: its span in code points and its normalised ``value``.

    ``gender`` is set for a word that appears between a gendered title and a surname in the text.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span.

    A name is a known given name or a title, followed by capitalised words. Each of its words is an
    entity and is also matched elsewhere in the text, as in "Anna von Weber ... WEBER said".
    A street address is a house number and a street name, in English, French, Spanish or German.
    """
    candidates = [
        *_find_emails(text),
        *_find_numeric_identifiers(text),
        *_find_street_addresses(text),
        *_find_names(text),
    ]
    mentions: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted_digits = (
        int(digit) << (i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Mention]:
    if "@" in text:
        for match in _EMAIL_PATTERN.finditer(text):
            yield Mention(*match.span(1), "email", match[1].lower())


def _find_numeric_identifiers(text: str) -> Iterator[Mention]:
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _NUMBER_PATTERN.finditer(text):
        kind = match.lastgroup.removesuffix("_abroad")
        raw_value = match[match.lastgroup]
        value = (
            raw_value.lower()
            if kind.startswith("ip")
            else "".join(filter(str.isalnum, raw_value))
        )
        if _is_valid(kind, value):
            yield Mention(*match.span(match.lastgroup), kind, value)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        # Accept 16 digits even if the Luhn check fails: a mistyped card number is still sensitive.
        return len(value) == 16 or luhn_remainder(value) == 0
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True


def _find_street_addresses(text: str) -> Iterator[Mention]:
    if _DIGIT_PATTERN.search(text):
        for match in _ADDRESS_PATTERN.finditer(text):
            yield Mention(
                *match.span(match.lastindex), "address", match[match.lastindex]
            )


def _find_names(text: str) -> Iterator[Mention]:
    name_words: set[str] = set()
    genders: dict[str, str] = {}
    for prefix_match in _NAME_PREFIX_PATTERN.finditer(text):
        prefix = prefix_match[0].rstrip(". ")
        ends_sentence = prefix not in TITLES and "." in prefix_match[0]
        if (
            not ends_sentence
            and not text[prefix_match.start() - 1 : prefix_match.start()].isalnum()
        ):
            next_words = [
                word
                for word in _read_capitalised_words(text, prefix_match.end())
                if word not in TITLES
            ]
            name_words.update([prefix, *next_words] if next_words else [])
            if len(next_words) > 1 and (gender := TITLES.get(prefix)):
                genders.setdefault(next_words[0], gender)
    name_words.difference_update(TITLES)
    if name_words:
        word_by_variant = {
            variant: word
            for word in sorted(name_words)
            for variant in (word, word.upper())
        }
        for word_match in _NAME_WORD_PATTERN.finditer(text):
            if word := word_by_variant.get(word_match[0]):
                kind = "given_name" if word in GIVEN_NAME_POOLS else "name"
                yield Mention(*word_match.span(), kind, word, genders.get(word))


def _read_capitalised_words(text: str, pos: int) -> list[str]:
    words: list[str] = []
    while len(words) < _MAX_NAME_WORDS:
        if not (
            match := _NAME_WORD_PATTERN.match(
                text, _NAME_PARTICLES_PATTERN.match(text, pos).end()
            )
        ):
            break
        is_abbreviation = (
            len(match[0]) == 1 or match[0] in TITLES
        ) and text.startswith(". ", match.end())
        if not match[0][0].isupper() or not (is_abbreviation or match[0][-1].islower()):
            break
        words += [] if is_abbreviation else [match[0]]
        pos = match.end() + 1 + is_abbreviation
        if text[pos - 1 : pos] not in (" ", "-"):
            break
    return words
