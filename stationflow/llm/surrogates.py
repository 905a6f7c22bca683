"""Keyed surrogates for PII that preserve type, gender, script and format.

Each candidate is determined by the key, the entity and the attempt number, and cannot be traced
back without the key. The caller is responsible for checking for collisions.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from stationflow.llm.entities import GIVEN_NAME_POOLS, iban_remainder, luhn_remainder
from stationflow.llm.names import (
    GENDERED_ENDINGS,
    GIVEN_NAME_ENDINGS,
    CONSONANTS_AND_VOWELS,
    STREET_PARTICLES,
    STREET_TYPES_AFTER_NUMBER,
    STREET_TYPES_BEFORE_NAME,
    STREET_TYPES_WITHIN_NAME,
    TITLES,
)

# After this many collisions, treat the format as exhausted and generate slightly longer candidates.
ATTEMPTS_PER_FORMAT = 8
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_STREET_WORDS = {
    *STREET_TYPES_AFTER_NUMBER,
    *map(str.lower, STREET_TYPES_BEFORE_NAME),
    *STREET_TYPES_WITHIN_NAME,
}
# Known given names are surrogates for each other, so generated names must not collide with them.
_RESERVED_WORDS = {*GIVEN_NAME_POOLS, *TITLES}


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded with a key and a message."""

    def __init__(self, key: bytes, *message: object):
        self._state = hmac.digest(key, repr(message).encode(), "sha256")

    def choice(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8], "big") % len(options)]

    def text(self, alphabet: str, length: int) -> str:
        return "".join(self.choice(alphabet) for _ in range(length))

    def like(self, template: str) -> str:
        return "".join(self.choice(_get_alphabet(character)) for character in template)


def generate_surrogate(
    key: bytes, entity_type: str, value: str, attempt: int, gender: str | None = None
) -> str:
    """Generate a surrogate for an entity in the same format as ``value``.

    Args:
        gender: ``female`` or ``male``, for given names that are not in the name pools.
    """
    if entity_type == "given_name":
        return _next_given_name(key, value)
    draws = _KeyedRandom(key, entity_type, value, attempt)
    extra = attempt // ATTEMPTS_PER_FORMAT
    if suffixes := GIVEN_NAME_ENDINGS.get((_get_script(value[0]), gender)):
        return _generate_pseudoword(draws, value, extra, draws.choice(suffixes))
    return _GENERATORS[entity_type](draws, value, extra)


def format_surrogate(entity_type: str, mention: str, surrogate: str) -> str:
    """Apply the capitalisation or separators of the original ``mention`` to a surrogate."""
    if entity_type in ("email", "ipv6"):
        pairs = zip(mention.rjust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    if entity_type in ("phone", "card", "ssn", "iban"):
        chars = iter(surrogate)
        formatted = "".join(next(chars) if old.isalnum() else old for old in mention)
        return formatted + "".join(chars)
    return surrogate.upper() if mention.isupper() else surrogate


def _next_given_name(key: bytes, name: str) -> str:
    """Return the next name in a keyed cycle of names with the same script and gender."""
    cycle = sorted(
        GIVEN_NAME_POOLS[name], key=lambda x: hmac.digest(key, x.encode(), "sha256")
    )
    return cycle[cycle.index(name) - 1]


def _generate_name(draws: _KeyedRandom, value: str, extra: int) -> str:
    suffix = next((s for s in GENDERED_ENDINGS if value.lower()[1:].endswith(s)), "")
    return _generate_pseudoword(draws, value, extra, suffix)


def _generate_pseudoword(
    draws: _KeyedRandom, value: str, extra: int, suffix: str
) -> str:
    """Generate a pronounceable word in the value's script, gender-neutral if ``suffix`` is empty."""
    length = max(len(value) - len(suffix), 3) + 2 * extra
    alphabets = CONSONANTS_AND_VOWELS.get(
        _get_script(value[0]), (_get_alphabet(value.lower()[-1]),) * 2
    )
    while True:
        stem = "".join(draws.choice(alphabets[i % 2]) for i in reversed(range(length)))
        word = (stem + suffix).capitalize()
        if (
            suffix or not stem.endswith(GENDERED_ENDINGS)
        ) and word not in _RESERVED_WORDS:
            return word


def _generate_address(draws: _KeyedRandom, value: str, extra: int) -> str:
    """Replace the house number and street name, preserving the street type."""

    def replace_word(match: re.Match) -> str:
        word = match[0]
        if word[0].isdigit():
            return draws.text("123456789", 1 + extra) + draws.like(word[1:])
        if word in STREET_PARTICLES or word.lower() in _STREET_WORDS:
            return word
        street_type = next(
            (s for s in STREET_TYPES_WITHIN_NAME if word.endswith(s)), ""
        )
        return (
            _generate_name(draws, word.removesuffix(street_type), extra) + street_type
        )

    return re.sub(r"\w+", replace_word, value)


def _generate_email(draws: _KeyedRandom, value: str, extra: int) -> str:
    address, _, tld = value.rpartition(".")
    return f"{draws.like(address[0] * extra + address)}.{tld}"


def _generate_digits(draws: _KeyedRandom, value: str, extra: int) -> str:
    first_digit = "0" if value[0] == "0" else draws.choice("12345678")
    return first_digit + draws.text(string.digits, len(value) - 1 + extra)


def _generate_card_number(draws: _KeyedRandom, value: str, extra: int) -> str:
    body = value[0] + draws.text(string.digits, len(value) - 2 + extra)
    return body + str(-luhn_remainder(body + "0") % 10)


def _generate_iban(draws: _KeyedRandom, value: str, extra: int) -> str:
    country = value[:2]
    account = draws.like(value[4:] + "0" * extra)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_ipv4(draws: _KeyedRandom, value: str, extra: int) -> str:
    """Generate same-width octets, falling back to any width and then to IPv6 once exhausted."""
    if extra > 1:
        return _generate_ipv6(draws, value, extra)
    octet_ranges = (
        range(1, 255) if extra else _OCTETS_BY_WIDTH[len(octet)]
        for octet in value.split(".")
    )
    return ".".join(str(draws.choice(octets)) for octets in octet_ranges)


def _generate_ipv6(draws: _KeyedRandom, value: str, extra: int) -> str:
    widths = [4] * 8 if extra else map(len, value.split(":"))
    return ":".join(draws.text("0123456789abcdef", width) for width in widths)


_GENERATORS = {
    "name": _generate_name,
    "address": _generate_address,
    "email": _generate_email,
    "phone": _generate_digits,
    "ssn": _generate_digits,
    "card": _generate_card_number,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
}


def _get_script(character: str) -> str:
    return unicodedata.name(character, "UNKNOWN").split()[0]


@lru_cache(maxsize=4096)
def _get_alphabet(character: str) -> str:
    """Return a character's possible replacements: nearby code points of the same script and category."""
    if not character.isalnum():
        return string.ascii_lowercase if character == "_" else character
    block_start = ord(character) & ~0x7F
    char_class = _get_script(character), unicodedata.category(character)
    neighbours = map(chr, range(block_start, block_start + 0x80))
    matches = (
        c for c in neighbours if (_get_script(c), unicodedata.category(c)) == char_class
    )
    return "".join(matches)
