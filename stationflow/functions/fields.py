"""Extract and parse the fields of an archive line. Parsers return null for malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    get,
    length,
    lit,
    split,
    substring_index,
    when,
)

from stationflow.tables import READING_COLUMNS

FIELD_NAMES = tuple(READING_COLUMNS)

_DATE_PATTERN = r"\A(?!0000)(?:\d{8}|\d{4}-\d\d-\d\d)\z"
_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"
_TIME_PATTERN = r"\A(?:(?:[01]\d|2[0-3])[0-5]\d|2400)\z"


def split_fields(line: Column) -> Column:
    """Split on commas without quote handling. Extra fields stay in a single trailing element."""
    return split(line, ",", len(FIELD_NAMES) + 1)


def get_field(fields: Column, name: str) -> Column:
    """Return the named field trimmed of ASCII whitespace, or null if the field is missing."""
    return _strip_whitespace(get(fields, FIELD_NAMES.index(name)))


def has_field(line: Column, name: str) -> Column:
    """Check whether the line has enough commas for the named field. Not valid for the first field."""
    return substring_index(line, ",", FIELD_NAMES.index(name)) != line


def extract_field(line: Column, name: str) -> Column:
    """Extract and trim a field known to be present. Much cheaper than splitting the line."""
    prefix = substring_index(line, ",", FIELD_NAMES.index(name) + 1)
    return _strip_whitespace(substring_index(prefix, ",", -1))


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format."""
    hyphenated = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso_date = when(length(text) == 8, hyphenated).otherwise(text)
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_value(text: Column) -> Column:
    """Parse a plain decimal as an integer of at most five digits, rounding half away from zero."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(5,0)").cast("int"))


def parse_minute(text: Column) -> Column:
    """Parse an ``HHMM`` time from 0000 to 2400 as minutes since midnight."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(3, 2).try_cast("int")
    return when(text.rlike(_TIME_PATTERN), minutes)


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(string.whitespace))
