"""Parse daily high temperatures from a forecast service's JSON response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

# JSON key for the array of highs in Fahrenheit: index 0 is the fetch date, index 1 the next day.
HIGHS_JSON_KEY = "temperatureMax"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_forecast_highs(payload: Column, days: int | None = None) -> Column:
    """Parse the payload's highs as ``array<double>``, replacing non-numeric items with null.

    Return an empty array if the payload has no list of highs, and null if it is not a single
    complete JSON object. ``days`` limits the result to the first N days.
    """
    highs_variant = from_json(payload, f"{HIGHS_JSON_KEY} variant")[HIGHS_JSON_KEY]
    items = try_variant_get(highs_variant, "$", "array<variant>")
    highs = transform(F.slice(items, 1, days) if days else items, _number)
    return when(is_json_object(payload), coalesce(highs, array()))


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one JSON object, otherwise false or null.

    Spark's JSON parser ignores trailing content and returns partial results for malformed input,
    so the text is wrapped in an array ahead of a sentinel and is valid if the sentinel parses intact.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_end_mark":"'), sentinel, lit('"}]'))
    items = from_json(wrapped, "array<struct<_end_mark: string>>", _STRICT_JSON_OPTIONS)
    sentinel_matches = transform(
        items,
        lambda item: when(item.isNotNull(), item["_end_mark"].eqNullSafe(sentinel)),
    )
    return sentinel_matches == lit([False, True])


def _number(item: Column) -> Column:
    """Convert a JSON number to a double. A plain cast would also accept ``"45"`` and ``true``."""
    is_number = schema_of_variant(item).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(item, "$", "double"))
