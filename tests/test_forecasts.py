"""Tests for forecast parsing against Python's JSON parser. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import col

from stationflow.functions.forecast import parse_forecast_highs
from stationflow.tables import FORECASTS
from tests import build

PAYLOADS = [
    '{"temperatureMax":[45,50.5]}',
    ' {\n"a": {"temperatureMax": [1]},\t"temperatureMax" : [null, -4e1, "7", true, [2], {}, 0] } ',
    '{"temperatureMax":[1],"summary":"a \\"b\\" \\u00e9","temperatureMax":[2]}',
    '{"temperature\\u004dax":[123456789012345678901234567890123456789012]}',
    '{"temperatureMax":[1],"a":{"b":1,"b":2},"end_mark":{"c":[]}}',
    '{"temperatureMax":"[45]"}',
    '{"temperatureMax":{"0":45}}',
    '{"temperaturemax":[45]}',
    '{"temperatureMax":null}',
    '{"temperatureMax":[NaN]}',
    '{"temperatureMax":[045]}',
    '{"temperatureMax":[45],}',
    '{"temperatureMax":[45]} x',
    '{"temperatureMax":[45]}]',
    '{"temperatureMax":[45]},{}',
    '[{"temperatureMax":[45]}]',
    "{'temperatureMax':[45]}",
    '"text"',
    '""',
    "{}",
    "[]",
    "null",
    " ",
    None,
]


def parse_highs_in_python(payload: str | None) -> list[float | None] | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        body = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    highs = body.get("temperatureMax")
    if not isinstance(highs, list):
        return []
    return [float(item) if type(item) in (int, float) else None for item in highs]


def damaged(rng: Random) -> str:
    payload = rng.choice(PAYLOADS[:3])
    index = rng.randrange(len(payload))
    suffix = rng.choice([payload[index:], payload[index + 1 :], ""])
    return payload[:index] + rng.choice(["", *'{}[]",:.-e1 \\\n']) + suffix


def test_forecast_highs_match_strict_json_parser(spark):
    rng = Random(3)
    payloads = PAYLOADS + [damaged(rng) for _ in range(3000)]
    forecasts_df = build.make_df(
        spark, FORECASTS, ({"payload": payload} for payload in payloads)
    )
    actual = dict(
        forecasts_df.select("payload", parse_forecast_highs(col("payload"))).collect()
    )
    assert actual == {payload: parse_highs_in_python(payload) for payload in payloads}
