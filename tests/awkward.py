"""A small edge-case dataset, far dirtier than real data: ties, duplicates, nulls and extreme values.

All of the data, including the corrupted lines and payloads, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import product
from math import cos
from random import Random

from stationflow import tables
from stationflow.tables import Table

KNOWN_STATION_IDS = [
    "USC90000001",
    "USW90000002",
    "USW90000003",
    "USW90000004",
    "usc90000001",
    "ÅRE",
    "",
]
UNKNOWN = ["USC90000001 ", "XXX00000000"]
INT32_MAX = 2**31 - 1

_SOUTHERN_STATION_ID = "ASN00000001"
_ELEMENTS = ["TMAX", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "tmin", ""]
_FLAGS = [None, None, None, None, "", "A", "a", "I", "?"]
_NULLABLE_BOOLEANS = [True, False, None]
_MINUTES = [None, None, None, 0, 420, 1440, -1]
_YEARS = [1900, 1903, 1996, 2000, 2004, 2005, 2008, 2009, 2010, 2012]
_TIMESTAMPS = [
    None,
    datetime(2011, 3, 13, 2, 30),
    datetime(2010, 2, 23, 23, 59, 59, 999999),
]


def generate_edge_case_tables(seed: int) -> list[tuple[Table, list[dict]]]:
    rng = Random(seed)
    return [
        (tables.STAGED_READINGS, _generate_staged_rows(rng)),
        (
            tables.DAILY_WEATHER,
            _generate_daily_rows(rng) + _generate_seasonal_tmin_rows(Random(seed)),
        ),
        (tables.STATIONS, _stations(rng)),
        (tables.STATION_FEED, _generate_station_feed_rows(rng)),
        (tables.STATION_LISTS, _generate_station_list_rows(rng)),
        (tables.ARCHIVE_LINES, _generate_archive_line_rows(rng)),
        (tables.INDEX_PAGES, _generate_index_page_rows()),
        (tables.FORECASTS, _generate_forecast_rows(rng)),
        (tables.ELEMENT_CODES, _generate_element_code_rows()),
        (tables.FLAG_CODES, _generate_flag_code_rows()),
    ]


def generate_patchy_year_tables(seed: int) -> list[tuple[Table, list[dict]]]:
    """Generate years of seasonal highs with gaps, duplicates, outliers and invalid state codes."""
    rng = Random(seed)
    states = ["CO", "CO", "CO", "CO", "co", " ", "", None]
    stations = [
        {"station_id": f"S{index}", "state": state}
        for index, state in enumerate(states)
    ]
    daily_rows = []
    for index in range(len(states) + 1):
        start_date = date(rng.choice([2007, 2008, 2009]), 1, 1)
        for offset in range(200 if index == 3 else rng.choice([731, 1000, 1200])):
            high = round(150 + 20 * index - 120 * cos(offset / 58) + rng.gauss(0, 30))
            for _ in range(rng.choices([0, 1, 2], [1, 10, 1])[0]):
                tmax = rng.choices([high, high + 250, 9999, None], [96, 1, 1, 2])[0]
                day = start_date + timedelta(offset)
                daily_rows.append(
                    {"station_id": f"S{index}", "obs_date": day, "tmax": tmax}
                )
    return [
        (tables.DAILY_WEATHER, daily_rows),
        (tables.STATIONS, stations),
        (tables.STAGED_READINGS, []),
    ]


def _random_date(rng: Random) -> date:
    month, day, max_offset = rng.choice(
        [(1, 24, 0), (1, 21, 7), (2, 27, 3), (12, 29, 5)]
    )
    return date(rng.choice(_YEARS), month, day) + timedelta(rng.randint(0, max_offset))


def _value(rng: Random) -> int | None:
    if rng.random() < 0.01:
        return rng.choice([INT32_MAX, -INT32_MAX - 1])
    return rng.choice([None, 0, -1, 50, 61, 321, 322, 322, 400, 400, -400, 9999])


def _random_key(rng: Random) -> dict:
    return {
        "station_id": rng.choice(
            KNOWN_STATION_IDS + UNKNOWN + KNOWN_STATION_IDS[:1] * 3
        ),
        "obs_date": _random_date(rng),
        "obs_minute": rng.choice(_MINUTES),
    }


def _generate_staged_rows(rng: Random) -> list[dict]:
    return [
        {
            "seq": seq,
            **_random_key(rng),
            "element": rng.choice(_ELEMENTS),
            "value": _value(rng),
            **{flag: rng.choice(_FLAGS) for flag in tables.FLAG_COLUMNS},
            "created_at": rng.choice(_TIMESTAMPS),
        }
        for seq in rng.sample(range(-500, 9000), 3000)
    ]


def _generate_daily_rows(rng: Random) -> list[dict]:
    keys = [_random_key(rng) for _ in range(3000)]
    for station_id, year, day in product(
        KNOWN_STATION_IDS + UNKNOWN, (2008, 2009, 2010), range(1, 23)
    ):
        keys.append({"station_id": station_id, "obs_date": date(year, 7, day)})
    return [
        {
            "daily_id": daily_id,
            **key,
            **{measure: _value(rng) for measure in tables.MEASURES},
            "created_at": rng.choice(_TIMESTAMPS),
            "modified_at": rng.choice(_TIMESTAMPS),
        }
        for daily_id, key in zip(rng.sample(range(-500, 9000), len(keys)), keys)
    ]


def _generate_seasonal_tmin_rows(rng: Random) -> list[dict]:
    days = [date(2003, 12, 1) + timedelta(offset) for offset in range(800)]
    keys = product([KNOWN_STATION_IDS[3], UNKNOWN[1], _SOUTHERN_STATION_ID], days)
    return [
        {
            "daily_id": daily_id,
            "station_id": station_id,
            "obs_date": day,
            "tmin": _value(rng),
        }
        for daily_id, (station_id, day) in enumerate(keys, start=9000)
    ]


def _random_station_details(rng: Random) -> dict:
    latitude, longitude = rng.choice(
        [(39.7, -105.0)] * 4 + [(0.0, 179.999), (89.998, 10.0)]
    )
    return {
        "latitude": rng.choice([latitude + rng.randint(0, 6) / 2000] * 9 + [None]),
        "longitude": rng.choice([1, 1, 1, -1]) * longitude + rng.randint(-3, 3) / 900,
        "elevation": rng.choice([None, -999.9, 1600.5]),
        "state": rng.choice(["CO", "CO", "co", "NY", "TX", "", " ", None]),
        "name": rng.choice(
            [None, "DIA", "dia 2 ", " DIA", "DÍA", "Diamond", "😀" * 30]
        ),
        "wmo_id": rng.choice([None] * 9 + ["", "", "72565", "72469"]),
    }


def _stations(rng: Random) -> list[dict]:
    extra_ids = [f"USW{index:08d}" for index in range(60)]
    rows = [
        {
            "station_id": station_id,
            **_random_station_details(rng),
            "enabled": rng.choice(_NULLABLE_BOOLEANS),
        }
        for station_id in KNOWN_STATION_IDS + extra_ids
    ]
    for index, row in enumerate(rows[:4]):
        row.update(state="CO", latitude=39.7, longitude=-105.0 + index // 2 / 100)
    return [
        *rows,
        {"station_id": _SOUTHERN_STATION_ID, "latitude": -35.3, "longitude": 149.2},
    ]


def _generate_station_feed_rows(rng: Random) -> list[dict]:
    invalid_overrides = [
        {"name": "😀" * 31},
        {"state": "CO "},
        {"gsn_flag": "GSN1", "hcn_crn_flag": "HCN1", "wmo_id": "123456"},
        {"latitude": -1000.0, "longitude": 999.9999},
        {"longitude": 1000.0, "elevation": -10000.0},
    ]
    ids = (
        KNOWN_STATION_IDS
        + UNKNOWN
        + [None, None]
        + [f"NEW{index}" for index in range(20)]
    )
    return [
        {
            "station_id": rng.choice(ids),
            **_random_station_details(rng),
            **rng.choice(invalid_overrides + [{}] * 8),
        }
        for _ in range(70)
    ]


def _generate_station_list_rows(rng: Random) -> list[dict]:
    collect_ids = (
        KNOWN_STATION_IDS[:3]
        + KNOWN_STATION_IDS[:1]
        + ["ÅRE", "XXX00000000", "USW90000004 ", None]
    )
    rows = [
        {"list_name": "collect", "station_id": station_id} for station_id in collect_ids
    ]
    for name in ("historic", "enable", "Collect"):
        ids = rng.choices(KNOWN_STATION_IDS + UNKNOWN + [None], k=9)
        rows += [{"list_name": name, "station_id": station_id} for station_id in ids]
    return rows


def _random_archive_line(rng: Random, inject_error: bool) -> str:
    fields = [
        rng.choice(KNOWN_STATION_IDS + ['"USC90000001"', "USC900000010"]),
        _random_date(rng).strftime(rng.choice(["%Y%m%d", "%Y-%m-%d"])),
        rng.choice(_ELEMENTS + ["TMAXI"]),
        rng.choice(
            ["0", "-12", "+007", "12.5", "-12.5", "-0.4", "99999.49", "0" * 50 + "1"]
        ),
        *(rng.choice(["", "", "A", "a", "😀"]) for _ in tables.FLAG_COLUMNS),
        rng.choice(["", "0000", "0700", "2359", "2400"]),
    ]
    if inject_error:
        field_index, text = rng.choice(
            [(0, "XXX00000000"), (4, "AB"), (6, " A")]
            + [
                (1, text)
                for text in ("", "20100230", "19000229", "2010-1-24", "00000101")
            ]
            + [(3, text) for text in ("", "1e2", ".5", "5.", "99999.5", "٣", "1 ")]
            + [(7, text) for text in ("2401", "0760", "700", "07:00")]
        )
        fields[field_index] = text
        fields = fields[: rng.choice([8] * 6 + [0, 1, 2, 3, 7])]
    elif rng.random() < 0.2:
        fields += ['"moved', ' see log"']
    padded = (rng.choice(["", "", "", " ", "\t\v"]) + text for text in fields)
    return ",".join(padded) + rng.choice(["", "", "\f ", "\r"])


def _generate_archive_line_rows(rng: Random) -> list[dict]:
    error_rates = {
        "1900.csv.gz": 0,
        "1999.csv.gz": 0,
        "2000 (copy) [1]+100%.csv.gz": 0,
        "2009.csv.gz": 0.8,
        "2010.csv": 0,
        "2010.csv.gz": 0,
        "2010_0001.csv.gz": 0.1,
        "2010_é.csv.gz": 0,
        "2011.csv.gz.tmp": 0.5,
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "line": _random_archive_line(rng, rng.random() < rate),
        }
        for name, rate in error_rates.items()
        for line_no in range(1, 300)
    ]
    rows.append({"file_name": "2001.csv.gz", "line_no": 1, "line": "NOBODY,never,TMAX"})
    rows.append({"file_name": "2012.csv.gz", "line_no": 1, "line": ""})
    rng.shuffle(rows)
    return rows


def _generate_index_page_rows() -> list[dict]:
    names = [
        "2010.csv.gz",
        "1900.csv.gz",
        "2010.csv",
        "2009.csv.gz",
        "2003.csv.gz",
        "2010.csv.gz",
    ]
    listing = "<table>" + "".join(f"<tr><td><a href={name}>file</a>" for name in names)
    pages = (listing, None, "", listing)
    return [{"url": "https://mirror.example/", "html": html} for html in pages]


def _random_forecast_payload(rng: Random) -> str | None:
    highs = rng.choices([41, 42.98, 89.96, 104, -40.0, None, "41", True, [41]], k=4)
    indent = rng.choice([None, 1])
    valid = json.dumps({"summary": "mild", "temperatureMax": highs}, indent=indent)
    malformed = [
        None,
        "",
        "null",
        "41",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        f"{valid} {valid}",
        "{}",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.lower(),
        f'{{"day": {valid}}}',
        '{"temperatureMax": 41}',
    ]
    return valid if rng.random() < 0.7 else rng.choice(malformed)


def _generate_forecast_rows(rng: Random) -> list[dict]:
    days = [datetime(2012, 1, 24), datetime(2012, 1, 23), datetime(2010, 1, 22)]
    rows = [
        {
            "station_id": rng.choice(KNOWN_STATION_IDS + UNKNOWN),
            "fetched_at": rng.choice(days) + timedelta(hours=rng.choice([0, 9, 23])),
            "payload": _random_forecast_payload(rng),
        }
        for _ in range(300)
    ]
    latest_fetch = {
        "station_id": KNOWN_STATION_IDS[0],
        "fetched_at": days[0] + timedelta(hours=23),
    }
    return (
        rows + rows[:40] + [{**latest_fetch, "payload": '{"temperatureMax": [4.5e1]}'}]
    )


def _generate_element_code_rows() -> list[dict]:
    entries = [("TMAX", None), ("TMIN", "low"), ("TMAX", "high"), ("PRCP", "rain")]
    return [{"name": name, "description": description} for name, description in entries]


def _generate_flag_code_rows() -> list[dict]:
    entries = [
        ("qflag", "I", "first"),
        ("qflag", "I", "second"),
        ("qflag", "", "empty"),
        ("sflag", "a", "small"),
        ("sflag", "A", None),
        ("sflag", "A", "capital"),
        ("MFLAG", "A", "another kind"),
    ]
    return [dict(zip(("flag_kind", "flag", "description"), entry)) for entry in entries]
