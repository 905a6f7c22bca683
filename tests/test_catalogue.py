"""Tests for station catalogue jobs and constraint checks."""

from __future__ import annotations

from stationflow.operators.constraints import READING_CONSTRAINTS, find_violations
from stationflow.operators.coverage import find_inconsistent_rows
from stationflow.plans.catalogue import enable_stations, load_station_feed
from stationflow.plans.schema import add_column
from stationflow.sources.literals import create_station_ids_df
from stationflow.tables import REJECTED_STATIONS, STATION_FEED, STATIONS
from tests import build
from tests.build import append_rows, collect_sorted_rows


def test_feed_upserts_stations_and_preserves_enabled_flag(spark, store):
    append_rows(store, STATIONS, build.stations(spark, "A", "B"))
    enable_stations(store, create_station_ids_df(spark, ["A", "A", None, "NEW"]))
    records = [
        {"station_id": "A", "name": "RENAMED"},
        {"station_id": "A", "state": "COLO", "elevation": 10000},
        {"station_id": "NEW", "state": "NY"},
        {"station_id": None},
    ]
    expected = [
        ("A", None, "RENAMED", True),
        ("B", "CO", None, None),
        ("NEW", "NY", None, False),
    ]
    for _ in range(2):
        load_station_feed(store, build.make_df(spark, STATION_FEED, records))
        assert (
            collect_sorted_rows(
                store.read(STATIONS), "station_id", "state", "name", "enabled"
            )
            == expected
        )
    assert collect_sorted_rows(store.read(REJECTED_STATIONS), "feed_id", "reason") == [
        (2, "state:too_long,elevation:overflow"),
        (4, "station_id:not_null"),
    ]


def test_feed_preserves_columns_added_to_catalogue(spark, store):
    append_rows(store, STATIONS, build.stations(spark, "A"))
    add_column(store, STATIONS, "owner", "string", default="nobody")
    append_rows(
        store, STATIONS, build.stations(spark, "B").selectExpr("*", "'us' AS owner")
    )
    feed_df = build.make_df(
        spark, STATION_FEED, [{"station_id": "B"}, {"station_id": "C"}]
    )
    load_station_feed(store, feed_df)
    owners = collect_sorted_rows(store.read(STATIONS), "station_id", "owner")
    assert owners == [("A", "nobody"), ("B", "us"), ("C", "nobody")]


def test_readings_are_validated_against_staging_constraints(spark):
    readings_df = build.readings(
        spark,
        {"value": -99999, "mflag": ""},
        {"value": -(2**31), "element": "TMAXI"},
        {"seq": 9, "obs_date": None},
        {"seq": 9},
    )
    assert collect_sorted_rows(
        find_violations(readings_df, READING_CONSTRAINTS, "seq")
    ) == [
        (2, "element", "too_long"),
        (2, "value", "overflow"),
        (9, "obs_date", "not_null"),
        (9, "seq", "duplicate_key"),
        (9, "seq", "duplicate_key"),
    ]


def test_flags_out_of_range_snow_and_precipitation(spark):
    daily_df = build.make_daily_df(
        spark, {"snow": 9999}, {"prcp": 99999}, {"snow": 1925, "prcp": 18250}
    )
    actual = collect_sorted_rows(
        find_inconsistent_rows(daily_df), "daily_id", "problem"
    )
    assert actual == [(1, "impossible_snow"), (2, "impossible_precipitation")]
