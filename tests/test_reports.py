"""Tests for report sort order, report arguments and exact Fahrenheit conversion."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from stationflow.functions.dates import calendar_day
from stationflow.functions.measures import to_fahrenheit, mean_fahrenheit
from stationflow.operators.forecasts import latest_high_subquery
from stationflow.operators.reports import (
    compare_with_today,
    same_day_history,
    station_series,
)
from stationflow.queries import all_queries, reports
from stationflow.tables import FORECASTS
from tests import build
from tests.build import DEFAULT_DATE, collect_sorted_rows
from tests.compare import assert_matches_sql

TMAX_AND_TMIN = {"tmax": 50, "tmin": 0}


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("temperature_report", ["station_id", "obs_date"]),
        ("same_day_history", ["station_id", "obs_date"]),
        ("refresh_same_day_history", ["station_id", "obs_date"]),
        ("stations_by_id_prefix", ["name"]),
        ("rows_per_year", ["obs_year"]),
        ("irregular_station_years", ["obs_year", "station_id"]),
        ("station_year", ["obs_date"]),
    ],
)
def test_sorted_with_nulls_last(spark, awkward_dir, name, order):
    rows = all_queries()[name](spark, awkward_dir).collect()
    sort_keys = [
        [(row[column] is None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


def test_fahrenheit_is_exact_to_two_decimals_for_every_storable_value(spark):
    tenths = col("id").cast("int")
    df = spark.range(-99999, 100000).select(
        "id", to_fahrenheit(tenths), mean_fahrenheit(tenths, lit(7))
    )
    for value, value_f, mean_f in df.collect():
        assert value_f == float(value * Decimal("0.18") + 32)
        assert mean_f == float((value + 7) * Decimal("0.09") + 32)


def test_calendar_day_defaults_to_run_date():
    assert calendar_day(run_date=date(2012, 3, 4)) == (3, 4)
    assert calendar_day(2, 29, date(2011, 3, 4)) == (2, 29)
    with pytest.raises(ValueError, match="not a calendar day"):
        calendar_day(2, 30)


def test_same_day_history_matches_leap_day_exactly_and_excludes_stations(spark):
    days = [date(2008, 2, 29), date(2009, 2, 28), date(2009, 3, 1)]
    rows = (
        {"station_id": station_id, "obs_date": day, **TMAX_AND_TMIN}
        for station_id in "AB"
        for day in days
    )
    stations = build.stations(spark, "A", "B")
    history = same_day_history(
        build.make_daily_df(spark, *rows), stations, "CO", 2, 29, exclude=["B"]
    )
    assert collect_sorted_rows(history, "station_id", "obs_date") == [("A", days[0])]


def test_explicit_high_overrides_forecast(spark, small_dir):
    chart = reports.compare_with_today(spark, small_dir, month=7, day=4, high_f=0.0)
    assert set(
        collect_sorted_rows(chart.filter("series = 'today'"), "label", "tmax_f")
    ) == {("Today", 0.0)}


def test_null_latest_high_does_not_fall_back_to_earlier_forecast(spark):
    forecast_rows = (
        {
            "station_id": "A",
            "fetched_at": datetime(2010, 1, 24, hour),
            "payload": payload,
        }
        for hour, payload in (
            (17, '{"temperatureMax":[null]}'),
            (9, '{"temperatureMax":[45]}'),
        )
    )
    today_high = latest_high_subquery(
        build.make_df(spark, FORECASTS, forecast_rows), "A", DEFAULT_DATE
    )
    history = same_day_history(
        build.make_daily_df(spark, TMAX_AND_TMIN),
        build.stations(spark, "A"),
        "CO",
        1,
        24,
    )
    assert collect_sorted_rows(
        compare_with_today(history, "A", today_high), "series"
    ) == [("station",)]


def test_point_numbers_are_consecutive_for_heavily_duplicated_date(spark):
    history = spark.range(25_000).select(
        lit("A").alias("station_id"),
        lit(None).cast("string").alias("name"),
        lit(DEFAULT_DATE).alias("obs_date"),
        when(col("id") == 0, 50.0).otherwise(41.0).alias("tmax_f"),
    )
    expected = [(point_no, 41.0) for point_no in range(1, 25_000)] + [(25_000, 50.0)]
    assert (
        collect_sorted_rows(station_series(history), "point_no", "tmax_f") == expected
    )


def test_results_are_independent_of_session_time_zone(spark, awkward_dir, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    chart = reports.compare_with_today(spark, awkward_dir)
    assert_matches_sql(chart, reports.COMPARE_WITH_TODAY_SQL, awkward_dir)
    highs = reports.forecast_high(spark, awkward_dir)
    assert_matches_sql(highs, reports.FORECAST_HIGH_SQL, awkward_dir)
