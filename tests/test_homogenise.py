"""Tests for detecting, estimating and correcting level shifts injected into synthetic series."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, sign, when

from stationflow.models.homogenise import adjust_for_shifts, find_level_shifts
from stationflow.operators import skew
from stationflow.queries.models import (
    STORED_TEMPERATURES_SQL,
    homogenise_station_series,
)
from stationflow.sources import scratch
from stationflow.sources.dataset import Dataset
from stationflow.sources.literals import create_literal_df
from stationflow.tables import DAILY_WEATHER, STATIONS
from tests import build
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.costs import count_shuffled_rows

DATES = [date(2000, 1, 1) + timedelta(offset) for offset in range(8 * 365)]

INJECTED_SHIFTS = [
    ("S1", "tmax", date(2002, 6, 1), 25),
    ("S1", "tmax", date(2005, 3, 1), -15),
    ("S2", "tmax", date(2004, 1, 1), 12),
    ("S2", "tmin", date(2004, 1, 1), -20),
]


@pytest.fixture(scope="module")
def network(spark):
    """Build six nearby stations and a distant one with shared weather, noise, outliers and gaps."""
    rng = np.random.default_rng(2)
    seasonality = 150 * np.sin(np.arange(len(DATES)) * 2 * np.pi / 365.25)
    shared_signal = seasonality + rng.normal(0, 30, len(DATES))
    daily_rows, station_rows = [], []
    for i in range(7):
        station_id = f"S{i}"
        station_rows.append(
            {"station_id": station_id, "latitude": 40, "longitude": i / 10}
        )
        series = {}
        for measure, baseline in (("tmax", 150), ("tmin", 30)):
            values = shared_signal + baseline + 9 * i + rng.normal(0, 12, len(DATES))
            for *series_key, start, shift in INJECTED_SHIFTS:
                if series_key == [station_id, measure]:
                    values[DATES.index(start) :] += shift
            values[rng.random(len(DATES)) < 0.01] += 300
            values[rng.random(len(DATES)) < 0.002] = 9999
            series[measure] = values.round().astype(int).tolist()
        daily_rows += [
            {"station_id": station_id, "obs_date": day, "tmax": tmax, "tmin": tmin}
            for day, tmax, tmin in zip(DATES, series["tmax"], series["tmin"])
            if rng.random() > 0.03
        ]
    station_rows[-1]["latitude"] = -40
    return build.make_daily_df(spark, *daily_rows, *daily_rows[:50]), build.make_df(
        spark, STATIONS, station_rows
    )


@pytest.fixture(scope="module")
def search(network):
    return find_level_shifts(*network)


def test_detects_injected_shifts_without_false_positives(search):
    shifts_df = search.shifts
    detected = collect_sorted_rows(
        shifts_df, "station_id", "measure", "month_start", "shift"
    )
    assert [row[:2] for row in detected] == [row[:2] for row in INJECTED_SHIFTS]
    for (*_, month, shift), (*_, expected_month, expected_shift) in zip(
        detected, INJECTED_SHIFTS
    ):
        assert abs((month - expected_month).days) <= 31
        assert shift == pytest.approx(expected_shift, abs=3)
    assert max(collect_sorted_rows(shifts_df, "pass_no")) == (2,)


def test_adjustment_removes_shifts_and_preserves_latest_level(network, search):
    daily_df, stations_df = network
    adjusted_df = adjust_for_shifts(daily_df, search)
    assert adjusted_df.count() == daily_df.count()
    assert adjusted_df.filter(
        "obs_date >= '2005-05-01' AND adjusted_tmax <> tmax"
    ).isEmpty()
    homogenised_df = adjusted_df.withColumns(
        {name: adjusted_df[f"adjusted_{name}"] for name in ("tmax", "tmin")}
    )
    assert find_level_shifts(homogenised_df, stations_df).shifts.isEmpty()


def test_untestable_rows_are_flagged(network, search):
    adjusted_df = adjust_for_shifts(network[0], search).filter(
        "year(obs_date) BETWEEN 2001 AND 2006"
    )
    tested_flags = collect_sorted_rows(
        adjusted_df.select("station_id", "tmax_tested", "tmin_tested").distinct()
    )
    assert tested_flags == [(f"S{i}", i < 6, i < 6) for i in range(7)]


@pytest.mark.parametrize("closed", [30, 300])
def test_detects_shift_when_nearest_stations_are_closed(spark, closed):
    is_open = col("id") < 6
    lat_offset = when(is_open, sign("id") * 0.22).otherwise(col("id") / 10_000)
    stations_df = spark.range(6 + closed).withColumns(
        {
            "station_id": col("id").cast("string"),
            "latitude": 40 + lat_offset,
            "longitude": lit(0),
        }
    )
    days = when(is_open, expr("sequence(7305, 8765)")).otherwise(
        expr("sequence(0, 730)")
    )
    daily_df = stations_df.withColumn("day", explode(days)).selectExpr(
        "station_id",
        "date_from_unix_date(day) AS obs_date",
        "hash(day) % 50 + hash(day, id) % 9 + IF(id = 0 AND year(obs_date) > 1991, 50, 0) AS tmax",
        "int(NULL) AS tmin",
    )
    (detected,) = find_level_shifts(daily_df, stations_df).shifts.collect()
    assert (detected.station_id, detected.month_start, detected.witnesses) == (
        "0",
        date(1992, 1, 1),
        5,
    )
    assert detected.shift == pytest.approx(50, abs=2)


def test_detects_90_percent_of_shifts_injected_into_sample_data(spark, large_dir):
    """Inject a 2 °C shift per testable station, in one of four widely separated network copies."""
    daily_df, stations_df = map(
        Dataset(spark, large_dir).read, (DAILY_WEATHER, STATIONS)
    )
    baseline = find_level_shifts(daily_df, stations_df)
    months_by_station = defaultdict(list)
    for station_id, _, month in collect_sorted_rows(
        baseline.tested.filter("measure = 'tmax'")
    ):
        months_by_station[station_id].append(month)
    shift_starts, shift_rows = {}, []
    for i, (station_id, tested_months) in enumerate(months_by_station.items()):
        replica_id = f"{station_id}/{i % 4}"
        shift_starts[replica_id] = tested_months[len(tested_months) // 2]
        shift_rows.append((replica_id, shift_starts[replica_id], 20 * (-1) ** (i // 4)))

    def replicate_rows(df):
        replicated_df = df.withColumn("copy", explode(lit([0, 1, 2, 3])))
        return replicated_df.withColumn(
            "station_id", concat_ws("/", "station_id", "copy")
        )

    injected_shifts_df = create_literal_df(
        spark, shift_rows, "station_id string, start date, step int"
    )
    joined_df = replicate_rows(daily_df).join(injected_shifts_df, "station_id", "left")
    measure_exprs = {
        "tmax": expr("tmax + IF(obs_date >= start, step, 0)"),
        "tmin": expr("int(NULL)"),
    }
    rotated_longitude = expr("pmod(longitude + 180 + 72 * copy, 360) - 180")
    network = joined_df.withColumns(measure_exprs), replicate_rows(
        stations_df
    ).withColumn("longitude", rotated_longitude)

    detected = find_level_shifts(*network).shifts.collect()
    true_positives = [
        row
        for row in detected
        if row.measure == "tmax"
        and abs((row.month_start - shift_starts.get(row.station_id, date.min)).days)
        <= 62
    ]
    assert len(shift_starts) >= 150 and len(true_positives) >= 0.9 * len(shift_starts)
    baseline_shift_count = 4 * baseline.shifts.filter("measure = 'tmax'").count()
    assert len(detected) - len(true_positives) <= baseline_shift_count + 0.1 * len(
        shift_starts
    )


def test_months_are_not_shuffled_once_per_neighbour(network, no_broadcast, monkeypatch):
    original_save = scratch.ScratchFolder.save
    shuffled_row_counts = []

    def count_and_save(folder, df):
        if "voters" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_save(folder, df)

    monkeypatch.setattr(scratch.ScratchFolder, "save", count_and_save)
    search = find_level_shifts(network[0].filter("year(obs_date) < 2002"), network[1])
    compared_months = 6 * 5 * 2 * 24
    assert (
        not search.tested.isEmpty()
        and 0 < max(shuffled_row_counts) < 0.7 * compared_months
    )


def test_partition_counts_scale_with_daily_rows_and_compared_months(
    network, monkeypatch
):
    original_save = scratch.ScratchFolder.save
    partition_counts = {}

    def count_and_save(folder, df):
        for name in {"mean", "voters"}.intersection(df.columns):
            partition_counts.setdefault(name, df.rdd.getNumPartitions())
        return original_save(folder, df)

    monkeypatch.setattr(scratch.ScratchFolder, "save", count_and_save)
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 100)
    daily_df = network[0].filter("year(obs_date) < 2002")
    search = find_level_shifts(daily_df, network[1])
    compared_months = 6 * 5 * 2 * 24
    tested_months = 6 * 2 * 13
    assert search.shifts.isEmpty() and search.tested.count() == tested_months
    assert (
        partition_counts["mean"] >= daily_df.count() / 100
        and partition_counts["voters"] >= compared_months / 100
    )


def test_shift_detection_cleans_up_intermediate_tables(network, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    search = find_level_shifts(network[0].filter("year(obs_date) < 2002"), network[1])
    result_files = " ".join(search.shifts.inputFiles() + search.tested.inputFiles())
    assert [table_dir.name in result_files for table_dir in tmp_path.glob("*/*")] == [
        True,
        True,
    ]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_homogenisation_preserves_all_observed_temperatures(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = homogenise_station_series(spark, data_dir)
    observed_df = result_df.drop(
        "adjusted_tmax", "adjusted_tmin", "tmax_tested", "tmin_tested"
    )
    assert_matches_sql(observed_df, STORED_TEMPERATURES_SQL, data_dir)
    assert result_df.filter("(tmax IS NULL) <> (adjusted_tmax IS NULL)").isEmpty()
