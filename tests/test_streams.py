"""Tests that streaming output is unaffected by batch boundaries, duplicate input and restarts."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from stationflow.operators import skew
from stationflow.operators.arrivals import update_missing_elements, find_record_highs
from stationflow.plans.merge import release_held
from stationflow.sources.filesystem import Folder
from stationflow.sources.literals import create_station_ids_df
from stationflow.streaming import readings
from stationflow.streaming.archives import watch_archives
from stationflow.streaming.forecasts import track_forecasts
from stationflow.streaming.replay import replay_rows_in_batches
from stationflow.streaming.runner import FileStreamSource
from stationflow.tables import (
    ARRIVAL_COUNTS,
    CURRENT_FORECASTS,
    DAILY_WEATHER,
    FORECASTS,
    HELD_READINGS,
    DAILY_KEY,
    LOAD_LEDGER,
    MEASURES,
    RECORD_ALERTS,
    STATIONS,
    UNREADABLE_PAYLOADS,
)
from tests import build, golden
from tests.build import (
    DEFAULT_DATE,
    EARLIER,
    LATER,
    deliver_rows,
    deliver_archive,
    append_rows,
    collect_sorted_rows,
)


@pytest.fixture
def feed(tmp_path: Path) -> FileStreamSource:
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(
        str(tmp_path / "inbox"), str(tmp_path / "progress"), files_per_batch=1
    )


@pytest.fixture(params=["before", "after"])
def crash_then_restart(request, monkeypatch):
    """Return a runner that crashes a stream just before or after a commit, then restarts it."""

    def run(start_query) -> None:
        original_publish = Folder.publish_text

        def failing_publish(*args) -> None:
            if request.param == "after":
                original_publish(*args)
            raise ConnectionError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", failing_publish)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def wanted(spark, store):
    append_rows(store, STATIONS, build.stations(spark, golden.FIRST, golden.SECOND))
    return create_station_ids_df(spark, [golden.FIRST, golden.SECOND])


def test_archives_load_in_order_across_restart(store, feed, wanted):
    deliver_archive(feed, "2010.csv.gz", golden.LINES_2010)
    deliver_archive(feed, "2011.csv.gz.tmp", golden.LINES_2011)
    watch_archives(feed, wanted, store, clock=lambda: EARLIER).awaitTermination()
    deliver_archive(feed, "2010_1.csv.gz", golden.LINES_WITH_BAD_DATE)
    deliver_archive(feed, "2011.csv.gz", golden.LINES_2011)
    watch_archives(feed, wanted, store, clock=lambda: LATER).awaitTermination()

    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER).drop("daily_id"))
        == golden.EXPECTED_DAILY_ROWS
    )
    assert collect_sorted_rows(
        store.read(LOAD_LEDGER), "run_no", "file_name", "status"
    ) == [
        (1, "2010.csv.gz", "loaded"),
        (2, "2010_1.csv.gz", "failed"),
        (3, "2011.csv.gz", "loaded"),
    ]


@pytest.mark.parametrize(
    ("per_batch", "file_time"), [(1, None), (3, 1_500_000_000), (None, None)]
)
def test_archive_precedence_follows_file_name_regardless_of_mtime_and_batch_size(
    store, feed, wanted, per_batch, file_time
):
    feed = replace(feed, files_per_batch=per_batch)
    stale_lines = [
        "USW00000002,20100124,TMAX,1,,,Z,",
        "USW00000002,20100124,SNOW,1,,,A,",
    ]
    deliver_archive(feed, "2011.csv.gz", golden.LINES_2011, file_time)
    deliver_archive(feed, "2010_2.csv.gz", stale_lines, file_time)
    deliver_archive(feed, "2010_1.csv.gz", [], file_time)
    deliver_archive(feed, "2009.csv.gz", stale_lines, file_time)
    watch_archives(feed, wanted, store).awaitTermination()
    deliver_archive(feed, "2010.csv.gz", golden.LINES_2010, file_time)
    watch_archives(feed, wanted, store).awaitTermination()
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER), *DAILY_KEY, *MEASURES)
        == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    )


def test_corrupt_archives_are_recorded_once_without_failing_stream(store, feed, wanted):
    feed = replace(feed, files_per_batch=None)
    corrupt_files = build.write_corrupt_archives(
        Path(feed.folder), golden.LINES_WITH_BAD_DATE[:1] * 50
    )
    for name, lines in (
        ("2010.csv.gz", golden.LINES_2010),
        ("2011.csv.gz", golden.LINES_2011),
    ):
        deliver_archive(feed, name, lines)
        watch_archives(feed, wanted, store).awaitTermination()
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER), *DAILY_KEY, *MEASURES)
        == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    )
    failed_loads = collect_sorted_rows(
        store.read(LOAD_LEDGER).filter("status <> 'loaded'"), "file_name", "status"
    )
    assert failed_loads == [(name, "damaged") for name in sorted(corrupt_files)]


def test_merge_ignores_stale_reading_in_later_batch(
    spark, store, feed, crash_then_restart
):
    append_rows(store, STATIONS, build.stations(spark, "A"))
    append_rows(
        store,
        DAILY_WEATHER,
        build.make_daily_df(spark, {"tmax": 1, "prcp": 1}, {"tmax": 2, "prcp": 2}),
    )
    deliver_rows(feed, {"seq": 9, "value": None}, {"seq": 3, "station_id": "B"})
    deliver_rows(
        feed, {"seq": 5, "value": 50}, {"seq": 4, "element": "TMIN", "value": -4}
    )
    deliver_rows(
        feed, {"seq": 5, "value": 50}, {"seq": 6, "element": "SNWD", "obs_minute": 0}
    )
    crash_then_restart(lambda: readings.merge_stream(feed, store))

    assert collect_sorted_rows(
        store.read(DAILY_WEATHER), "obs_minute", "tmax", "tmin", "prcp"
    ) == [
        (None, None, -4, 1),
        (None, None, -4, 2),
        (0, None, None, None),
    ]
    assert collect_sorted_rows(store.read(HELD_READINGS), "seq") == [(3,)]


def test_stale_reading_does_not_overwrite_released_reading(spark, store, feed):
    deliver_rows(feed, {"seq": 9, "value": 90})
    readings.merge_stream(feed, store).awaitTermination()
    append_rows(store, STATIONS, build.stations(spark, "A"))
    release_held(store)
    deliver_rows(feed, {"seq": 5, "value": 50})
    readings.merge_stream(feed, store).awaitTermination()
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax") == [(90,)]


def test_late_reading_completes_day_and_duplicate_keeps_it_complete(store, feed):
    def ingest_and_get_incomplete_days(*rows: dict) -> list[tuple]:
        deliver_rows(feed, *rows)
        readings.track_missing_elements(feed, store).awaitTermination()
        return collect_sorted_rows(
            readings.get_incomplete_days(store), "missing_elements", "last_seq"
        )

    assert ingest_and_get_incomplete_days(
        {}, {}, {"element": "SNOW"}, {"element": "tmin"}
    ) == [("PRCP,TMIN", 3)]
    assert (
        ingest_and_get_incomplete_days(
            {"element": "PRCP", "obs_minute": 0}, {"element": "TMIN"}
        )
        == []
    )
    assert ingest_and_get_incomplete_days({"seq": 50}) == []


def test_restart_does_not_double_count_arrivals(store, feed, crash_then_restart):
    deliver_rows(
        feed, {"qflag": "I", "obs_date": date(2011, 12, 25)}, {"created_at": None}
    )
    deliver_rows(feed, {"value": 1, "qflag": "", "obs_date": date(2011, 12, 24)})
    crash_then_restart(lambda: readings.monitor_arrivals(feed, store))
    expected = (LATER.date(), "TMAX", 2, 1, 1, 1, date(2011, 12, 24))
    assert collect_sorted_rows(store.read(ARRIVAL_COUNTS)) == [expected]


def test_restart_does_not_duplicate_alerts(spark, store, feed, crash_then_restart):
    tmax_by_year = {2007: 10, 2008: 30, 2009: 20, 2010: 90, 2011: 90}
    daily_rows = (
        {"obs_date": DEFAULT_DATE.replace(year=year), "tmax": tmax}
        for year, tmax in tmax_by_year.items()
    )
    record_histories = readings.prepare_record_histories(
        build.make_daily_df(spark, *daily_rows)
    )
    deliver_rows(feed, {"seq": 1, "value": 40}, {"seq": 2, "value": 30})
    deliver_rows(feed, {"seq": 3, "value": 31}, {"seq": 4, "value": 99, "qflag": "X"})
    deliver_rows(
        feed, {"seq": 5, "value": 99, "obs_date": DEFAULT_DATE.replace(year=2009)}
    )
    crash_then_restart(
        lambda: readings.alert_on_record_highs(feed, record_histories, store)
    )
    alerts = collect_sorted_rows(
        store.read(RECORD_ALERTS), "seq", "record_tmax", "year_count"
    )
    assert alerts == [(1, 30, 3), (3, 30, 3)]


def test_alerts_prune_partitions_to_calendar_days_in_batch(spark, capsys):
    daily_rows = ({"obs_date": date(2000, month, 24), "tmax": 1} for month in (1, 2))
    record_histories = readings.prepare_record_histories(
        build.make_daily_df(spark, *daily_rows), min_years=1
    )
    find_record_highs(build.readings(spark, {"value": 5}), record_histories).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*calendar_day#\d+ = 124", capsys.readouterr().out
    )


def test_stale_or_invalid_forecast_does_not_overwrite_current(store, feed):
    # The truncated payload is synthetic test data.
    fetches = [(12, "[50]}"), (9, "[40]}"), (17, "[null]}"), (18, "[60")]
    for forecast_id, (hour, payload_suffix) in enumerate(fetches, start=1):
        row = {"forecast_id": forecast_id, "fetched_at": datetime(2012, 1, 24, hour)}
        deliver_rows(
            feed,
            {**row, "payload": '{"temperatureMax":' + payload_suffix},
            table=FORECASTS,
        )
    track_forecasts(feed, store).awaitTermination()
    assert collect_sorted_rows(
        store.read(CURRENT_FORECASTS), "forecast_id", "high_f"
    ) == [(1, 50.0)]
    assert collect_sorted_rows(store.read(UNREADABLE_PAYLOADS), "payload") == [
        ('{"temperatureMax":[60',)
    ]


def test_replay_delivers_each_row_once_without_partitioned_writes(spark, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    source_snapshots = []

    def start_query(source: FileStreamSource) -> Mock:
        source_snapshots.append(collect_sorted_rows(spark.read.parquet(source.folder)))
        return Mock()

    df = spark.range(90)
    replay_rows_in_batches(df, "id", start_query, deliveries=3)
    assert source_snapshots == [
        collect_sorted_rows(df.filter(f"pmod(xxhash64(id), 3) <= {n}"))
        for n in range(3)
    ]


def test_update_missing_elements_bounds_rows_per_partition(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 600)
    daily_df = build.make_daily_history_df(spark, 9000)
    state_df = daily_df.selectExpr(
        "*", "'SNOW,TMAX' AS missing_elements", "daily_id AS last_seq"
    )
    updated_df = update_missing_elements(
        state_df, daily_df.selectExpr("*", "'TMAX' AS element", "9999L AS seq")
    )
    assert (
        collect_sorted_rows(updated_df, "missing_elements", "last_seq")
        == [("SNOW", 9999)] * 9000
    )
    partition_counts_df = (
        updated_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (600,)
