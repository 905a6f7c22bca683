"""Queries that replay a table through a streaming job, stopping and restarting it mid-replay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationflow.queries.common import (
    CHECKED_LINES_SQL,
    FORECAST_HIGHS_SQL,
    KNOWN_READINGS_SQL,
    MERGE_STEPS_SQL,
)
from stationflow.queries.defaults import COLLECT_LIST
from stationflow.sources.dataset import Dataset
from stationflow.streaming import readings
from stationflow.streaming.archives import watch_archives
from stationflow.streaming.forecasts import track_forecasts
from stationflow.streaming.replay import replay_archives, replay_rows_in_batches
from stationflow.tables import (
    ARCHIVE_LINES,
    ARRIVAL_COUNTS,
    CURRENT_FORECASTS,
    DAILY_WEATHER,
    FORECASTS,
    DAILY_KEY,
    MEASURES,
    RECORD_ALERTS,
    STAGED_READINGS,
    STATIONS,
)


def stream_load_archives(
    spark: SparkSession, data_dir: str, collect: str = COLLECT_LIST
) -> DataFrame:
    """Merge archives as they arrive in a watched folder; return the final keys and measures."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(DAILY_WEATHER, STATIONS)
    station_ids = data.station_list(collect)
    replay_archives(
        data.read(ARCHIVE_LINES), lambda feed: watch_archives(feed, station_ids, store)
    )
    return store.read(DAILY_WEATHER).select(*DAILY_KEY, *MEASURES)


STREAM_LOAD_ARCHIVES_SQL = f"""
    WITH {CHECKED_LINES_SQL},
    readings AS (
        SELECT * FROM checked WHERE collected
            AND file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
    ),
    {MERGE_STEPS_SQL}
    SELECT * EXCLUDE (created_at, modified_at) FROM merged
"""


def stream_merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of out-of-order readings; return the final keys and measures."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(DAILY_WEATHER, STATIONS)
    start_stream = partial(readings.merge_stream, store=store)
    replay_rows_in_batches(
        data.read(STAGED_READINGS), "seq", start_stream, deliveries=3
    )
    return store.read(DAILY_WEATHER).select(*DAILY_KEY, *MEASURES)


STREAM_MERGE_DAILY_SQL = f"""
    WITH readings AS ({KNOWN_READINGS_SQL}), {MERGE_STEPS_SQL}
    SELECT * EXCLUDE (created_at, modified_at) FROM merged
"""


def stream_missing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the station-days still missing a collected element."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    replay_rows_in_batches(
        data.read(STAGED_READINGS),
        "seq",
        lambda feed: readings.track_missing_elements(feed, store),
    )
    return readings.get_incomplete_days(store)


STREAM_MISSING_ELEMENTS_SQL = """
    WITH days AS (
        SELECT station_id, obs_date, list(DISTINCT element) AS arrived, max(seq) AS last_seq
        FROM staged_readings WHERE element IN ('PRCP', 'SNOW', 'TMAX', 'TMIN') GROUP BY ALL
    )
    SELECT station_id, obs_date,
        array_to_string([e FOR e IN ['PRCP', 'SNOW', 'TMAX', 'TMIN'] IF e NOT IN arrived], ',')
            AS missing_elements,
        last_seq
    FROM days WHERE len(arrived) < 4
"""


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, quality failures, nulls and late corrections per arrival date and element."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    replay_rows_in_batches(
        data.read(STAGED_READINGS),
        "seq",
        lambda feed: readings.monitor_arrivals(feed, store),
    )
    return store.read(ARRIVAL_COUNTS)


STREAM_ARRIVAL_MONITOR_SQL = """
    SELECT created_at::DATE AS arrival_date, element, count(*) AS reading_count,
        count(nullif(qflag, '')) AS failed_count, count(*) - count(value) AS null_count,
        count(*) FILTER (obs_date + 30 < created_at::DATE) AS late_count,
        min(obs_date) AS oldest_date
    FROM staged_readings WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming high above the station's record for that calendar day."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    history = readings.prepare_record_histories(data.read(DAILY_WEATHER))
    replay_rows_in_batches(
        data.read(STAGED_READINGS),
        "seq",
        lambda feed: readings.alert_on_record_highs(feed, history, store),
    )
    return store.read(RECORD_ALERTS)


STREAM_RECORD_ALERTS_SQL = """
    SELECT seq, r.station_id, r.obs_date, value, max(tmax) AS record_tmax,
        count(DISTINCT year(d.obs_date))::INTEGER AS year_count
    FROM staged_readings r
    JOIN daily_weather d ON d.station_id = r.station_id AND d.obs_date < r.obs_date
        AND strftime(d.obs_date, '%m-%d') = strftime(r.obs_date, '%m-%d')
    WHERE element = 'TMAX' AND coalesce(qflag, '') = '' AND tmax IS NOT NULL
    GROUP BY ALL HAVING year_count >= 3 AND value > record_tmax
"""


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecast payloads and return the latest forecast high per station and day."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    replay_rows_in_batches(
        data.read(FORECASTS), "forecast_id", lambda feed: track_forecasts(feed, store)
    )
    return store.read(CURRENT_FORECASTS)


STREAM_LATEST_FORECAST_SQL = f"""
    SELECT DISTINCT ON (station_id, forecast_date)
        station_id, fetched_at::DATE AS forecast_date, forecast_id, fetched_at, highs[1] AS high_f
    FROM ({FORECAST_HIGHS_SQL}) WHERE high_f IS NOT NULL
    ORDER BY fetched_at DESC, forecast_id DESC
"""
