"""Queries for temperature reports, the same-day chart and forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import forecasts, reports
from stationflow.operators.skew import repartition_if_small
from stationflow.queries.common import (
    DAY_HIGHS_SQL,
    FAHRENHEIT_COLUMNS_SQL,
    FORECAST_HIGHS_SQL,
    REPORTED_DAYS_SQL,
)
from stationflow.queries.defaults import (
    ANCHOR_STATION,
    EXCLUDED_STATIONS,
    RUN_DATE,
    STATE,
)
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, FORECASTS, STATIONS


def temperature_report(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """Return the daily high, low and mean in Fahrenheit for the stations in a state."""
    data = Dataset(spark, data_dir)
    return reports.temperature_report(
        data.read(DAILY_WEATHER), data.read(STATIONS), state
    )


TEMPERATURE_REPORT_SQL = f"""
    SELECT station_id, name, state, obs_date, obs_minute, {FAHRENHEIT_COLUMNS_SQL}
    FROM daily_weather JOIN stations USING (station_id)
    WHERE state = 'CO' AND tavg_f IS NOT NULL
"""


def same_day_history(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    month: int | None = None,
    day: int | None = None,
    exclude: Sequence[str] = EXCLUDED_STATIONS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return a state's station temperatures by year for one calendar day (default: the run date)."""
    data = Dataset(spark, data_dir)
    daily = data.read(DAILY_WEATHER)
    stations = data.read(STATIONS)
    return reports.same_day_history(
        daily, stations, state, month, day, exclude, run_date
    )


SAME_DAY_HISTORY_SQL = f"""
    SELECT * FROM ({TEMPERATURE_REPORT_SQL})
    WHERE strftime(obs_date, '%m-%d') = '01-24' AND station_id <> 'USW90000003'
"""


def compare_with_today(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    day: int | None = None,
    high_f: float | None = None,
    state: str = STATE,
    anchor: str = ANCHOR_STATION,
    exclude: Sequence[str] = EXCLUDED_STATIONS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build chart data comparing a calendar day's historical highs with ``high_f``.

    Uses today's forecast high if ``high_f`` is not given.
    """
    history = same_day_history(spark, data_dir, state, month, day, exclude, run_date)
    if high_f is not None:
        return reports.compare_with_today(history, anchor, high_f)
    forecast = forecasts.latest_high_subquery(
        Dataset(spark, data_dir).read(FORECASTS), anchor, run_date
    )
    return reports.compare_with_today(history, anchor, forecast)


COMPARE_WITH_TODAY_SQL = f"""
    WITH points AS (
        SELECT 'station' AS series, station_id,
            (row_number() OVER (PARTITION BY station_id ORDER BY obs_date, tmax_f))::INTEGER
                AS point_no,
            name AS label, obs_date, tmax_f
        FROM ({SAME_DAY_HISTORY_SQL})
    ),
    today AS (
        SELECT station_id, highs[1] AS high_f FROM ({FORECAST_HIGHS_SQL})
        WHERE station_id = 'USC90000001' AND fetched_at::DATE = DATE '2012-01-24'
        ORDER BY fetched_at DESC, forecast_id DESC LIMIT 1
    )
    SELECT * FROM points
    UNION ALL
    SELECT 'today', station_id, point_no, 'Today', obs_date, high_f
    FROM points JOIN today USING (station_id) WHERE high_f IS NOT NULL
"""


def forecast_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day's high from each raw forecast payload, along with a parse status."""
    payloads = repartition_if_small(
        Dataset(spark, data_dir).read(FORECASTS), "forecast_id"
    )
    highs = forecasts.with_forecast_high(payloads)
    return highs.select(
        "forecast_id", "station_id", "forecast_date", "high_f", "status"
    )


FORECAST_HIGH_SQL = f"""
    SELECT forecast_id, station_id, fetched_at::DATE AS forecast_date, highs[1] AS high_f,
        CASE WHEN high_f IS NOT NULL THEN 'ok' WHEN readable THEN 'no_high'
            ELSE 'unreadable' END AS status
    FROM ({FORECAST_HIGHS_SQL})
"""


def today_rank_in_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each station's forecast high against its historical highs for the same calendar day."""
    data = Dataset(spark, data_dir)
    return forecasts.rank_today(
        data.read(FORECASTS), data.read(DAILY_WEATHER), run_date
    )


TODAY_RANK_IN_HISTORY_SQL = f"""
    WITH today AS (
        SELECT station_id, last(highs[1] ORDER BY fetched_at, forecast_id) AS today_f
        FROM ({FORECAST_HIGHS_SQL})
        WHERE fetched_at::DATE = DATE '2012-01-24' AND highs[1] IS NOT NULL GROUP BY station_id
    ),
    past AS (
        SELECT station_id, (tmax * 0.18 + 32)::DOUBLE AS past_f FROM ({REPORTED_DAYS_SQL})
        WHERE strftime(obs_date, '%m-%d') = '01-24' AND year(obs_date) < 2012
    )
    SELECT station_id, today_f, count(past_f)::INTEGER AS year_count,
        (1 + count(*) FILTER (past_f > today_f))::INTEGER AS warm_rank,
        max(past_f) AS record_high_f, coalesce(bool_and(past_f < today_f), false) AS is_record
    FROM today LEFT JOIN past USING (station_id) GROUP BY station_id, today_f
"""


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and mean absolute error of forecast highs by state and lead time in days."""
    data = Dataset(spark, data_dir)
    return forecasts.error_by_lead(
        data.read(FORECASTS), data.read(DAILY_WEATHER), data.read(STATIONS)
    )


FORECAST_ERROR_BY_LEAD_SQL = f"""
    WITH items AS (
        SELECT station_id, fetched_at, unnest(highs) AS forecast_f,
            (generate_subscripts(highs, 1) - 1)::INTEGER AS lead_days
        FROM (SELECT DISTINCT station_id, fetched_at, payload, highs FROM ({FORECAST_HIGHS_SQL}))
    ),
    errors AS (
        SELECT state, lead_days, forecast_f - (tmax * 0.18 + 32) AS error_f
        FROM items JOIN stations USING (station_id)
        JOIN ({DAY_HIGHS_SQL}) seen
            ON seen.station_id = items.station_id AND obs_date = fetched_at::DATE + lead_days
        WHERE forecast_f IS NOT NULL
    )
    SELECT state, lead_days, count(*) AS pair_count, avg(error_f) AS bias_f,
        avg(abs(error_f)) AS mae_f
    FROM errors GROUP BY ALL
"""
