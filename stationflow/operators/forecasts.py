"""Forecast highs: parsing, ranking against historical highs and scoring against observations."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    get,
    lit,
    max_by,
    posexplode_outer,
    struct,
    to_date,
    when,
)

from stationflow.functions.dates import (
    date_literal,
    on_calendar_day,
    timestamp_ntz_literal,
)
from stationflow.functions.forecast import parse_forecast_highs
from stationflow.functions.measures import to_fahrenheit
from stationflow.operators.catalogue import with_station_columns
from stationflow.operators.days import day_highs, reported_days
from stationflow.operators.skew import keep_latest_per_key
from stationflow.tables import STATION_DAY_KEY


def with_forecast_high(payloads: DataFrame) -> DataFrame:
    """Add ``forecast_date``, that day's ``high_f``, and ``status``.

    The status is ``ok``; ``unreadable`` if the payload is not one complete JSON object; or
    ``no_high``, as in the late afternoon, when the service stops returning the day's high.
    """
    highs = col("_highs")
    high = get(highs, 0)
    status = (
        when(highs.isNull(), "unreadable")
        .when(high.isNull(), "no_high")
        .otherwise("ok")
    )
    return (
        payloads.withColumn("_highs", parse_forecast_highs(col("payload"), days=1))
        .withColumns(
            {"forecast_date": to_date("fetched_at"), "high_f": high, "status": status}
        )
        .drop("_highs")
    )


def get_latest_forecast_highs(forecasts: DataFrame) -> DataFrame:
    """Return the latest fetch with a high per station and date, ignoring fetches with a null high."""
    key_columns = ["station_id", "forecast_date"]
    fetches = forecasts.select(*key_columns, "forecast_id", "fetched_at", "high_f")
    has_high = col("high_f").isNotNull()
    return keep_latest_per_key(
        fetches, key_columns, when(has_high, _recency_key())
    ).filter(has_high)


def latest_high_subquery(payloads: DataFrame, station_id: str, day: date) -> Column:
    """Return a scalar subquery for the high in a station's latest payload on ``day``; null if absent."""
    station_payloads = payloads.filter(
        (col("station_id") == station_id) & _fetched_on(day)
    )
    high = get(parse_forecast_highs(col("payload")), 0)
    return (
        station_payloads.agg(max_by("payload", _recency_key()).alias("payload"))
        .select(high)
        .scalar()
    )


def rank_today(payloads: DataFrame, daily: DataFrame, day: date) -> DataFrame:
    """Rank each station's forecast high against its historical highs for the same calendar day."""
    latest_forecasts = get_latest_forecast_highs(
        with_forecast_high(payloads.filter(_fetched_on(day)))
    )
    is_same_calendar_day = on_calendar_day("obs_date", day.month, day.day)
    history = daily.filter(is_same_calendar_day & (col("obs_date") < date_literal(day)))
    historical_highs = reported_days(history).select(
        "station_id", to_fahrenheit(col("tmax")).alias("past_f")
    )
    today_f = col("today_f")
    return (
        latest_forecasts.select("station_id", col("high_f").alias("today_f"))
        .join(historical_highs, "station_id", "left")
        .groupBy("station_id", "today_f")
        .agg(
            count("past_f").cast("int").alias("year_count"),
            (count_if(col("past_f") > today_f) + 1).cast("int").alias("warm_rank"),
            F.max("past_f").alias("record_high_f"),
        )
        .withColumn("is_record", coalesce(today_f > col("record_high_f"), lit(False)))
    )


def error_by_lead(
    payloads: DataFrame, daily: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the bias and mean absolute error of forecast highs by state and lead time in days.

    Duplicate payloads count once. Identical forecasts for a day are pre-aggregated before joining
    the observations, so a frequently polled station adds few rows to the join.
    """
    fetches = payloads.select("station_id", "fetched_at", "payload").distinct()
    exploded_highs = posexplode_outer(parse_forecast_highs(col("payload"))).alias(
        "lead_days", "forecast_f"
    )
    target_date = date_add(to_date("fetched_at"), "lead_days").alias("obs_date")
    forecasts = (
        fetches.select("station_id", "fetched_at", exploded_highs)
        .filter(col("forecast_f").isNotNull())
        .groupBy("station_id", target_date, "lead_days", "forecast_f")
        .count()
    )
    pairs = with_station_columns(
        forecasts.join(day_highs(daily), list(STATION_DAY_KEY)), stations, "state"
    )
    error = col("forecast_f") - to_fahrenheit(col("tmax"))
    weight = col("count")
    return pairs.groupBy("state", "lead_days").agg(
        F.sum(weight).alias("pair_count"),
        (F.sum(error * weight) / F.sum(weight)).alias("bias_f"),
        (F.sum(F.abs(error) * weight) / F.sum(weight)).alias("mae_f"),
    )


def _recency_key() -> Column:
    return struct("fetched_at", "forecast_id")


def _fetched_on(day: date) -> Column:
    midnight = datetime.combine(day, time.min)
    fetched_at = col("fetched_at")
    return (fetched_at >= timestamp_ntz_literal(midnight)) & (
        fetched_at < timestamp_ntz_literal(midnight + timedelta(days=1))
    )
