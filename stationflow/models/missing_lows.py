"""Impute the low for rows that have only a high, so that reports do not have to drop them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
)

from stationflow.functions.dates import date_literal
from stationflow.functions.measures import clamp, null_if_implausible
from stationflow.models.evaluation import Estimates, evaluate
from stationflow.models.linear import fit_linear_regression
from stationflow.operators.catalogue import with_station_columns
from stationflow.operators.days import station_date_window, trailing_mean
from stationflow.operators.skew import balanced_join
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.tables import STATION_DAY_KEY

log = logging.getLogger(__name__)

# In tenths of °C: the maximum plausible daily range, and how far a high may deviate from its
# trailing mean before the excess is treated as an error.
_MAX_DAILY_RANGE = 350
_SPIKE_THRESHOLD = 120.0

# Days of history at which a station's mean range and the elevation-based prior have equal weight.
_SHRINKAGE_PRIOR_DAYS = 3

# The catalogue uses -999.9 as a sentinel for unknown elevation.
_MIN_ELEVATION_M = -500

_OUTPUT_COLUMNS = ("daily_id", *STATION_DAY_KEY, "tmax", "tmin")


def estimate_missing_lows(
    daily: DataFrame, stations: DataFrame, test_from: date
) -> Estimates:
    """Estimate lows with a daily range model trained on complete rows before ``test_from``.

    The range is wider at high, dry stations and on warm days, and narrower when it rains.
    ``row_role`` is ``fill`` for rows without a low and ``test`` for later complete rows. No estimate
    depends on a low from the same station and date. The baseline is the high minus the mean range.
    """
    daily_context = with_station_columns(
        _build_daily_context(daily), stations, "elevation", how="left"
    )
    features = _build_features()
    highs = daily.filter(col("tmax").isNotNull()).select(*_OUTPUT_COLUMNS, "prcp")
    enriched = balanced_join(
        highs, daily_context, ["obs_date", "station_id"]
    ).withColumns(features)
    with ScratchFolder(daily.sparkSession) as scratch:
        features_df = scratch.save(
            enriched.select(*_OUTPUT_COLUMNS, "needs_low", *features)
        )
        return _fit_and_estimate(features_df, list(features), test_from)


def _fit_and_estimate(
    df: DataFrame, feature_cols: list[str], test_from: date
) -> Estimates:
    before_test = col("obs_date") < date_literal(test_from)
    high = col("tmax").cast("double")
    low = col("tmin")
    is_training = before_test & low.isNotNull()
    is_plausible = (
        null_if_implausible(high).isNotNull() & null_if_implausible(low).isNotNull()
    )
    train_df = df.filter(is_training & is_plausible & ~col("needs_low"))
    predicted_range = greatest(
        fit_linear_regression(train_df, feature_cols, high - low), lit(0.0)
    )
    role = when(low.isNull(), "fill").otherwise("test").alias("row_role")
    estimate = (high - predicted_range).alias("estimated_tmin")
    estimates = materialize(
        df.filter(~is_training).select(*_OUTPUT_COLUMNS, role, estimate)
    )
    mean_range = df.filter(is_training).agg(avg(high - low)).first()[0] or 0.0
    result = evaluate(estimates, low, col("estimated_tmin"), high - mean_range)
    log.info("lows in tenths of °C, against a fixed daily range: %s", result.describe())
    return result


def _build_daily_context(daily: DataFrame) -> DataFrame:
    """Compute precipitation per station-day, with the mean high and range over preceding days.

    Days with a missing low are excluded from the mean range. Otherwise a day's range could leak
    into its own estimate through the trained weights.
    """
    high = null_if_implausible(col("tmax"))
    row_range = high - null_if_implausible(col("tmin"))
    station_days = daily.groupBy(*STATION_DAY_KEY).agg(
        bool_or(col("tmax").isNotNull() & col("tmin").isNull()).alias("needs_low"),
        avg(when(row_range.between(0, _MAX_DAILY_RANGE), row_range)).alias("day_range"),
        avg(high).alias("high"),
        F.max("prcp").alias("day_prcp"),
    )
    known_range = when(~col("needs_low"), col("day_range"))
    history_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return station_days.select(
        *STATION_DAY_KEY,
        "needs_low",
        "day_prcp",
        trailing_mean(col("high"), days=15, skip=1).alias("usual_high"),
        avg(known_range).over(history_window).alias("usual_range"),
        count(known_range).over(history_window).alias("known_days"),
    )


def _build_features() -> dict[str, Column]:
    history_weight = col("known_days") / (col("known_days") + _SHRINKAGE_PRIOR_DAYS)
    elevation_km = when(col("elevation") > _MIN_ELEVATION_M, col("elevation") / 1000)
    tmax_anomaly = col("tmax") - col("usual_high")
    precipitation = coalesce("prcp", "day_prcp")
    features = {
        "own_range": history_weight * col("usual_range"),
        "newcomer": 1 - history_weight,
        "newcomer_elevation": (1 - history_weight) * elevation_km,
        "wet": precipitation > 0,
        "rain_unknown": precipitation.isNull(),
        "warmth": clamp(tmax_anomaly, _SPIKE_THRESHOLD),
        "spike": tmax_anomaly - clamp(tmax_anomaly, _SPIKE_THRESHOLD),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
