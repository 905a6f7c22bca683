"""Forecast the next day's high from each station's own history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, when

from stationflow.functions.dates import date_literal
from stationflow.functions.measures import clamp, null_if_implausible
from stationflow.models.evaluation import Estimates, evaluate
from stationflow.models.linear import fit_linear_regression
from stationflow.models.trends import expected_high_c, fit_seasonal_curves
from stationflow.operators.days import station_date_window, day_highs, trailing_mean
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.tables import STATION_DAY_KEY

log = logging.getLogger(__name__)

# A high this far from the previous week's mean is more likely a recording error than real weather.
_SPIKE_THRESHOLD_C = 12.0

_FEATURE_COLUMNS = (
    "to_day_before",
    "to_week",
    "to_month",
    "to_season",
    "to_month_alone",
    "spike",
)


def predict_next_day_high(daily: DataFrame, test_from: date) -> Estimates:
    """Train on dates before ``test_from`` and predict each later day whose previous day has a high.

    Temperatures are mean-reverting, so the model learns the change from the previous day's high
    towards the trailing means and the station's seasonal curve. All features use earlier dates
    only. The baseline is a persistence forecast: the previous day's high.
    """
    is_training = col("obs_date") < date_literal(test_from)
    curves = fit_seasonal_curves(
        day_highs(
            daily.filter(is_training & null_if_implausible(col("tmax")).isNotNull())
        )
    )
    with ScratchFolder(daily.sparkSession) as scratch:
        features_df = scratch.save(_build_features(day_highs(daily), curves))
        train_df = features_df.filter(is_training & col("plausible_c").isNotNull())
        change = fit_linear_regression(
            train_df, _FEATURE_COLUMNS, col("plausible_c") - col("start_c")
        )
        predicted = (col("start_c") + change).alias("predicted_c")
        test_df = features_df.filter(~is_training)
        predictions = materialize(
            test_df.select(*STATION_DAY_KEY, "actual_c", "previous_c", predicted)
        )
    result = evaluate(
        predictions, col("actual_c"), col("predicted_c"), col("previous_c")
    )
    log.info("next day's high in °C, against the previous day's: %s", result.describe())
    return result


def _build_features(highs: DataFrame, curves: DataFrame) -> DataFrame:
    """Build the base value and mean-reversion features for days whose previous day has a high."""
    plausible_c = null_if_implausible(col("tmax")) / 10
    lagged = highs.select(
        *STATION_DAY_KEY,
        (col("tmax") / 10).alias("actual_c"),
        plausible_c.alias("plausible_c"),
        lag("obs_date").over(station_date_window()).alias("previous_date"),
        (lag("tmax").over(station_date_window()) / 10).alias("previous_c"),
        lag(plausible_c).over(station_date_window()).alias("yesterday"),
        lag(plausible_c, 2).over(station_date_window()).alias("day_before"),
        trailing_mean(plausible_c, days=7, skip=2).alias("week"),
        trailing_mean(plausible_c, days=21, skip=1).alias("month"),
    ).filter(datediff("obs_date", "previous_date") == 1)

    seasonal_c = expected_high_c()
    base_c = coalesce("yesterday", "month", seasonal_c, lit(0.0))
    weekly_anomaly = base_c - col("week")
    features = (
        col("day_before") - base_c,
        -weekly_anomaly,
        col("month") - base_c,
        seasonal_c - base_c,
        when(seasonal_c.isNull(), col("month") - base_c),
        weekly_anomaly - clamp(weekly_anomaly, _SPIKE_THRESHOLD_C),
    )
    return lagged.join(curves, "station_id", "left").select(
        *STATION_DAY_KEY,
        "actual_c",
        "previous_c",
        "plausible_c",
        base_c.alias("start_c"),
        *(
            coalesce(feature, lit(0.0)).alias(name)
            for name, feature in zip(_FEATURE_COLUMNS, features)
        ),
    )
