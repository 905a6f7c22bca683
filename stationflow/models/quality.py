"""Predict which readings are likely to be erroneous, using historical quality flags as labels."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    unix_date,
    when,
)

from stationflow.functions.dates import date_literal
from stationflow.functions.measures import failed_quality_check
from stationflow.models.evaluation import ranking_quality
from stationflow.models.linear import fit_logistic_regression
from stationflow.operators.skew import balanced_join
from stationflow.sources.scratch import materialize
from stationflow.tables import ELEMENTS, STATION_DAY_KEY

log = logging.getLogger(__name__)

_TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")
_WEEK_KEY = ["week", "station_id", "element"]

# Features are binned on a log2 scale, in steps of 0.25, above a typical magnitude: 5 °C from the
# weekly mean for temperatures, and 100 stored units (10 mm of rain, 100 mm of snow) for amounts.
_TYPICAL_DEVIATION = 50
_TYPICAL_AMOUNT = 100
_BINS_PER_DOUBLING = 4

_OUTPUT_COLUMNS = ("seq", *STATION_DAY_KEY, "element", "value")


@dataclass(frozen=True)
class QualityPredictions:
    """Scored readings, and the ROC AUC of the scores against actual quality failures."""

    rows: DataFrame
    ranking_quality: float | None


def predict_quality_failures(
    readings: DataFrame, test_from: date
) -> QualityPredictions:
    """Train on readings before ``test_from`` and predict the failure probability of later ones.

    The features capture temperatures far from the station's weekly mean, and negative or very
    large rain or snow amounts. Quality flags are used only as labels.
    """
    usable = readings.filter(col("element").isin(*ELEMENTS) & col("value").isNotNull())
    is_temperature = col("element").isin(*_TEMPERATURE_ELEMENTS)
    with_week = usable.filter(is_temperature).withColumn(
        "week", floor(unix_date("obs_date") / 7)
    )
    temperatures = balanced_join(
        with_week, materialize(_compute_weekly_trimmed_means(with_week)), _WEEK_KEY
    )
    features = _build_features()
    features_df = temperatures.unionByName(
        usable.filter(~is_temperature), allowMissingColumns=True
    ).select(
        *_OUTPUT_COLUMNS,
        failed_quality_check().alias("failed"),
        *(value.alias(name) for name, value in features.items()),
    )
    is_training = col("obs_date") < date_literal(test_from)
    score = fit_logistic_regression(
        features_df.filter(is_training), list(features), "failed"
    )
    scored = materialize(
        features_df.filter(~is_training).select(
            *_OUTPUT_COLUMNS, "failed", score.alias("score")
        )
    )
    auc = ranking_quality(scored, "score", "failed")
    log.info("chance that a failed reading outscores a sound one: %s", auc)
    return QualityPredictions(scored, auc)


def _compute_weekly_trimmed_means(readings: DataFrame) -> DataFrame:
    """Compute the mean per station, week and element, excluding the highest and lowest value."""
    trimmed = (F.sum("value") - F.max("value") - F.min("value")) / (count("*") - 2)
    weekly_mean = when(count("*") > 2, trimmed).alias("usual")
    return readings.groupBy(*_WEEK_KEY).agg(weekly_mean)


def _build_features() -> dict[str, Column]:
    value = col("value").cast("double")
    element = col("element")
    features = {
        "departure": _log2_bin(F.abs(value - col("usual")), _TYPICAL_DEVIATION),
        "rain": when(element == "PRCP", _log2_bin(value, _TYPICAL_AMOUNT)),
        "snow": when(element == "SNOW", _log2_bin(value, _TYPICAL_AMOUNT)),
        "negative_amount": ~element.isin(*_TEMPERATURE_ELEMENTS) & (value < 0),
        "is_temperature": element.isin(*_TEMPERATURE_ELEMENTS),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _log2_bin(value: Column, scale: float) -> Column:
    log_ratio = log2(greatest(value / scale, lit(1.0)))
    return floor(log_ratio * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
