"""Queries for curve fitting, time series cleaning and model training.

SQL can't reproduce a trained model, so the reference SQL for those queries only specifies which
rows are returned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow.models import (
    baseline,
    homogenise,
    missing_lows,
    next_day,
    quality,
    state_index,
    trends,
    zones,
)
from stationflow.operators.days import day_highs
from stationflow.queries.common import DAY_HIGHS_SQL, REPORTED_DAYS_SQL
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, ESTIMATED_LOWS, STAGED_READINGS, STATIONS


def same_day_trend(spark: SparkSession, data_dir: str, min_years: int = 5) -> DataFrame:
    """Fit a linear trend of highs across years for each station and calendar day."""
    return trends.same_day_trend(
        Dataset(spark, data_dir).read(DAILY_WEATHER), min_years
    )


SAME_DAY_TREND_SQL = f"""
    WITH days AS (
        SELECT *, year(obs_date)::INTEGER AS obs_year, tmax * 0.18 + 32 AS high_f
        FROM ({REPORTED_DAYS_SQL})
    )
    SELECT station_id, month(obs_date)::INTEGER AS obs_month, day(obs_date)::INTEGER AS obs_day,
        count(*)::INTEGER AS year_count, min(obs_year) AS first_year, max(obs_year) AS last_year,
        regr_slope(high_f, obs_year) * 10 AS slope_f_per_decade,
        regr_intercept(high_f, obs_year) + regr_slope(high_f, obs_year) * max(obs_year)
            AS fitted_last_f
    FROM days GROUP BY ALL HAVING year_count >= 5
"""


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth seasonal curve to each station's daily highs."""
    return trends.fit_seasonal_curves(
        day_highs(Dataset(spark, data_dir).read(DAILY_WEATHER))
    )


def clipped_monthly_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3
) -> DataFrame:
    """Compute the sigma-clipped baseline high and its spread per station and calendar month."""
    return baseline.clipped_monthly_baseline(
        Dataset(spark, data_dir).read(DAILY_WEATHER), sigmas
    )


def state_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly temperature index per state, adjusted for stations opening and closing."""
    data = Dataset(spark, data_dir)
    return state_index.state_year_index(data.read(DAILY_WEATHER), data.read(STATIONS))


def climate_zones(spark: SparkSession, data_dir: str, zone_count: int = 5) -> DataFrame:
    """Cluster stations into climate zones by their annual cycle of highs, and log the centroids."""
    return zones.climate_zones(
        Dataset(spark, data_dir).read(DAILY_WEATHER), zone_count
    ).stations


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time and size of each station's temperature shifts relative to its neighbours."""
    data = Dataset(spark, data_dir)
    return homogenise.find_level_shifts(
        data.read(DAILY_WEATHER), data.read(STATIONS)
    ).shifts


def homogenise_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust all stored temperatures for level shifts, flagging whether each could be tested."""
    data = Dataset(spark, data_dir)
    shift_result = homogenise.find_level_shifts(
        data.read(DAILY_WEATHER), data.read(STATIONS)
    )
    return homogenise.adjust_for_shifts(data.read(DAILY_WEATHER), shift_result)


STORED_TEMPERATURES_SQL = """
    SELECT daily_id, station_id, obs_date, obs_minute, tmax, tmin
    FROM daily_weather WHERE coalesce(tmax, tmin) IS NOT NULL
"""


def predict_next_day_high(
    spark: SparkSession, data_dir: str, test_from: date = date(2010, 1, 1)
) -> DataFrame:
    """Predict each high in the test period from the preceding days, and log the test error."""
    return next_day.predict_next_day_high(
        Dataset(spark, data_dir).read(DAILY_WEATHER), test_from
    ).rows


DAYS_TO_PREDICT_SQL = f"""
    WITH highs AS ({DAY_HIGHS_SQL})
    SELECT a.station_id, a.obs_date, a.tmax / 10 AS actual_c, b.tmax / 10 AS previous_c
    FROM highs a JOIN highs b ON b.station_id = a.station_id AND b.obs_date = a.obs_date - 1
    WHERE a.obs_date >= '2010-01-01'
"""


def estimate_missing_lows(
    spark: SparkSession, data_dir: str, test_from: date = date(2010, 1, 1)
) -> DataFrame:
    """Impute missing lows, store them separately from observations, and log the test error."""
    data = Dataset(spark, data_dir)
    estimates = missing_lows.estimate_missing_lows(
        data.read(DAILY_WEATHER), data.read(STATIONS), test_from
    )
    store = data.working_copy()
    with store.transaction() as txn:
        txn.replace(ESTIMATED_LOWS, estimates.rows)
    return store.read(ESTIMATED_LOWS)


ROWS_TO_ESTIMATE_SQL = """
    SELECT daily_id, station_id, obs_date, tmax, tmin, if(tmin IS NULL, 'fill', 'test') AS row_role
    FROM daily_weather WHERE tmax IS NOT NULL AND (tmin IS NULL OR obs_date >= '2010-01-01')
"""


def predict_quality_failures(
    spark: SparkSession, data_dir: str, test_from: date = date(2011, 1, 1)
) -> DataFrame:
    """Score test-period readings by risk of failing quality checks, and log ranking performance."""
    return quality.predict_quality_failures(
        Dataset(spark, data_dir).read(STAGED_READINGS), test_from
    ).rows


READINGS_TO_SCORE_SQL = """
    SELECT seq, station_id, obs_date, element, value, coalesce(qflag, '') <> '' AS failed
    FROM staged_readings WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
        AND value IS NOT NULL AND obs_date >= '2011-01-01'
"""
