"""Per-station least-squares fits, solved from aggregates to avoid collecting any series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    dayofmonth,
    expr,
    greatest,
    lit,
    regr_slope,
    sin,
    sqrt,
)

from stationflow.functions.dates import year_angle
from stationflow.functions.measures import to_fahrenheit
from stationflow.operators.days import reported_days

# One bit for each of the months 1 to 12.
_ALL_MONTHS_MASK = sum(1 << month for month in range(1, 13))


def same_day_trend(daily: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a linear trend to the highs across years, for each station and calendar day."""
    high = to_fahrenheit(col("tmax"))
    year = F.year("obs_date")
    slope = regr_slope(high, year)
    calendar_day_cols = F.month("obs_date").alias("obs_month"), dayofmonth(
        "obs_date"
    ).alias("obs_day")
    return (
        reported_days(daily)
        .groupBy("station_id", *calendar_day_cols)
        .agg(
            count("*").cast("int").alias("year_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            (slope * 10).alias("slope_f_per_decade"),
            (avg(high) + slope * (F.max(year) - avg(year))).alias("fitted_last_f"),
        )
        .filter(col("year_count") >= min_years)
    )


def fit_seasonal_curves(highs: DataFrame) -> DataFrame:
    """Fit ``level_c + cos_c * cos(t) + sin_c * sin(t)`` to each station's daily highs, in °C.

    ``highs`` has one row per station and date, and ``t`` is the day of the year as an angle. A
    station needs highs in all twelve calendar months, or part of its curve would be extrapolated.
    """
    angle = year_angle("obs_date")
    points = highs.select(
        "station_id",
        (col("tmax") / 10).alias("h"),
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        expr("shiftleft(1, month(obs_date))").alias("month_bit"),
    )
    covariance_pairs = ("cc", "ss", "cs", "ch", "sh", "hh")
    moments = points.groupBy("station_id").agg(
        bit_or("month_bit").alias("months"),
        count("*").cast("int").alias("day_count"),
        *(avg(name).alias(name) for name in "hcs"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    cc, ss, cs, ch, sh, hh = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_c = (ch * ss - sh * cs) / determinant
    sin_c = (sh * cc - ch * cs) / determinant
    residual_variance = greatest(hh - cos_c * ch - sin_c * sh, lit(0.0))
    return moments.filter(col("months") == _ALL_MONTHS_MASK).select(
        "station_id",
        "day_count",
        (col("h") - cos_c * col("c") - sin_c * col("s")).alias("level_c"),
        cos_c.alias("cos_c"),
        sin_c.alias("sin_c"),
        sqrt(residual_variance).alias("rmse_c"),
    )


def expected_high_c() -> Column:
    """Evaluate the curve at ``obs_date``, using columns joined from :func:`fit_seasonal_curves`."""
    angle = year_angle("obs_date")
    return col("level_c") + col("cos_c") * cos(angle) + col("sin_c") * sin(angle)
