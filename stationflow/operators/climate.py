"""Climate summaries. Input is aggregated to station-days, so duplicate rows have no effect.

Outliers are deliberately not filtered, so that implausible stored values are visible in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    dayofyear,
    grouping,
    lag,
    max_by,
    min_by,
    month,
    row_number,
    trunc,
    unix_date,
    when,
)

from stationflow.functions.measures import to_fahrenheit
from stationflow.operators.catalogue import with_station_columns
from stationflow.operators.days import (
    station_date_window,
    day_extremes,
    day_highs,
    reported_days,
)

# 90 °F as stations record it, in tenths of a degree Celsius.
HOT_DAY_TMAX = 322


def calendar_day_records(daily: DataFrame) -> DataFrame:
    """Compute mean and record temperatures per station and calendar day. Ties go to the latest year."""
    tmax = col("tmax")
    tmin = col("tmin")
    year = F.year("obs_date")
    calendar_day_key = month("obs_date").alias("obs_month"), dayofmonth(
        "obs_date"
    ).alias("obs_day")
    return (
        reported_days(daily)
        .groupBy("station_id", *calendar_day_key)
        .agg(
            count("*").cast("int").alias("year_count"),
            to_fahrenheit(avg(tmax)).alias("mean_high_f"),
            to_fahrenheit(avg(tmin)).alias("mean_low_f"),
            to_fahrenheit(F.max(tmax)).alias("record_high_f"),
            max_by(year, _packed_sort_key(tmax, year)).alias("record_high_year"),
            to_fahrenheit(F.min(tmin)).alias("record_low_f"),
            min_by(year, _packed_sort_key(tmin, -year)).alias("record_low_year"),
        )
    )


def summarise_by_month(daily: DataFrame) -> DataFrame:
    """Compute mean temperatures, frost days, and precipitation and snow totals per station-month."""
    return (
        day_extremes(daily)
        .groupBy("station_id", _month_start())
        .agg(
            count("*").cast("int").alias("day_count"),
            to_fahrenheit(avg("tmax")).alias("mean_high_f"),
            to_fahrenheit(avg("tmin")).alias("mean_low_f"),
            count_if(col("tmin") < 0).cast("int").alias("frost_days"),
            (F.sum("prcp") / 10).alias("prcp_mm"),
            F.sum("snow").alias("snow_mm"),
        )
    )


def state_year_rollup(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up coverage and mean and extreme temperatures by state and year, by state, and overall.

    Days are pre-aggregated to station-years to keep the join and the rollup's row expansion small.
    """
    station_years = (
        reported_days(daily)
        .groupBy("station_id", F.year("obs_date").alias("obs_year"))
        .agg(
            count("*").alias("days"),
            F.sum(col("tmax").cast("bigint") + col("tmin")).alias("total"),
            F.max("tmax").alias("highest"),
            F.min("tmin").alias("lowest"),
        )
    )
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("obs_year") == 1, "state")
        .otherwise("state_year")
    )
    aggregates = {
        "station_count": count_distinct("station_id"),
        "day_count": F.sum("days"),
        "mean_f": to_fahrenheit(F.sum("total") / (2 * F.sum("days"))),
        "highest_f": to_fahrenheit(F.max("highest")),
        "lowest_f": to_fahrenheit(F.min("lowest")),
    }
    return (
        with_station_columns(station_years, stations, "state")
        .rollup("state", "obs_year")
        .agg(
            level.alias("level"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select("level", "state", "obs_year", *aggregates)
    )


def state_monthly_anomalies(
    daily: DataFrame, stations: DataFrame, min_days: int = 20, min_years: int = 2
) -> DataFrame:
    """Compute the mean high-temperature anomaly per state and month, in °C.

    Each station is compared with its own normal for that calendar month, so station openings and
    closures don't bias the result. A month requires ``min_days`` daily highs, and a normal requires
    ``min_years`` such months.
    """
    station_months = (
        day_highs(daily)
        .groupBy("station_id", _month_start())
        .agg(count("*").alias("days"), (avg("tmax") / 10).alias("mean_c"))
        .filter(col("days") >= min_days)
    )
    month_window = Window.partitionBy("station_id", month("month_start"))
    normal = when(
        count("*").over(month_window) >= min_years, avg("mean_c").over(month_window)
    )
    anomalies = station_months.select(
        "station_id", "month_start", (col("mean_c") - normal).alias("anomaly")
    ).filter(col("anomaly").isNotNull())
    return (
        with_station_columns(anomalies, stations, "state")
        .groupBy("state", "month_start")
        .agg(count("*").alias("station_count"), avg("anomaly").alias("anomaly_c"))
    )


def heat_waves(
    daily: DataFrame, tmax_threshold: int = HOT_DAY_TMAX, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive hot days per station. A date with no recorded high ends a run."""
    hot_days = day_highs(daily.filter(col("tmax") >= tmax_threshold))
    day_number = unix_date("obs_date")
    return (
        hot_days.withColumn(
            "run", day_number - row_number().over(station_date_window())
        )
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            to_fahrenheit(F.max("tmax")).alias("peak_f"),
            max_by("obs_date", _packed_sort_key(col("tmax"), -day_number)).alias(
                "peak_date"
            ),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def find_wettest_spells(daily: DataFrame, days: int = 5) -> DataFrame:
    """Find the wettest run of ``days`` consecutive dates per station-year. Ties go to the earliest.

    Every date in a run must have non-negative precipitation. A run belongs to the year it ends in.
    """
    spell_window = station_date_window().rowsBetween(1 - days, 0)
    is_consecutive = (
        datediff("obs_date", lag("obs_date", days - 1).over(station_date_window()))
        == days - 1
    )
    spells = day_extremes(daily.filter(col("prcp") >= 0), ["prcp"]).select(
        "station_id",
        "obs_date",
        when(is_consecutive, F.sum("prcp").over(spell_window)).alias("total"),
    )
    sort_key = _packed_sort_key(col("total"), -dayofyear("obs_date"))
    return (
        spells.filter(col("total").isNotNull())
        .groupBy("station_id", F.year("obs_date").alias("obs_year"))
        .agg(
            max_by("obs_date", sort_key).alias("end_date"),
            (F.max("total") / 10).alias("total_mm"),
        )
    )


def _packed_sort_key(value: Column, tiebreaker: Column) -> Column:
    """Pack ``value`` and a tiebreaker (a year or day number) into a single bigint sort key.

    A struct key would also work, but forces sort-based aggregation instead of hash aggregation.
    """
    return value.cast("bigint") * 2**24 + tiebreaker


def _month_start() -> Column:
    return trunc("obs_date", "month").alias("month_start")


def compute_frost_free_seasons(
    daily: DataFrame, stations: DataFrame, min_days: int = 300
) -> DataFrame:
    """Compute the last spring frost, first autumn frost and frost-free days per station and season.

    A frost is a low below 0. A season is a calendar year, or July to June south of the equator, and
    is labelled with the year in which it ends. ``usual_days`` is the station's median frost-free days.
    """
    lows = day_extremes(daily.filter(col("tmin").isNotNull()), ["tmin"])
    hemisphere_offset = when(col("latitude") < 0, 6).otherwise(0)
    shifted_date = add_months("obs_date", hemisphere_offset)
    frost_date = when(col("tmin") < 0, col("obs_date"))
    is_spring = month(shifted_date) <= 6
    return (
        lows.join(stations.select("station_id", "latitude"), "station_id", "left")
        .groupBy("station_id", F.year(shifted_date).alias("season_year"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.max(when(is_spring, frost_date)).alias("last_spring_frost"),
            F.min(when(~is_spring, frost_date)).alias("first_autumn_frost"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn(
            "frost_free_days", datediff("first_autumn_frost", "last_spring_frost") - 1
        )
        .selectExpr(
            "*", "median(frost_free_days) OVER (PARTITION BY station_id) AS usual_days"
        )
    )
