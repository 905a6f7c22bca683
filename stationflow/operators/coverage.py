"""Data quality checks for coverage, gaps and duplicates in the daily table."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    when,
)

from stationflow.functions.dates import date_literal, in_years
from stationflow.functions.measures import (
    MIN_PLAUSIBLE_TEMPERATURE,
    MAX_PLAUSIBLE_TEMPERATURE,
    has_both_temperatures,
)
from stationflow.operators.days import (
    station_date_window,
    day_extremes,
    aggregate_by_day,
)
from stationflow.tables import ELEMENTS, DAILY_KEY, MEASURES, STATION_DAY_KEY

DAYS_PER_YEAR = 365

# Snowfall is implausible on a day whose low is 7 °C or more.
_SNOW_TEMPERATURE_LIMIT = 70

# Just above the daily world records: precipitation in tenths of a millimetre, snow in millimetres.
_MAX_PRECIPITATION = 19_000
_MAX_SNOWFALL = 2_600


def date_coverage(df: DataFrame) -> DataFrame:
    """Return one row with the row count, exact distinct date count, and first and last date."""
    date_counts = df.groupBy("obs_date").count()
    return date_counts.agg(
        _sum_or_zero("count").alias("row_count"), *_date_range_aggregates("date_count")
    )


def duplicate_keys(daily: DataFrame) -> DataFrame:
    """Return keys that occur in more than one row, whether or not their measures match."""
    return _count_rows_per_key(daily).filter(col("row_count") > 1)


def rows_per_year(daily: DataFrame) -> DataFrame:
    """Return the row count for each year with data, sorted by year."""
    return daily.groupBy(_year()).agg(count("*").alias("row_count")).orderBy("obs_year")


def irregular_station_years(
    daily: DataFrame, expected_count: int = DAYS_PER_YEAR
) -> DataFrame:
    """Return station-years whose count of rows with both temperatures is not ``expected_count``.

    Complete leap years are reported by default. Years with no such rows are not; see :func:`year_gaps`.
    """
    return (
        daily.filter(has_both_temperatures())
        .groupBy("station_id", _year())
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") != expected_count)
        .orderBy("obs_year", "station_id")
    )


def station_year(daily: DataFrame, station_id: str, year: int) -> DataFrame:
    """Return the rows with both temperatures for one station and year, sorted by date."""
    in_station_year = (col("station_id") == station_id) & in_years("obs_date", [year])
    return daily.filter(in_station_year & has_both_temperatures()).orderBy(
        "obs_date", "daily_id"
    )


def year_gaps(daily: DataFrame) -> DataFrame:
    """Find ranges of missing years between loaded years, per station and for the whole table."""
    station_or_null = explode(array("station_id", lit(None)))
    years = (
        daily.select("station_id", _year())
        .distinct()
        .select(station_or_null.alias("station_id"), "obs_year")
        .distinct()
    )
    previous_year = lag("obs_year").over(
        Window.partitionBy("station_id").orderBy("obs_year")
    )
    gaps = years.select(
        when(col("station_id").isNull(), "table").otherwise("station").alias("scope"),
        "station_id",
        (previous_year + 1).alias("first_missing_year"),
        (col("obs_year") - 1).alias("last_missing_year"),
        (col("obs_year") - previous_year - 1).alias("missing_years"),
    )
    return gaps.filter(col("missing_years") > 0)


def missing_day_runs(daily: DataFrame) -> DataFrame:
    """Find date ranges within each station's period of record where no row has both temperatures."""
    previous_date = lag("obs_date").over(station_date_window())
    gaps = day_extremes(daily.filter(has_both_temperatures()), measures=[]).select(
        "station_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("obs_date", 1).alias("gap_end"),
        (datediff("obs_date", previous_date) - 1).alias("gap_days"),
    )
    return gaps.filter(col("gap_days") > 0)


def split_temperature_days(daily: DataFrame) -> DataFrame:
    """Find station-days that reports exclude because the high and low are only on separate rows."""
    aggregates = {
        "row_count": ("count", "1"),
        "reported": ("bool_or", "tmax IS NOT NULL AND tmin IS NOT NULL"),
        "tmax": ("max", "tmax"),
        "tmin": ("min", "tmin"),
    }
    station_days = aggregate_by_day(daily, aggregates)
    return station_days.filter(has_both_temperatures() & ~col("reported")).drop(
        "reported"
    )


def find_inconsistent_rows(daily: DataFrame) -> DataFrame:
    """Return one row per stored row and failed plausibility check, named in ``problem``.

    The merge accepts readings that failed quality control and drops their flags, so they can only
    be detected by value.
    """
    checks = {
        "low_above_high": col("tmin") > col("tmax"),
        "impossible_high": ~col("tmax").between(
            MIN_PLAUSIBLE_TEMPERATURE, MAX_PLAUSIBLE_TEMPERATURE
        ),
        "impossible_low": ~col("tmin").between(
            MIN_PLAUSIBLE_TEMPERATURE, MAX_PLAUSIBLE_TEMPERATURE
        ),
        "negative_precipitation": col("prcp") < 0,
        "negative_snow": col("snow") < 0,
        "impossible_precipitation": col("prcp") > _MAX_PRECIPITATION,
        "impossible_snow": col("snow") > _MAX_SNOWFALL,
        "snow_in_warmth": (col("snow") > 0) & (col("tmin") >= _SNOW_TEMPERATURE_LIMIT),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_rows = daily.filter(reduce(or_, checks.values()))
    return invalid_rows.select(
        "daily_id", *DAILY_KEY, *MEASURES, explode(failed_checks).alias("problem")
    )


def silent_stations(
    requested_stations: DataFrame,
    daily: DataFrame,
    staged: DataFrame,
    today: date,
    max_days: int = 30,
) -> DataFrame:
    """Find requested stations with no stored or staged data for over ``max_days``, or none at all.

    Loads do not report stations that have closed or whose id was mistyped.
    """
    station_dates = daily.select(*STATION_DAY_KEY).union(
        staged.select(*STATION_DAY_KEY)
    )
    last_seen = station_dates.groupBy("station_id").agg(
        F.max("obs_date").alias("last_date")
    )
    station_ids = requested_stations.select("station_id").dropna().distinct()
    days_inactive = datediff(date_literal(today), "last_date")
    stations = station_ids.join(last_seen, "station_id", "left").withColumn(
        "silent_days", days_inactive
    )
    return stations.filter(days_inactive.isNull() | (days_inactive > max_days))


def run_health_checks(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the standard health metrics for the staging and daily tables as a single row."""
    staged_days = staged.groupBy(*STATION_DAY_KEY).agg(count("*").alias("row_count"))
    staging_metrics = _summarise_by_date(
        staged_days, col("row_count") < len(ELEMENTS)
    ).agg(
        _sum_or_zero("rows").alias("staged_rows"),
        count("*").alias("staged_dates"),
        _sum_or_zero("findings").alias("incomplete_days"),
    )
    daily_metrics = _summarise_by_date(
        _count_rows_per_key(daily), col("row_count") > 1
    ).agg(
        _sum_or_zero("rows").alias("daily_rows"),
        *_date_range_aggregates("daily_dates"),
        _sum_or_zero("findings").alias("duplicate_keys"),
    )
    year_metrics = irregular_station_years(daily).agg(
        count("*").alias("irregular_years")
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    metrics = reduce(union_by_name, (staging_metrics, daily_metrics, year_metrics))
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def _count_rows_per_key(daily: DataFrame) -> DataFrame:
    return aggregate_by_day(
        daily, {"row_count": ("count", "1")}, also_by=["obs_minute"]
    )


def _summarise_by_date(group_counts: DataFrame, is_violation: Column) -> DataFrame:
    """Sum ``row_count`` and count the groups matching ``is_violation`` for each date."""
    return group_counts.groupBy("obs_date").agg(
        F.sum("row_count").alias("rows"), count_if(is_violation).alias("findings")
    )


def _date_range_aggregates(count_alias: str) -> list[Column]:
    return [
        count("obs_date").alias(count_alias),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    ]


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _year() -> Column:
    return F.year("obs_date").alias("obs_year")
