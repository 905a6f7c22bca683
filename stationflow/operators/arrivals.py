"""Monitoring metrics for incoming readings. Results are independent of row order and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    dayofmonth,
    get,
    month,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from stationflow.functions.measures import failed_quality_check
from stationflow.operators.days import day_highs
from stationflow.operators.skew import balanced_join, bounded_aggregate
from stationflow.tables import ELEMENTS, STATION_DAY_KEY


def count_arrivals(readings: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count readings, quality failures, nulls and late corrections per arrival date and element."""
    arrival_date = to_date("created_at")
    return (
        readings.filter(col("created_at").isNotNull())
        .groupBy(arrival_date.alias("arrival_date"), "element")
        .agg(
            count("*").alias("reading_count"),
            count_if(failed_quality_check()).alias("failed_count"),
            count_if(col("value").isNull()).alias("null_count"),
            count_if(datediff(arrival_date, "obs_date") > late_after_days).alias(
                "late_count"
            ),
            F.min("obs_date").alias("oldest_date"),
        )
    )


def update_missing_elements(existing: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge new readings into each station-day's existing ``missing_elements`` and ``last_seq``.

    An element counts as received once any row for it arrives, at any time of day, even if its
    value is null.
    """
    elements = sorted(ELEMENTS)
    was_missing = (
        col("missing_elements").contains(name).alias(name) for name in elements
    )
    missing_from_reading = ((col("element") != name).alias(name) for name in elements)
    previous = existing.select(*STATION_DAY_KEY, "last_seq", *was_missing)
    updates = readings.filter(col("element").isin(elements)).select(
        *STATION_DAY_KEY, col("seq").alias("last_seq"), *missing_from_reading
    )
    agg_exprs = [
        F.max("last_seq").alias("last_seq"),
        *(bool_and(n).alias(n) for n in elements),
    ]
    station_days = bounded_aggregate(
        updates.unionByName(previous), STATION_DAY_KEY, agg_exprs
    )
    still_missing = concat_ws(",", *(when(col(name), name) for name in elements))
    return station_days.select(
        *STATION_DAY_KEY, still_missing.alias("missing_elements"), "last_seq"
    )


def build_calendar_day_histories(daily: DataFrame, min_years: int = 3) -> DataFrame:
    """Collect highs in descending order per station and calendar day with at least ``min_years``."""
    highs = sort_array(collect_list(struct("tmax", "obs_date")), asc=False).alias(
        "highs"
    )
    histories = day_highs(daily).groupBy(_calendar_day(), "station_id").agg(highs)
    return histories.filter(size("highs") >= min_years)


def find_record_highs(
    readings: DataFrame, histories: DataFrame, min_years: int = 3
) -> DataFrame:
    """Return unflagged highs that exceed all earlier years for the same station and calendar day."""
    is_valid_high = (
        (col("element") == "TMAX") & col("value").isNotNull() & ~failed_quality_check()
    )
    incoming = readings.filter(is_valid_high).select(
        "seq", *STATION_DAY_KEY, "value", _calendar_day()
    )
    calendar_days = [
        day for (day,) in incoming.select("calendar_day").distinct().collect()
    ]
    histories = histories.filter(col("calendar_day").isin(calendar_days))
    prior_highs = F.filter("highs", lambda high: high["obs_date"] < col("obs_date"))
    return (
        balanced_join(incoming, histories, ["calendar_day", "station_id"])
        .select(
            "seq",
            *STATION_DAY_KEY,
            "value",
            get(prior_highs, 0)["tmax"].alias("record_tmax"),
            size(prior_highs).alias("year_count"),
        )
        .filter((col("value") > col("record_tmax")) & (col("year_count") >= min_years))
    )


def _calendar_day() -> Column:
    return (month("obs_date") * 100 + dayofmonth("obs_date")).alias("calendar_day")
