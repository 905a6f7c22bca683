"""Temperature reports in Fahrenheit, and the data for the same-day chart."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from stationflow.functions.dates import calendar_day, on_calendar_day
from stationflow.functions.measures import (
    to_fahrenheit,
    has_both_temperatures,
    mean_fahrenheit,
)
from stationflow.operators.catalogue import with_station_columns
from stationflow.operators.merge import join_on_key
from stationflow.operators.skew import materialise_if_large, repeat_rows
from stationflow.tables import DAILY_KEY


def temperature_report(
    daily: DataFrame, stations: DataFrame, state: str, also: Sequence[str] = ()
) -> DataFrame:
    """The high, low and mean of each stored row of a state's stations, by station and date.

    Only rows with both temperatures count; a high and a low in different rows are never paired.
    Repeated rows and absurd values are reported as they are stored. ``also`` names further columns
    of ``daily`` to show.
    """
    tmax, tmin = col("tmax"), col("tmin")
    rows = daily.filter(has_both_temperatures()).select(
        "daily_id", *DAILY_KEY, tmax, tmin, *also
    )
    in_state = with_station_columns(
        rows, stations.filter(col("state") == state), "name", "state"
    )
    # The row id comes last so that the sort can divide even a much repeated day among tasks.
    return in_state.orderBy("station_id", "obs_date", "daily_id").select(
        "station_id",
        "name",
        "state",
        "obs_date",
        "obs_minute",
        to_fahrenheit(tmax).alias("tmax_f"),
        to_fahrenheit(tmin).alias("tmin_f"),
        mean_fahrenheit(tmax, tmin).alias("tavg_f"),
        *also,
    )


def same_day_history(
    daily: DataFrame,
    stations: DataFrame,
    state: str,
    month: int | None = None,
    day: int | None = None,
    exclude: Collection[str] = (),
    run_date: date | None = None,
    merged_readings: DataFrame | None = None,
) -> DataFrame:
    """The temperature report for one calendar day of all years, less the excluded stations.

    ``month`` and ``day`` default to those of ``run_date``, which defaults to today. Given the
    readings of the last merge, ``refreshed`` says whether they had a high or a low for a row's key.
    """
    same_day = on_calendar_day("obs_date", *calendar_day(month, day, run_date))
    rows = daily.filter(same_day & ~col("station_id").isin(list(exclude)))
    if merged_readings is None:
        return temperature_report(rows, stations, state)
    temperatures = merged_readings.filter(
        same_day & col("element").isin("TMAX", "TMIN")
    )
    keys = temperatures.select(*DAILY_KEY).distinct().withColumn("refreshed", lit(True))
    marked = join_on_key(rows, materialise_if_large(keys), "left").fillna(
        {"refreshed": False}
    )
    return temperature_report(marked, stations, state, also=["refreshed"])


def with_mean_temperature(daily: DataFrame) -> DataFrame:
    """Add ``tavg_f``. The mean is derived on reading, so a corrected high can't leave it stale."""
    return daily.withColumn("tavg_f", mean_fahrenheit(col("tmax"), col("tmin")))


def station_series(history: DataFrame) -> DataFrame:
    """One line of a chart per station: its highs, numbered by date and then by value.

    The numbers are worked out on distinct points, of which a station has few, and repeated points
    are expanded afterwards. A station with very many rows is never sorted in one task.
    """
    label = col("name").alias("label")
    points = history.groupBy("station_id", label, "obs_date", "tmax_f").count()
    so_far = Window.partitionBy("station_id").orderBy("obs_date", "tmax_f")
    placed = points.withColumn("before", F.sum("count").over(so_far) - col("count"))
    point_no = (col("before") + col("copy_no")).cast("int").alias("point_no")
    copies = repeat_rows(placed, "count")
    return copies.select("station_id", point_no, "label", "obs_date", "tmax_f")


def compare_with_today(
    history: DataFrame, anchor_id: str, today_f: Column | float | None
) -> DataFrame:
    """The chart that sets each station's past highs against today's.

    Besides the ``station`` series there is a flat ``today`` series on the dates of the anchor
    station. ``today_f`` is a number or a scalar subquery; if it is null, that series is left out.
    """
    high = lit(today_f).cast("double")
    own = struct(lit("station").alias("series"), "label", "tmax_f")
    today = struct(
        lit("today").alias("series"), lit("Today").alias("label"), high.alias("tmax_f")
    )
    is_anchor = (col("station_id") == anchor_id) & high.isNotNull()
    lines = when(is_anchor, array(own, today)).otherwise(array(own))
    return (
        station_series(history)
        .select("station_id", "point_no", "obs_date", inline(lines))
        .select("series", "station_id", "point_no", "label", "obs_date", "tmax_f")
        .orderBy("series", "station_id", "point_no")
    )
