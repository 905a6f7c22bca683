"""Aggregation of the daily table to one row per station and date.

A station may have any number of input rows for a date, but at most one after this step. Per-station
windows and arrays are therefore bounded by the number of dates, regardless of input volume.

Most days have a single row, so grouping by date would shuffle the whole table. Rows are grouped by
blocks of consecutive days instead, with a slot for each day. That shuffles a fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from stationflow.functions.measures import has_both_temperatures
from stationflow.tables import MEASURES, STATION_DAY_KEY

AggregateSpecs = Mapping[str, tuple[str, str]]

_BLOCK_BITS = 4
_BLOCK_DAYS = 1 << _BLOCK_BITS


def aggregate_by_day(
    df: DataFrame, aggregates: AggregateSpecs, also_by: Sequence[str] = ()
) -> DataFrame:
    """Group by station, date and ``also_by``; see :func:`aggregate_day_blocks` for ``aggregates``."""
    return _extract_slot_values(
        aggregate_day_blocks(df, aggregates, also_by), aggregates, also_by
    )


def day_extremes(
    daily: DataFrame,
    measures: Sequence[str] = MEASURES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the minimum ``tmin`` and the maximum of the other measures per station-day.

    Blocks are repartitioned by station before being exploded, so per-station windows and aggregates
    need no further shuffle. Without ``num_partitions``, the partition count is based on the size of
    the packed blocks, which gives too few partitions for a step that sorts all the exploded rows.
    """
    aggregates = {name: ("min" if name == "tmin" else "max", name) for name in measures}
    blocks = aggregate_day_blocks(daily, aggregates)
    repartitioned = (
        blocks.repartition(num_partitions, "station_id")
        if num_partitions
        else blocks.repartition("station_id")
    )
    return _extract_slot_values(repartitioned, aggregates)


def day_highs(daily: DataFrame) -> DataFrame:
    """Return the maximum ``tmax`` for each station-day that has one."""
    return day_extremes(daily.filter(col("tmax").isNotNull()), ["tmax"])


def reported_days(daily: DataFrame) -> DataFrame:
    """Return each station-day's high and low, using only rows that have both."""
    return day_extremes(daily.filter(has_both_temperatures()), ["tmax", "tmin"])


def station_date_window() -> WindowSpec:
    """Return a per-station window ordered by date. Input must have one row per station and date."""
    return Window.partitionBy("station_id").orderBy("obs_date")


def trailing_mean(value: Column, days: int, skip: int = 0) -> Column:
    """Return the mean of ``value`` over a station's last ``days`` days, ending ``skip`` days back.

    Uses the difference of two running totals, so the cost doesn't grow with ``days``. The window is
    shorter at the start of a station's history. Returns null where date gaps make the window span
    more than twice its nominal length.
    """
    cumulative_window = station_date_window().rowsBetween(Window.unboundedPreceding, 0)

    def trailing_sum(running_total: Column) -> Column:
        return lag(running_total, skip).over(station_date_window()) - lag(
            running_total, skip + days, 0
        ).over(station_date_window())

    span_days = datediff(
        "obs_date", lag("obs_date", skip + days - 1).over(station_date_window())
    )
    mean = try_divide(
        trailing_sum(F.sum(value).over(cumulative_window)),
        trailing_sum(count(value).over(cumulative_window)),
    )
    return when(coalesce(span_days, lit(0)) <= 2 * (skip + days), mean)


def aggregate_day_blocks(
    df: DataFrame, aggregates: AggregateSpecs, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by station and ``block`` into a ``days`` bitmask and one array per aggregate.

    ``aggregates`` maps each output name to a SQL aggregate and its argument, such as ``("max", "tmax")``.
    """
    arrays = []
    for name, (function, argument) in aggregates.items():
        slot_exprs = (
            f"{function}(IF(slot = {slot}, {argument}, NULL))"
            for slot in range(_BLOCK_DAYS)
        )
        arrays.append(expr(f"array({', '.join(slot_exprs)}) AS {name}"))
    return (
        with_block(df)
        .groupBy("station_id", "block", *also_by)
        .agg(day_bitmask(), *arrays)
    )


def explode_day_blocks(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per date present, adding ``slot`` and ``obs_date``."""
    slots = blocks.selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS slot")
    date = expr(f"date_from_unix_date(block * {_BLOCK_DAYS} + slot)")
    return slots.filter(has_day()).withColumn("obs_date", date)


def with_block(df: DataFrame) -> DataFrame:
    """Add the ``block`` of days containing ``obs_date``, and ``slot``, its offset in that block."""
    return df.selectExpr(
        "*",
        f"shiftright(unix_date(obs_date), {_BLOCK_BITS}) AS block",
        f"unix_date(obs_date) & {_BLOCK_DAYS - 1} AS slot",
    )


def day_bitmask(condition: str = "true") -> Column:
    """Return the ``days`` aggregate: a bitmask of the slots with a row matching the SQL condition."""
    return expr(f"bit_or(IF({condition}, shiftleft(1, slot), 0))").alias("days")


def has_day() -> Column:
    """Check whether the bit for the row's ``slot`` is set in ``days``; false if ``days`` is null."""
    return expr("bit_get(days, slot) <=> 1")


def _extract_slot_values(
    blocks: DataFrame, aggregates: AggregateSpecs, also_by: Sequence[str] = ()
) -> DataFrame:
    value_exprs = (f"{name}[slot] AS {name}" for name in aggregates)
    return explode_day_blocks(blocks).selectExpr(
        *STATION_DAY_KEY, *also_by, *value_exprs
    )
