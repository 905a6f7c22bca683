"""Baseline daily high per station and calendar month, computed by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    lit,
    month,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from stationflow.operators.days import day_highs


def clipped_monthly_baseline(daily: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return the clipped mean and standard deviation of highs (Celsius) per station and calendar month.

    Highs more than ``sigmas`` standard deviations from the mean are dropped iteratively until no
    outliers remain. A group has at most 31 highs per year, so it is clipped as one array in a
    single stage, and groups that converge early add no cost while others keep iterating.
    """
    monthly_highs = (
        day_highs(daily)
        .groupBy("station_id", month("obs_date").alias("obs_month"))
        .agg(collect_list(col("tmax").cast("double")).alias("highs"))
    )

    def clip_step(state: Column, _: Column) -> Column:
        inliers = state["kept"]
        next_state = _state(
            _sigma_clip(inliers, sigmas), size(inliers), state["passes"] + 1
        )
        return when(size(inliers) == state["before"], state).otherwise(next_state)

    # One step per high is enough: every pass but the last drops a value, and one always remains.
    final_state = aggregate("highs", _state(col("highs"), lit(0), lit(0)), clip_step)
    inliers = col("kept")
    count = size("kept")
    mean = col("mean")
    sum_sq_dev = aggregate(
        inliers, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return (
        monthly_highs.select(
            "station_id",
            "obs_month",
            size("highs").alias("days"),
            inline(array(final_state)),
        )
        .withColumn(
            "mean", aggregate(inliers, lit(0.0), lambda acc, x: acc + x) / count
        )
        .select(
            "station_id",
            "obs_month",
            col("days").alias("day_count"),
            count.alias("kept_count"),
            (col("passes") - 1).alias("round_count"),
            (mean / 10).alias("mean_c"),
            (sqrt(sum_sq_dev / count) / 10).alias("stddev_c"),
        )
    )


def _state(inliers: Column, prev_count: Column, passes: Column) -> Column:
    return struct(
        inliers.alias("kept"), prev_count.alias("before"), passes.alias("passes")
    )


def _sigma_clip(values: Column, sigmas: float) -> Column:
    """Return the values within ``sigmas`` population standard deviations of their mean.

    The sums are integer-valued. If a value lies exactly on a bound, the square root and quotient
    are integers too, so floating-point rounding cannot exclude it.
    """
    count = size(values)
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    sum_squares = aggregate(values, lit(0.0), lambda acc, x: acc + x * x)

    def drop_outliers(sums: Column) -> Column:
        margin = sqrt(F.abs(count * sums[1] - sums[0] * sums[0]) * sigmas**2)
        bounds = array((sums[0] - margin) / count, (sums[0] + margin) / count)
        return _evaluate_once(
            bounds, lambda b: F.filter(values, lambda v: v.between(b[0], b[1]))
        )

    return _evaluate_once(array(total, sum_squares), drop_outliers)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once rather than per array element."""
    return transform(array(value), func)[0]
