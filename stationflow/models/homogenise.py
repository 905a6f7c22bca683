"""Detect and correct level shifts caused by station relocations or instrument changes.

Uses pairwise comparison, following Menne and Williams, "Homogenization of Temperature Series via
Pairwise Comparisons" (2009). Neighbouring stations share weather and seasonality, so the difference
between their monthly means is flat unless one has shifted. A step change against most neighbours is
attributed to the station itself; a step against only one is attributed to that neighbour.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    month,
    months_between,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from stationflow.functions.measures import null_if_implausible, median_of_sorted
from stationflow.operators.days import day_extremes
from stationflow.operators.neighbours import nearest_stations
from stationflow.operators.skew import (
    balanced_join,
    keep_latest_per_key,
    lookup,
    estimate_partition_count,
)
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.tables import DAILY_KEY

log = logging.getLogger(__name__)

_TEMPERATURE_COLUMNS = ("tmax", "tmin")
_SERIES_KEY = ["station_id", "measure"]
_SHIFTS_SCHEMA = "station_id string, measure string, month_start date, shift double, witnesses int, pass_no int"


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Thresholds for level shift detection. Temperatures are in tenths of °C.

    Attributes:
        neighbours: Number of stations each station is compared with in a period. These are the
            nearest within ``radius_m`` that report the same measure around that period.
        spike: Outlier threshold. Days further than this from the monthly median are excluded from
            the monthly mean.
        min_days: Minimum number of days required for a monthly mean.
        window_months: Number of overlapping months compared on each side of a step.
        min_months: Minimum number of months on each side, and between shifts in the same series.
        max_noise: Maximum standard deviation of a pair's difference series. Noisier neighbours are
            assumed to have different weather and are not eligible to vote.
        min_score: Minimum step, in standard errors, for a neighbour to confirm a shift.
        min_shift: Minimum shift magnitude to correct.
        min_witnesses: Minimum number of confirming neighbours. They must also be a majority of the
            eligible neighbours.
    """

    neighbours: int = 8
    radius_m: int = 500_000
    spike: int = 130
    min_days: int = 20
    window_months: int = 18
    min_months: int = 6
    max_noise: float = 10.0
    min_score: float = 4.0
    min_shift: float = 6.0
    min_witnesses: int = 2


@dataclass(frozen=True)
class ShiftDetectionResult:
    """Detected shifts and the months that could be tested.

    Attributes:
        shifts: One row per shift in a station's ``tmax`` or ``tmin``, with the pass that found it.
            ``shift`` is how much higher the station reads from ``month_start`` onwards.
        tested: The stations, measures and months with enough eligible neighbours to confirm a
            shift. Outside these, the absence of a detected shift is inconclusive.
    """

    shifts: DataFrame
    tested: DataFrame


def find_level_shifts(
    daily: DataFrame,
    stations: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> ShiftDetectionResult:
    """Iteratively detect level shifts in all series until none remain.

    Each pass selects and corrects the strongest shift per series, which can reveal others. The next
    pass re-evaluates only the stations that may have been affected. Iteration stops when a pass
    finds nothing. Termination is guaranteed because each shift excludes some months of its series
    from later passes.
    """
    with ScratchFolder(daily.sparkSession) as scratch:
        active_months = months = scratch.save(_compute_monthly_means(daily, config))
        active_pairs = pairs = scratch.save(
            _select_neighbour_pairs(months, stations, config, scratch)
        )
        shifts, tested = create_literal_df(daily.sparkSession, [], _SHIFTS_SCHEMA), []
        months_per_pair = (
            months.groupBy("station_id").count().agg(avg("count")).first()[0] or 0
        )
        for pass_no in count(1):
            num_partitions = estimate_partition_count(
                daily.sparkSession, active_pairs.count() * months_per_pair
            )
            votes = scratch.save(
                _aggregate_neighbour_votes(
                    _compute_step_changes(
                        active_months, active_pairs, config, num_partitions
                    ),
                    config,
                )
            )
            tested.append(votes.select(*_SERIES_KEY, "month_start"))
            candidates = scratch.save(_select_strongest_shifts(votes, config))
            if candidates.isEmpty():
                break
            new_shifts = _suppress_weaker_candidates(
                candidates, pairs, config
            ).withColumn("pass_no", lit(pass_no))
            shifts = scratch.save(shifts.union(new_shifts.select(*shifts.columns)))
            active_pairs = scratch.save(_get_affected_pairs(pairs, candidates))
            active_months = _apply_shift_corrections(
                _filter_to_paired_stations(months, active_pairs), shifts, config
            )
        log.info("pass %d found no further level shift", pass_no)
        all_tested = reduce(DataFrame.union, tested).distinct()
        return ShiftDetectionResult(materialize(shifts), materialize(all_tested))


def adjust_for_shifts(daily: DataFrame, detection: ShiftDetectionResult) -> DataFrame:
    """Return the rows that have a temperature, adjusted to each station's current level.

    Observed values are kept alongside ``adjusted_tmax`` and ``adjusted_tmin``, in tenths of °C.
    ``tmax_tested`` and ``tmin_tested`` indicate whether a shift was detectable in that month.
    """
    shift_list = collect_list(struct("measure", "month_start", "shift"))
    station_shifts = detection.shifts.groupBy("station_id").agg(
        sort_array(shift_list).alias("shifts")
    )

    def adjust_measure(measure: str) -> Column:
        def add_later_shift(acc: Column, shift: Column) -> Column:
            applies = (shift["measure"] == measure) & (
                shift["month_start"] > col("obs_date")
            )
            return acc + when(applies, shift["shift"]).otherwise(0.0)

        correction = coalesce(aggregate("shifts", lit(0.0), add_later_shift), lit(0.0))
        return (col(measure) + correction).alias(f"adjusted_{measure}")

    temperatures = daily.select("daily_id", *DAILY_KEY, *_TEMPERATURE_COLUMNS).dropna(
        "all", subset=_TEMPERATURE_COLUMNS
    )
    flags = {
        f"{name}_tested": bool_or(col("measure") == name)
        for name in _TEMPERATURE_COLUMNS
    }
    month_key = ["station_id", "month_start"]
    tested = detection.tested.groupBy(month_key).agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    adjusted = lookup(temperatures, station_shifts, ["station_id"], "left").select(
        *temperatures.columns,
        *map(adjust_measure, _TEMPERATURE_COLUMNS),
        trunc("obs_date", "month").alias(month_key[1]),
    )
    return (
        balanced_join(adjusted, tested, month_key, "left")
        .fillna(False, [*flags])
        .drop(month_key[1])
    )


def _compute_monthly_means(daily: DataFrame, config: ShiftDetectionConfig) -> DataFrame:
    """Compute the mean per station, measure and month, excluding outliers."""
    month_key = ["month_start", "station_id"]
    plausible = daily.withColumns(
        {name: null_if_implausible(col(name)) for name in _TEMPERATURE_COLUMNS}
    )
    median = median_of_sorted(col("days"), size("days"))
    inliers = F.filter("days", lambda value: F.abs(value - median) <= config.spike)
    mean = aggregate("days", lit(0.0), lambda acc, value: acc + value) / size("days")
    return (
        day_extremes(
            plausible,
            _TEMPERATURE_COLUMNS,
            estimate_partition_count(daily.sparkSession, daily.count()),
        )
        .withColumn("month_start", trunc("obs_date", "month"))
        .groupBy(*month_key)
        .agg(
            *(
                sort_array(collect_list(name)).alias(name)
                for name in _TEMPERATURE_COLUMNS
            )
        )
        .unpivot(month_key, list(_TEMPERATURE_COLUMNS), "measure", "days")
        .withColumn("days", inliers)
        .filter(size("days") >= max(config.min_days, 1))
        .select(
            *_SERIES_KEY, "month_start", mean.alias("mean"), lit(False).alias("taken")
        )
    )


def _select_neighbour_pairs(
    months: DataFrame,
    stations: DataFrame,
    config: ShiftDetectionConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Pair each station with its nearest reporting neighbours from every period.

    Neighbours are recomputed every ``min_months``, among the series with enough months on both
    sides to confirm a step. This keeps closed stations from counting towards the neighbour limit.
    """
    month_index = year("month_start") * 12 + month("month_start")
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("time")
    n_before = F.count("*").over(series_window.rangeBetween(-config.window_months, -1))
    n_after = F.count("*").over(series_window.rangeBetween(0, config.window_months - 1))
    reporting = scratch.save(
        months.select(*_SERIES_KEY, month_index.alias("time"))
        .withColumn("fewer_side", least(n_before, n_after))
        .filter(col("fewer_side") >= config.min_months)
        .select(*_SERIES_KEY, floor(col("time") / config.min_months).alias("period"))
        .distinct()
        .join(stations.select("station_id", "latitude", "longitude"), "station_id")
    )
    nearest = nearest_stations(
        reporting,
        reporting,
        config.neighbours,
        config.radius_m,
        ["measure", "period"],
        scratch.save,
    )
    neighbour_id = explode("neighbours.neighbour_id").alias("neighbour_id")
    return nearest.select("station_id", neighbour_id).distinct()


def _join_neighbour_months(
    months: DataFrame, pairs: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per series, neighbour and shared month, with the neighbour's mean in ``its``.

    Each series is joined as arrays, bounded in size by one element per month, and exploded only
    after the join, so per-series windows and aggregations need no further shuffle. Both sides set
    ``num_partitions`` explicitly, as Spark would not account for the explode when sizing them.
    """
    month_list = sort_array(collect_list(struct("month_start", "mean", "taken"))).alias(
        "months"
    )
    series = months.groupBy(*_SERIES_KEY).agg(month_list)
    station_series = series.selectExpr(
        *_SERIES_KEY, "months.month_start AS starts", "months.mean", "months.taken"
    )
    neighbour_series = series.selectExpr(
        "station_id AS neighbour_id",
        "measure",
        "months.month_start AS its_starts",
        "months.mean AS its",
    )
    return (
        balanced_join(pairs, neighbour_series, ["neighbour_id"])
        .repartition(num_partitions, *_SERIES_KEY)
        .join(
            station_series.repartition(num_partitions, *_SERIES_KEY).hint("merge"),
            _SERIES_KEY,
        )
        .select("*", posexplode("its_starts").alias("its_place", "month_start"))
        .withColumn("place", expr("int(array_position(starts, month_start)) - 1"))
        .filter(col("place") >= 0)
        .select(
            *_SERIES_KEY,
            "neighbour_id",
            "month_start",
            *(get(name, "place").alias(name) for name in ("mean", "taken")),
            get("its", "its_place").alias("its"),
        )
    )


def _compute_step_changes(
    months: DataFrame,
    pairs: DataFrame,
    config: ShiftDetectionConfig,
    num_partitions: int,
) -> DataFrame:
    """Compute the step change in each pair's difference series at each month, and its t-statistic."""
    paired = _join_neighbour_months(months, pairs, num_partitions)

    # Derive the sums before and after each month from differences of running totals.
    pair_window = Window.partitionBy(*_SERIES_KEY, "neighbour_id").orderBy(
        "month_start"
    )
    running_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    diff = col("mean") - col("its")
    terms = {"n": lit(1.0), "sum": diff, "squares": diff * diff}
    window_sums = {}
    for name, term in terms.items():
        start = lag(name, config.window_months + 1, 0.0).over(pair_window)
        middle = col(name) - term
        end = coalesce(
            lead(name, config.window_months - 1).over(pair_window),
            last(name).over(full_window),
        )
        window_sums |= {f"{name}_before": middle - start, f"{name}_after": end - middle}
    running_totals = paired.withColumns(
        {name: F.sum(term).over(running_window) for name, term in terms.items()}
    )

    n_before = col("n_before")
    n_after = col("n_after")
    mean_before = try_divide("sum_before", n_before)
    mean_after = col("sum_after") / n_after
    explained_ss = (
        n_before * mean_before * mean_before + n_after * mean_after * mean_after
    )
    residual_ss = col("squares_before") + col("squares_after") - explained_ss
    # Values are stored as whole tenths, so floor the standard deviation at that resolution.
    pooled_std = sqrt(
        greatest(try_divide(residual_ss, n_before + n_after - 2), lit(1.0))
    )
    step = mean_after - mean_before
    score = step / pooled_std * sqrt(n_before * n_after / (n_before + n_after))
    is_eligible = (least(n_before, n_after) >= config.min_months) & (
        pooled_std <= config.max_noise
    )
    return (
        running_totals.withColumns(window_sums)
        .filter(is_eligible & ~col("taken"))
        .select(*_SERIES_KEY, "month_start", step.alias("step"), score.alias("score"))
    )


def _aggregate_neighbour_votes(
    steps: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Aggregate votes per series and month, keeping months with enough eligible neighbours."""
    score = col("score")
    is_rise = score >= config.min_score
    is_fall = score <= -config.min_score
    mean_rise, mean_fall = (
        avg(when(condition, col("step"))) for condition in (is_rise, is_fall)
    )
    votes = steps.groupBy(*_SERIES_KEY, "month_start").agg(
        when(count_if(is_rise) > count_if(is_fall), mean_rise)
        .otherwise(mean_fall)
        .alias("shift"),
        greatest(count_if(is_rise), count_if(is_fall)).cast("int").alias("witnesses"),
        F.count("*").alias("voters"),
        F.round(F.abs(F.sum(score)), 6).alias("strength"),
    )
    return votes.filter(col("voters") >= config.min_witnesses)


def _select_strongest_shifts(
    votes: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Select the strongest shift per series that a majority of eligible neighbours confirm."""
    confirmed = votes.filter(
        (col("witnesses") >= config.min_witnesses)
        & (col("witnesses") * 2 > col("voters"))
        & (F.abs("shift") >= config.min_shift)
    )
    return keep_latest_per_key(
        confirmed, _SERIES_KEY, struct("strength", "month_start")
    )


def _suppress_weaker_candidates(
    candidates: DataFrame, pairs: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Defer a candidate if a neighbour has a stronger one close in time, which may explain it."""
    neighbour_candidates = candidates.selectExpr(
        "station_id AS neighbour_id",
        "measure",
        "month_start AS its_month",
        "strength AS its",
    )
    candidate_pairs = lookup(
        candidates.join(pairs, "station_id"),
        neighbour_candidates,
        ["neighbour_id", "measure"],
    )
    in_window = F.abs(months_between("month_start", "its_month")) < config.window_months
    neighbour_is_stronger = struct("its", "neighbour_id") > struct(
        "strength", "station_id"
    )
    return candidates.join(
        candidate_pairs.filter(in_window & neighbour_is_stronger),
        _SERIES_KEY,
        "left_anti",
    )


def _apply_shift_corrections(
    months: DataFrame, shifts: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Add each shift to earlier months, and flag nearby months as ``taken`` to skip retesting them."""
    shift_starts = shifts.select(
        *_SERIES_KEY, col("month_start").alias("shift_start"), "shift"
    )
    months_since_shift = months_between("month_start", "shift_start")
    correction = F.sum(when(months_since_shift < 0, col("shift")).otherwise(0.0))
    is_near_shift = count_if(F.abs(months_since_shift) < config.min_months) > 0
    return (
        lookup(months, shift_starts, _SERIES_KEY, "left")
        .groupBy("month_start", *_SERIES_KEY)
        .agg((first("mean") + correction).alias("mean"), is_near_shift.alias("taken"))
    )


def _filter_to_paired_stations(months: DataFrame, pairs: DataFrame) -> DataFrame:
    station_ids = pairs.select(
        explode(array(*pairs.columns)).alias("station_id")
    ).distinct()
    return lookup(months, station_ids, ["station_id"], "left_semi")


def _get_affected_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all pairs for stations that have a candidate shift or a neighbour with one."""
    candidate_ids = candidates.select("station_id")
    dependent_pairs = lookup(
        pairs, candidate_ids.toDF("neighbour_id"), ["neighbour_id"], "left_semi"
    )
    affected_ids = dependent_pairs.select("station_id").union(candidate_ids).distinct()
    return pairs.join(affected_ids, "station_id", "left_semi")
