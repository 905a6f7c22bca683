"""A yearly temperature index per state, adjusted for changes in the set of reporting stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
)

from stationflow.operators.catalogue import with_station_columns
from stationflow.operators.days import day_highs
from stationflow.operators.skew import lookup
from stationflow.sources.scratch import ScratchFolder, materialize


def state_year_index(
    daily: DataFrame, stations: DataFrame, min_days: int = 300, iterations: int = 10
) -> DataFrame:
    """Decompose each station-year's mean high into a station offset and a state-year effect.

    Both are fitted by alternating least squares, starting from zero effects. ``adjusted_high_c`` is
    the year effect plus the state's mean station offset; ``raw_high_c`` is the unadjusted mean.

    Each station's years are stored as one array and each state's effects as one map, so an iteration
    is one lookup join and one aggregation, which reduces to state-years map-side before the shuffle.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    histories = (
        day_highs(daily)
        .groupBy("station_id", F.year("obs_date").alias("obs_year"))
        .agg(count("*").alias("days"), (avg("tmax") / 10).alias("high_c"))
        .filter(col("days") >= min_days)
        .groupBy("station_id")
        .agg(array_sort(collect_list(struct("obs_year", "high_c"))).alias("years"))
    )
    with_state = with_station_columns(
        histories, stations.filter(col("state") != ""), "state"
    )
    with ScratchFolder(daily.sparkSession) as scratch:
        saved = scratch.save(with_state.select("state", "years"))
        return materialize(_fit_alternating_least_squares(saved, iterations, scratch))


def _fit_alternating_least_squares(
    histories: DataFrame, iterations: int, scratch: ScratchFolder
) -> DataFrame:
    initial_effects = create_map().cast("map<int, double>")
    offsets = _fit_station_offsets(histories.withColumn("effects", initial_effects))
    for _ in range(iterations - 1):
        effects_by_year = map_from_entries(collect_list(struct("obs_year", "effect")))
        effects = scratch.save(
            _fit_year_effects(offsets)
            .groupBy("state")
            .agg(effects_by_year.alias("effects"))
        )
        offsets = _fit_station_offsets(lookup(histories, effects, ["state"]))

    state_levels = offsets.groupBy("state").agg(avg("offset").alias("level"))
    adjusted = (col("effect") + col("level")).alias("adjusted_high_c")
    index = _fit_year_effects(offsets).join(state_levels, "state")
    return index.select("state", "obs_year", "station_count", "raw_high_c", adjusted)


def _fit_station_offsets(histories: DataFrame) -> DataFrame:
    """Estimate each station's offset as the mean of its yearly highs minus the year effects."""

    def add_residual(acc: Column, year: Column) -> Column:
        effect = coalesce(try_element_at("effects", year["obs_year"]), lit(0.0))
        return acc + year["high_c"] - effect

    offset = aggregate("years", lit(0.0), add_residual) / size("years")
    return histories.select("state", "years", offset.alias("offset"))


def _fit_year_effects(offsets: DataFrame) -> DataFrame:
    """Estimate each state-year's effect as the mean of its stations' highs minus their offsets."""
    return (
        offsets.select("state", "offset", inline("years"))
        .groupBy("state", "obs_year")
        .agg(
            count("*").alias("station_count"),
            avg("high_c").alias("raw_high_c"),
            avg(col("high_c") - col("offset")).alias("effect"),
        )
    )
