"""Approximate summary statistics for large tables, computed in one pass with a small shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    unix_date,
    xxhash64,
    year,
)

from stationflow.operators.catalogue import with_station_columns
from stationflow.tables import STATION_DAY_KEY

# 2**14 registers give a standard error of 0.8%, using at most 16 KB per sketch.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"tmax_p05": 0.05, "tmax_p50": 0.5, "tmax_p95": 0.95}


def estimate_coverage_counts(daily: DataFrame) -> DataFrame:
    """Estimate distinct station, date and station-day counts, per year and overall (null year).

    The overall counts merge the yearly HyperLogLog sketches to avoid a second scan.
    """
    sketch_inputs = {
        "station_count": xxhash64("station_id"),
        "date_count": unix_date("obs_date"),
        "station_day_count": xxhash64(*STATION_DAY_KEY),
    }
    yearly = daily.groupBy(year("obs_date").alias("obs_year")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    overall = yearly.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name, True).alias(name) for name in sketch_inputs),
    )
    sketches = yearly.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def estimate_high_percentiles(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate ``tmax`` percentiles per state and calendar month using a quantile sketch."""
    highs = daily.filter(col("tmax").isNotNull()).select(
        "station_id", month("obs_date").alias("obs_month"), "tmax"
    )
    estimates = percentile_approx(
        "tmax", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_station_columns(highs, stations, "state")
        .groupBy("state", "obs_month")
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the stations that account for more than ``min_share`` of all rows.

    Counts are partially aggregated before the shuffle, which costs no more than a frequency sketch
    and gives exact results.
    """
    counts = readings.groupBy("station_id").agg(count("*").alias("estimated_rows"))
    with_total = counts.withColumn("total_rows", readings.select(count("*")).scalar())
    return with_total.filter(col("estimated_rows") > col("total_rows") * min_share)
