"""Monthly mean highs on a regular half-degree grid, by inverse-distance weighting.

The grid is fixed, so the few points within each station's radius are enumerated without a spatial
search. Cost scales with the number of station-months, regardless of station density.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    trunc,
    when,
)

from stationflow.functions import geo
from stationflow.operators.days import day_highs
from stationflow.operators.neighbours import select_valid_positions

_STEP_DEGREES = 0.5
_ROWS, _COLUMNS = 360, 720

# Shorter distances are clamped to this value, which caps a station's weight.
_MIN_WEIGHTING_DISTANCE_M = 1000


def interpolate_monthly_grid(
    daily: DataFrame,
    stations: DataFrame,
    max_neighbours: int = 8,
    radius_m: int = 100_000,
    min_days: int = 20,
) -> DataFrame:
    """Interpolate the mean high per grid point and month from the nearest stations with data.

    Row 0 lies at latitude -89.75 and column 0 at longitude -179.75. Points without a station
    within the radius are omitted, and distance ties go to the smaller station id.
    """
    station_months = (
        day_highs(daily)
        .groupBy("station_id", trunc("obs_date", "month").alias("month_start"))
        .agg((avg("tmax") / 10).alias("high_c"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    point_month_key = ["grid_row", "grid_col", "month_start"]
    rank = row_number().over(
        Window.partitionBy(point_month_key).orderBy("distance_m", "station_id")
    )
    weight = F.pow(greatest("distance_m", lit(_MIN_WEIGHTING_DISTANCE_M)), -2)
    return (
        station_months.join(
            _grid_points_within_radius(stations, radius_m), "station_id"
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= max_neighbours)
        .groupBy(point_month_key)
        .agg(
            count("*").cast("int").alias("station_count"),
            F.min("distance_m").alias("nearest_m"),
            (F.sum(weight * col("high_c")) / F.sum(weight)).alias("high_c"),
        )
    )


def _grid_points_within_radius(stations: DataFrame, radius_m: int) -> DataFrame:
    """Enumerate the grid points in each station's bounding box and keep those within the radius."""
    radius_rad = (radius_m + 1) / geo.EARTH_RADIUS_M
    latitude = col("latitude")
    longitude = col("longitude")
    lat_delta = math.degrees(radius_rad)
    contains_pole = F.abs(latitude) + lat_delta >= 90
    lon_delta = degrees(
        asin(least(math.sin(radius_rad) / cos(radians(latitude)), lit(1.0)))
    )
    column_indices = when(contains_pole, sequence(lit(0), lit(_COLUMNS - 1))).otherwise(
        _grid_index_range(longitude + 180, lon_delta)
    )
    return (
        select_valid_positions(stations)
        .withColumn(
            "grid_row", explode(_grid_index_range(latitude + 90, lit(lat_delta)))
        )
        .filter(col("grid_row").between(0, _ROWS - 1))
        .withColumn("grid_col", explode(column_indices))
        .withColumn("grid_col", pmod("grid_col", lit(_COLUMNS)))
        .withColumn("its_latitude", (col("grid_row") + 0.5) * _STEP_DEGREES - 90)
        .withColumn("its_longitude", (col("grid_col") + 0.5) * _STEP_DEGREES - 180)
        .withColumn(
            "distance_m",
            geo.distance_m("latitude", "longitude", "its_latitude", "its_longitude"),
        )
        .filter(col("distance_m") <= radius_m)
        .select("station_id", "grid_row", "grid_col", "distance_m")
    )


def _grid_index_range(centre_deg: Column, delta_deg: Column) -> Column:
    index_bounds = (
        floor(bound / _STEP_DEGREES).cast("int")
        for bound in (centre_deg - delta_deg, centre_deg + delta_deg)
    )
    return sequence(*index_bounds)
