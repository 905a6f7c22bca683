"""Distances on a spherical Earth and a spatial grid index for proximity searches.

The grid uses 3D cubic cells, so the poles and the antimeridian need no special handling.
Euclidean (chord) distance is a lower bound on great-circle distance and preserves its ordering,
so it can prune candidates before the exact great-circle distance is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_m(lat1: str, lon1: str, lat2: Column | str, lon2: Column | str) -> Column:
    """Return the haversine distance between two points given in degrees, to the nearest metre."""
    lat2, lon2 = (
        col(coord) if isinstance(coord, str) else coord for coord in (lat2, lon2)
    )
    lat_term = sin(radians(lat2 - col(lat1)) / 2)
    lon_term = sin(radians(lon2 - col(lon1)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat1)) * cos(radians(lat2)) * lon_term * lon_term
    )
    metres = asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_M)
    return floor(metres + 0.5).cast("int")


def to_cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``x``, ``y`` and ``z`` in metres."""
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {
        axis: component * EARTH_RADIUS_M for axis, component in zip(AXES, unit_vector)
    }


def grid_cell(side_m: Column) -> Column:
    """Return the key of the grid cell with side length ``side_m`` that contains the point."""
    return _build_cell_key(side_m, [floor(col(axis) / side_m) for axis in AXES])


def cells_within_radius(side_m: float, radius_m: Column | float) -> Column:
    """Return candidate cells for a radius search: at most eight if the side is twice the radius."""
    xs, ys, zs = (
        sequence(
            *(floor((col(axis) + offset) / side_m) for offset in (-radius_m, radius_m))
        )
        for axis in AXES
    )

    def build_plane_cells(x: Column) -> Column:
        cells = transform(
            ys,
            lambda y: transform(zs, lambda z: _build_cell_key(lit(side_m), [x, y, z])),
        )
        return flatten(cells)

    return flatten(transform(xs, build_plane_cells))


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group of points."""
    min_aggs = [F.min(axis).alias(f"min_{axis}") for axis in AXES]
    return min_aggs + [F.max(axis).alias(f"max_{axis}") for axis in AXES]


def min_distance_to_box_m() -> Column:
    """Return a lower bound on the Euclidean distance to any point in the bounding box."""
    return length(
        [
            greatest(-above_min, -below_max, lit(0.0))
            for above_min, below_max in _box_margins()
        ]
    )


def max_distance_to_box_m() -> Column:
    """Return an upper bound on the Euclidean distance to any point in the bounding box."""
    return length(
        [greatest(above_min, below_max) for above_min, below_max in _box_margins()]
    )


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def _build_cell_key(side_m: Column, indexes: list[Column]) -> Column:
    index_cols = (index.alias(axis) for axis, index in zip(AXES, indexes))
    return struct(*index_cols, side_m.alias("side_m"))


def _box_margins() -> list[tuple[Column, Column]]:
    """Return the signed offsets ``(point - box_min, box_max - point)`` for each axis."""
    return [
        (col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in AXES
    ]
