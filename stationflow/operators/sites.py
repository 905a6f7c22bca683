"""Group station ids into sites, linking histories split by relocation or renumbering.

Station pairs are never fully enumerated. Grid cubes are small enough that all stations in one are
linked, so each cube is represented by its leader (its smallest station id) and two cubes need only
one edge between them. Stations that share a ``wmo_id`` are linked to a single representative.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from stationflow.functions import geo
from stationflow.operators.components import connected_components
from stationflow.operators.neighbours import select_valid_positions
from stationflow.operators.skew import lookup
from stationflow.sources.scratch import materialize

_CUBES_PER_BLOCK_SIDE = 4


def group_into_sites(stations: DataFrame, max_distance_m: int = 200) -> DataFrame:
    """Return each station's ``site_id`` (the smallest station id in its site) and ``site_size``.

    Stations are linked if they share a non-empty ``wmo_id`` or are at most ``max_distance_m``
    apart. A site is a connected component of the resulting graph.
    """
    if not 10 <= max_distance_m <= 50_000:
        raise ValueError("max_distance_m must be between 10 and 50000")
    side_m = max_distance_m / math.sqrt(3)
    points = select_valid_positions(stations).withColumns(geo.to_cartesian())
    points = points.withColumn("cube", geo.grid_cell(lit(side_m)))
    leaders = points.groupBy("cube").agg(F.min("station_id").alias("leader"))
    points_with_leader = lookup(points, leaders, ["cube"]).drop("cube")
    members = materialize(
        stations.select("station_id", "wmo_id")
        .join(points_with_leader, "station_id", "left")
        .withColumn("leader", coalesce("leader", "station_id"))
    )

    distance_edges = _links_by_distance(
        members, side_m * _CUBES_PER_BLOCK_SIDE, max_distance_m
    )
    roots = connected_components(distance_edges.union(_links_by_wmo_id(members))).toDF(
        "leader", "root"
    )
    sites = lookup(
        members.select("station_id", "leader"), roots, ["leader"], "left"
    ).select("station_id", coalesce("root", "leader").alias("site_id"))
    sizes = sites.groupBy("site_id").agg(count("*").alias("site_size"))
    return lookup(sites, sizes, ["site_id"])


def _links_by_wmo_id(members: DataFrame) -> DataFrame:
    with_wmo_id = members.filter(col("wmo_id") != "").select("wmo_id", "leader")
    representatives = with_wmo_id.groupBy("wmo_id").agg(F.min("leader").alias("other"))
    return lookup(with_wmo_id, representatives, ["wmo_id"]).select("leader", "other")


def _links_by_distance(
    members: DataFrame, block_side_m: float, max_distance_m: int
) -> DataFrame:
    """Return pairs of leaders whose cubes have stations within ``max_distance_m`` of each other.

    Bounding-box checks resolve nearly all pairs. Exact distances are computed only for the rest,
    and coordinate precision limits the number of distinct locations per cube.
    """
    edge_key = ["leader", "other"]
    search_radius_m = max_distance_m + 1.0
    locations = (
        members.select("leader", "latitude", "longitude", *geo.AXES).dropna().distinct()
    )
    cubes = locations.groupBy(
        col("leader").alias("other"), geo.grid_cell(lit(block_side_m)).alias("block")
    ).agg(*geo.bounding_box())
    probes = locations.withColumn(
        "block", explode(geo.cells_within_radius(block_side_m, search_radius_m))
    )
    candidates = materialize(
        lookup(probes, cubes, ["block"])
        .filter(
            (col("leader") < col("other"))
            & (geo.min_distance_to_box_m() <= search_radius_m)
        )
        .select(
            *edge_key, "latitude", "longitude", geo.max_distance_to_box_m().alias("far")
        )
    )
    guaranteed_edges = (
        candidates.filter(col("far") <= max_distance_m).select(*edge_key).distinct()
    )
    other_locations = locations.select("leader", "latitude", "longitude").toDF(
        "other", "its_lat", "its_lon"
    )
    within_distance = (
        geo.distance_m("latitude", "longitude", "its_lat", "its_lon") <= max_distance_m
    )
    verified_edges = lookup(
        candidates.join(guaranteed_edges, edge_key, "left_anti"),
        other_locations,
        ["other"],
    ).filter(within_distance)
    return guaranteed_edges.union(verified_edges.select(*edge_key))
