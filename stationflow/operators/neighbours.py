"""Exact k-nearest-neighbour search over stations, and the quality checks built on it.

Joining each station to all stations in the surrounding grid cells is quadratic in dense areas.
Instead, overfull cells are subdivided and the search descends level by level, keeping only cells
that could contain a nearest neighbour. A cell is pruned only when enough stations are provably
closer, so results are exact and each station has few candidates regardless of density.

Each cell's stations are collected into one row to avoid generating a row per station pair. A
station's own cell is searched first, giving an initial distance bound that prunes most other cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stationflow.functions import geo
from stationflow.functions.measures import has_both_temperatures, median_of_sorted
from stationflow.operators.days import aggregate_day_blocks, explode_day_blocks
from stationflow.operators.skew import balanced_join, lookup, repartition_across_cores
from stationflow.sources.scratch import materialize
from stationflow.tables import STATION_DAY_KEY

NEIGHBOUR_RADIUS_M = 50_000

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CELL_CAPACITY = 256
_SPLITS_PER_SIDE = 4
_MAX_LEVELS = 8

# Distances that round to the same metre are ties, so distance bounds need this margin.
_DISTANCE_TOLERANCE_M = 2.0


def select_valid_positions(stations: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id and coordinates (as doubles) of stations with valid coordinates."""
    latitude = col("latitude").cast("double")
    longitude = when(F.abs(latitude) == 90, 0.0).otherwise(
        col("longitude").cast("double")
    )
    coordinates = latitude.alias("latitude"), longitude.alias("longitude")
    return stations.filter(geo.has_valid_coordinates()).select(
        "station_id", *coordinates, *extra_columns
    )


def nearest_stations(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    group_columns: Sequence[str] = (),
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Find up to ``k`` nearest targets within the radius of each origin, excluding itself.

    Returns ``station_id`` and ``neighbours``, a non-empty array of ``distance_m`` and
    ``neighbour_id`` structs, nearest first. Ties are broken by the smaller id.

    Args:
        group_columns: Columns, such as a period, that must match between origin and target. They
            are included in the output.
        persist: Function that materializes the intermediate tables the result depends on.
    """
    location_key = [*group_columns, *_COORDINATE_COLUMNS]
    cell_key = [*group_columns, "cell"]
    # Search per location, not per station. Fetch one extra candidate, as one may be the origin.
    # Ties are broken by id, so only the first k + 1 co-located targets can ever be selected.
    candidate_count = k + 1
    search_radius_m = radius_m + _DISTANCE_TOLERANCE_M
    root_side_m = 2 * search_radius_m
    origin_points = select_valid_positions(origins, *group_columns)
    candidates = _top_n_per_location(
        location_key,
        select_valid_positions(targets, *group_columns),
        candidate_count,
        "station_id",
    )
    target_points = persist(candidates).withColumns(geo.to_cartesian())
    overfull_by_level = _find_overfull_cells(
        target_points, root_side_m, cell_key, persist
    )
    target_list = collect_list(
        struct("station_id", *_COORDINATE_COLUMNS, *geo.AXES)
    ).alias("targets")
    cells = persist(
        _place(target_points, overfull_by_level, root_side_m, cell_key)
        .groupBy(*cell_key, "depth")
        .agg(target_list)
    )

    def get_cell_at_level(level: int) -> Column:
        return _cell(root_side_m, least(lit(level), col("depth")))

    def join_targets(probes: DataFrame, how: str) -> DataFrame:
        persisted = persist(probes.drop(*geo.AXES, "depth"))
        return balanced_join(
            persisted, cells, cell_key, how, _COORDINATE_COLUMNS
        ).withColumns(geo.to_cartesian())

    locations = (
        origin_points.select(location_key).distinct().withColumns(geo.to_cartesian())
    )
    same_cell_targets = join_targets(
        _place(locations, overfull_by_level, root_side_m, cell_key), "left"
    )
    initial_bound_m = (
        get(sort_array(transform("targets", _chord_distance_m)), candidate_count - 1)
        + _DISTANCE_TOLERANCE_M
    )
    bounds = same_cell_targets.select(
        *location_key, least(initial_bound_m, lit(search_radius_m)).alias("bound")
    )

    nearby_cells = explode(geo.cells_within_radius(root_side_m, col("bound")))
    frontier = (
        repartition_across_cores(bounds, *location_key)
        .withColumns(geo.to_cartesian())
        .withColumn("cell", nearby_cells)
    )
    members = cells.select(*group_columns, "depth", inline("targets"))
    for level in range(len(overfull_by_level)):
        subcell_key = [
            *group_columns,
            get_cell_at_level(level).alias("cell"),
            get_cell_at_level(level + 1).alias("part"),
        ]
        boxes = members.groupBy(subcell_key).agg(
            count("*").alias("members"), *geo.bounding_box()
        )
        expanded = lookup(
            frontier, persist(boxes), cell_key, salt_by=_COORDINATE_COLUMNS
        )
        frontier = _prune_boxes(expanded, location_key, candidate_count)

    non_empty_matches = F.filter(
        array(_closest_targets(candidate_count, radius_m)),
        lambda matches: size(matches) > 0,
    )
    cell_matches = join_targets(frontier, "inner").select(
        *location_key, explode(non_empty_matches).alias("found")
    )
    top_matches = F.slice(
        sort_array(flatten(collect_list("found"))), 1, candidate_count
    ).alias("found")
    nearest = (
        cell_matches.repartition(*location_key).groupBy(location_key).agg(top_matches)
    )
    neighbours = F.filter(
        "found", lambda candidate: candidate["neighbour_id"] != col("station_id")
    )
    return (
        balanced_join(origin_points, nearest, location_key)
        .select(
            "station_id", *group_columns, F.slice(neighbours, 1, k).alias("neighbours")
        )
        .filter(size("neighbours") > 0)
    )


def nearest_reporting_stations(
    stations: DataFrame,
    daily: DataFrame,
    k: int = 3,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Rank each station's nearest neighbours with temperature history, for use as substitutes."""
    reporting = filter_stations_with_rows(
        stations, daily.filter(has_both_temperatures())
    )
    nearest = nearest_stations(stations, reporting, k, radius_m)
    ranked = nearest.select(
        "station_id", posexplode("neighbours").alias("pos", "neighbour")
    )
    rank = (col("pos") + 1).alias("neighbour_rank")
    return ranked.select(
        "station_id", rank, "neighbour.neighbour_id", "neighbour.distance_m"
    )


def neighbour_outliers(
    daily: DataFrame,
    stations: DataFrame,
    k: int = 5,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    min_neighbours: int = 2,
    tolerance: int = 100,
) -> DataFrame:
    """Find highs that differ from their neighbours' same-day median by more than ``tolerance``.

    ``tolerance`` is in tenths of a degree Celsius. The daily table has no quality flags, so this
    check is how bad stored values are detected. Neighbours are chosen per station, not per date.
    """
    with_tmax = daily.filter(col("tmax").isNotNull())
    blocks = materialize(aggregate_day_blocks(with_tmax, {"tmax": ("max", "tmax")}))
    reporting = filter_stations_with_rows(stations, blocks)
    nearest = nearest_stations(reporting, reporting, k, radius_m)
    neighbour_ids = materialize(
        nearest.select("station_id", col("neighbours.neighbour_id").alias("ids"))
    )

    # Join neighbours' highs per block of days rather than per day.
    station_pairs = lookup(blocks, neighbour_ids, ["station_id"]).withColumn(
        "neighbour_id", explode("ids")
    )
    neighbour_blocks = blocks.selectExpr(
        "block", "station_id AS neighbour_id", "tmax AS their_tmax"
    )
    grouped = (
        station_pairs.join(neighbour_blocks, ["block", "neighbour_id"])
        .groupBy("block", "station_id", "days", "tmax")
        .agg(collect_list("their_tmax").alias("around"))
    )
    neighbour_highs = [get("around", index)[col("slot")] for index in range(k)]
    station_days = explode_day_blocks(grouped).select(
        *STATION_DAY_KEY,
        col("tmax")[col("slot")].alias("tmax"),
        sum(high.isNotNull().cast("int") for high in neighbour_highs).alias(
            "neighbour_count"
        ),
        sort_array(array(*neighbour_highs), asc=False).alias("nulls_last"),
    )
    median = median_of_sorted(col("nulls_last"), col("neighbour_count"))
    exceeds_tolerance = F.abs(col("tmax") - median) > tolerance
    outliers = station_days.filter(
        (col("neighbour_count") >= min_neighbours) & exceeds_tolerance
    )
    return outliers.withColumn("neighbour_median", median).drop("nulls_last")


def filter_stations_with_rows(stations: DataFrame, df: DataFrame) -> DataFrame:
    """Filter the catalogue to stations that appear in ``df``."""
    return stations.join(df.select("station_id").distinct(), "station_id", "left_semi")


def _top_n_per_location(
    location_key: Sequence[str], df: DataFrame, n: int, *order_by: str
) -> DataFrame:
    """Keep the first ``n`` rows per location. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*location_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n).drop("rank")


def _cell(root_side_m: float, level: Column) -> Column:
    return geo.grid_cell(root_side_m / F.pow(lit(_SPLITS_PER_SIDE), level))


def _find_overfull_cells(
    points: DataFrame, root_side_m: float, cell_key: Sequence[str], persist: Callable
) -> list[DataFrame]:
    """Return the over-capacity cells to subdivide, as one DataFrame per level that has any."""
    overfull_by_level = []
    for level in range(_MAX_LEVELS):
        points = points.withColumn("cell", _cell(root_side_m, lit(level)))
        overfull_cells = persist(
            points.groupBy(*cell_key).count().filter(col("count") > _CELL_CAPACITY)
        )
        if overfull_cells.isEmpty():
            break
        overfull_by_level.append(overfull_cells)
        points = lookup(
            points, overfull_cells, cell_key, "left_semi", _COORDINATE_COLUMNS
        )
    return overfull_by_level


def _place(
    points: DataFrame,
    overfull_by_level: Sequence[DataFrame],
    root_side_m: float,
    cell_key: Sequence[str],
) -> DataFrame:
    """Assign each point to its leaf ``cell`` and add that cell's ``depth``."""
    current_cell = _cell(root_side_m, col("depth"))
    next_depth = col("depth") + col("count").isNotNull().cast("int")
    assigned = points.withColumn("depth", lit(0)).withColumn("cell", current_cell)
    for overfull_cells in overfull_by_level:
        joined = lookup(assigned, overfull_cells, cell_key, "left", _COORDINATE_COLUMNS)
        assigned = (
            joined.withColumn("depth", next_depth)
            .withColumn("cell", current_cell)
            .drop("count")
        )
    return assigned


def _chord_distance_m(target: Column) -> Column:
    return geo.length([col(axis) - target[axis] for axis in geo.AXES])


def _closest_targets(candidate_count: int, radius_m: int) -> Column:
    """Return the cell's ``targets`` nearest to the origin, within its ``bound`` and the radius."""

    def to_neighbour(target: Column) -> Column:
        distance_m = geo.distance_m(
            *_COORDINATE_COLUMNS, target["latitude"], target["longitude"]
        )
        return struct(
            distance_m.alias("distance_m"), target["station_id"].alias("neighbour_id")
        )

    within_bound = F.filter(
        "targets", lambda target: _chord_distance_m(target) <= col("bound")
    )
    within_radius = F.filter(
        transform(within_bound, to_neighbour),
        lambda neighbour: neighbour["distance_m"] <= radius_m,
    )
    return F.slice(sort_array(within_radius), 1, candidate_count)


def _prune_boxes(
    boxes: DataFrame, location_key: Sequence[str], candidate_count: int
) -> DataFrame:
    """Tighten each location's neighbour distance ``bound`` and prune bounding boxes beyond it."""
    distance_window = Window.partitionBy(*location_key).orderBy("far")
    candidate_bound_m = when(
        F.sum("members").over(distance_window) >= candidate_count,
        col("far") + _DISTANCE_TOLERANCE_M,
    )
    tightest_bound_m = F.min("enough").over(Window.partitionBy(*location_key))
    within_bound = col("near") <= col("bound")
    return (
        boxes.withColumns(
            {"near": geo.min_distance_to_box_m(), "far": geo.max_distance_to_box_m()}
        )
        .filter(within_bound)
        .withColumn("enough", candidate_bound_m)
        .withColumn("bound", least(tightest_bound_m, col("bound")))
        .filter(within_bound)
        .select(*location_key, *geo.AXES, "bound", col("part").alias("cell"))
    )
