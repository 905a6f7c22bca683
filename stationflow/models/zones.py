"""Climate zones: k-means clustering of stations by their monthly mean highs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    forall,
    lit,
    max_by,
    sqrt,
    transform,
    var_pop,
    when,
    zip_with,
)

from stationflow.operators.days import day_highs
from stationflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_MONTHS = range(1, 13)

# Clustering has converged once reassigning stations reduces the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class Zones:
    """Station zone assignments, and each zone's monthly mean highs in °C, keyed by zone number."""

    stations: DataFrame
    mean_profiles: dict[int, list[float]]


def build_monthly_profiles(daily: DataFrame) -> DataFrame:
    """Build each station's ``profile`` of monthly mean highs in °C, dropping incomplete ones."""
    obs_month = F.month("obs_date")
    means = (avg(when(obs_month == month, col("tmax"))) / 10 for month in _MONTHS)
    profiles = (
        day_highs(daily).groupBy("station_id").agg(array(*means).alias("profile"))
    )
    return profiles.filter(forall("profile", lambda mean: mean.isNotNull()))


def climate_zones(daily: DataFrame, zone_count: int = 5, seed: int = 1) -> Zones:
    """Cluster the stations into non-empty zones, numbered in order of their smallest station ID.

    Returns fewer than ``zone_count`` zones only if there are fewer distinct profiles. MLlib fits the
    centres, but may leave a cluster empty or stop early, so the result is checked and refined.
    """
    profiles = materialize(build_monthly_profiles(daily))
    distinct_profiles = profiles.select("profile").distinct().take(zone_count + 1)
    centres = [row.profile for row in distinct_profiles[:zone_count]]
    target_count = len(centres)
    if len(distinct_profiles) > zone_count > 1:
        features_df = profiles.select(array_to_vector(col("profile")).alias("features"))
        model = KMeans(k=zone_count, seed=seed).fit(features_df)
        centres = [centre.tolist() for centre in model.clusterCenters()]

    clusters = _summarise_clusters(profiles, centres)
    while clusters:
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < target_count:
            means.append(
                max(clusters, key=lambda cluster: cluster.worst_cost).worst_profile
            )
        new_clusters = _summarise_clusters(profiles, means)
        current_cost = sum(cluster.cost_at_mean for cluster in clusters)
        cost_reduction = current_cost - sum(
            cluster.cost_at_centre for cluster in new_clusters
        )
        if (
            len(clusters) == target_count
            and cost_reduction <= _CONVERGENCE_TOLERANCE * current_cost
        ):
            break
        centres, clusters = means, new_clusters

    clusters.sort(key=lambda cluster: cluster.first_station)
    means = [cluster.mean for cluster in clusters]
    for zone, mean in enumerate(means, start=1):
        log.info(
            "zone %d, mean highs in °C: %s",
            zone,
            " ".join(f"{high:.1f}" for high in mean),
        )
    ordered_centre_ids = lit([cluster.centre for cluster in clusters]).cast(
        "array<bigint>"
    )
    assignments = _assign_clusters(profiles, centres).withColumn(
        "zone", array_position(ordered_centre_ids, col("centre")).cast("int")
    )
    total = aggregate("profile", lit(0.0), lambda acc, high: acc + high)
    distance = sqrt(_squared_distance(element_at(_matrix_literal(means), col("zone"))))
    stations = assignments.select(
        "station_id",
        (total / 12).alias("annual_high_c"),
        "zone",
        distance.alias("distance_c"),
    )
    return Zones(stations, dict(enumerate(means, start=1)))


def _summarise_clusters(profiles: DataFrame, centres: list[list[float]]) -> list[Row]:
    """Collect one row of summary statistics for each non-empty cluster."""
    highs = [col("profile")[month - 1] for month in _MONTHS]
    return (
        _assign_clusters(profiles, centres)
        .groupBy("centre")
        .agg(
            F.min("station_id").alias("first_station"),
            array(*map(avg, highs)).alias("mean"),
            (sum(map(var_pop, highs)) * count("*")).alias("cost_at_mean"),
            F.sum("cost").alias("cost_at_centre"),
            F.max("cost").alias("worst_cost"),
            max_by("profile", "cost").alias("worst_profile"),
        )
        .collect()
    )


def _assign_clusters(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the 1-based index of the nearest ``centre`` and the squared distance to it, ``cost``."""
    with_costs = profiles.withColumn(
        "costs", transform(_matrix_literal(centres), _squared_distance)
    )
    min_cost = array_min("costs")
    return with_costs.withColumns(
        {"cost": min_cost, "centre": array_position("costs", min_cost)}
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _matrix_literal(rows: list[list[float]]) -> Column:
    return lit(rows).cast("array<array<double>>")
