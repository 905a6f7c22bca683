"""Test neighbour search and site grouping against brute force on dense, tied and polar stations."""

from __future__ import annotations

import shutil
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stationflow.functions.geo import EARTH_RADIUS_M
from stationflow.operators.components import connected_components
from stationflow.operators.neighbours import nearest_stations
from stationflow.queries import spatial
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import materialize
from stationflow.tables import DAILY_WEATHER, STATIONS
from tests.build import DEFAULT_DATE, collect_sorted_rows, write_snapshot
from tests.compare import assert_matches_sql
from tests.costs import count_shuffled_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = Random(5)

    def sample_coords(count: int, *centre: float, degrees: float = 0.02) -> list[tuple]:
        return [
            tuple(coord + rng.uniform(-degrees, degrees) for coord in centre)
            for _ in range(count)
        ]

    coords = [(39.7, -105.0)] * 150
    for degrees in (0.0005, 0.02, 0.3, 1.5):
        coords += sample_coords(300, 39.7, -105.0, degrees=degrees)
    coords += [
        (lat, (lon + 180) % 360 - 180) for lat, lon in sample_coords(150, -17.0, 180.0)
    ]
    coords += [
        (min(lat, 90.0), rng.uniform(-180, 180)) for lat, _ in sample_coords(150, 90, 0)
    ]
    coords += [(0.0, step * 0.0018) for step in range(60)]
    coords += [(1.0, step * 0.0019) for step in range(9)]
    coords += [(None, 0.0), (0.0, None), (90.0001, 0.0), (0.0, 180.0001), (0.0, 360.0)]
    rng.shuffle(coords)

    stations = [
        {
            "station_id": f"S{index:04d}",
            "latitude": latitude,
            "longitude": longitude,
            "wmo_id": rng.choice([None] * 20 + ["", str(rng.randrange(40))]),
        }
        for index, (latitude, longitude) in enumerate(coords)
    ]
    daily = [
        {
            "station_id": station["station_id"],
            "obs_date": DEFAULT_DATE,
            "tmax": rng.randrange(300),
            "tmin": 0,
        }
        for station in rng.sample(stations, len(stations) * 2 // 3)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_snapshot(data_dir, [(STATIONS, stations), (DAILY_WEATHER, daily)])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (spatial.nearest_reporting_stations, spatial.NEAREST_REPORTING_STATIONS_SQL),
        (spatial.neighbour_outliers, spatial.NEIGHBOUR_OUTLIERS_SQL),
    ],
    ids=["nearest", "outliers"],
)
def test_neighbour_queries_match_sql_on_dense_clusters(spark, crowded_dir, query, sql):
    assert assert_matches_sql(query(spark, crowded_dir), sql, crowded_dir) > 100


def test_nearest_stations_is_exact_with_bounded_shuffle_on_dense_network(
    spark, configure
):
    """Use synthetic stations in two periods, too many to broadcast and densest at the centre."""
    configure("spark.sql.autoBroadcastJoinThreshold", "32k")
    rng = np.random.default_rng(3)
    num_stations = 4000
    shuffle_counts = []
    offsets = rng.normal(size=(2, num_stations)) * rng.choice(
        [0.05, 0.5, 5], num_stations
    )
    coords = (offsets + [[40], [-105]]).round(4)
    rows = [(index, index % 2, *point) for index, point in enumerate(coords.T.tolist())]
    ddl = "station_id int, period int, latitude double, longitude double"
    stations = materialize(create_literal_df(spark, rows, ddl))

    def record_shuffle_and_materialize(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    nearest = nearest_stations(
        stations, stations, 8, 500_000, ["period"], record_shuffle_and_materialize
    )
    neighbours_by_station = dict(
        collect_sorted_rows(
            record_shuffle_and_materialize(nearest), "station_id", "neighbours"
        )
    )

    lat, lon = np.radians(coords)
    for station_id in range(num_stations):
        sin_half_dlat = np.sin((lat - lat[station_id]) / 2)
        sin_half_dlon = np.sin((lon - lon[station_id]) / 2)
        angle = 2 * np.arcsin(
            np.sqrt(
                sin_half_dlat**2
                + np.cos(lat[station_id]) * np.cos(lat) * sin_half_dlon**2
            )
        )
        distances_m = np.floor(angle * EARTH_RADIUS_M + 0.5)
        order = np.argsort(distances_m, kind="stable")
        expected_ids = order[
            (order != station_id)
            & (order % 2 == station_id % 2)
            & (distances_m[order] <= 500_000)
        ][:8]
        assert [
            tuple(neighbour) for neighbour in neighbours_by_station.get(station_id, [])
        ] == list(zip(distances_m[expected_ids], expected_ids))
    assert sum(shuffle_counts) < 15 * num_stations


def test_grid_matches_sql_near_dense_clusters_pole_and_antimeridian(
    spark, crowded_dir, tmp_path
):
    daily = spark.read.parquet(f"{crowded_dir}/{DAILY_WEATHER.name}.parquet").filter(
        "daily_id % 4 = 0"
    )
    january_dates = expr(
        "explode(sequence(DATE '2010-01-01', DATE '2010-01-19' + int(daily_id % 5)))"
    )
    daily.withColumn("obs_date", january_dates).write.parquet(
        f"{tmp_path}/{DAILY_WEATHER.name}.parquet"
    )
    shutil.copy(f"{crowded_dir}/{STATIONS.name}.parquet", tmp_path)
    grid = spatial.monthly_temperature_grid(spark, str(tmp_path))
    assert (
        assert_matches_sql(grid, spatial.MONTHLY_TEMPERATURE_GRID_SQL, tmp_path) > 1400
    )


def test_site_groups_match_sql_on_dense_clusters(spark, crowded_dir):
    sites = spatial.station_site_groups(spark, crowded_dir)
    assert_matches_sql(sites, spatial.STATION_SITE_GROUPS_SQL, crowded_dir)
    assert len(set(collect_sorted_rows(sites, "site_size"))) > 5


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = Random(1).sample(range(2000), 2000)
    star = [(9000, leaf) for leaf in range(5000, 6000)]
    self_loops = [(7, 7), (3000, 3000)]
    edges = create_literal_df(
        spark, [*pairwise(chain), *star, *star, *self_loops], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 2000)]
    expected += [(node, 5000) for node in (*range(5001, 6000), 9000)]
    assert collect_sorted_rows(connected_components(edges)) == expected
