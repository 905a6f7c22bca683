"""Spatial queries based on station proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import grid, neighbours
from stationflow.operators.sites import group_into_sites
from stationflow.queries.common import DAY_HIGHS_SQL, REPORTED_DAYS_SQL
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, STATIONS

# Brute-force haversine distance between every pair of stations.
_ALL_DISTANCES_SQL = """
    WITH located AS (
        SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon
        FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    )
    SELECT a.station_id, b.station_id AS neighbour_id,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
        ))))::INTEGER AS distance_m
    FROM located a JOIN located b ON a.station_id <> b.station_id
"""


def nearest_reporting_stations(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    radius_m: int = neighbours.NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Find each station's nearest neighbours that have a temperature history."""
    data = Dataset(spark, data_dir)
    stations = data.read(STATIONS)
    daily = data.read(DAILY_WEATHER)
    return neighbours.nearest_reporting_stations(stations, daily, count, radius_m)


NEAREST_REPORTING_STATIONS_SQL = f"""
    SELECT station_id,
        (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INTEGER
            AS neighbour_rank,
        neighbour_id, distance_m
    FROM ({_ALL_DISTANCES_SQL})
    WHERE distance_m <= 50000 AND neighbour_id IN (SELECT station_id FROM ({REPORTED_DAYS_SQL}))
    QUALIFY neighbour_rank <= 3
"""


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored highs that are outliers relative to nearby stations on the same day."""
    data = Dataset(spark, data_dir)
    return neighbours.neighbour_outliers(data.read(DAILY_WEATHER), data.read(STATIONS))


NEIGHBOUR_OUTLIERS_SQL = f"""
    WITH highs AS ({DAY_HIGHS_SQL}),
    chosen AS (
        SELECT * FROM ({_ALL_DISTANCES_SQL})
        WHERE distance_m <= 50000 AND neighbour_id IN (SELECT station_id FROM highs)
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) <= 5
    )
    SELECT own.station_id, own.obs_date, own.tmax, count(*)::INTEGER AS neighbour_count,
        median(theirs.tmax::DOUBLE) AS neighbour_median
    FROM highs own JOIN chosen ON chosen.station_id = own.station_id
    JOIN highs theirs ON theirs.station_id = neighbour_id AND theirs.obs_date = own.obs_date
    GROUP BY ALL HAVING neighbour_count >= 2 AND abs(own.tmax - neighbour_median) > 100
"""


def station_site_groups(
    spark: SparkSession, data_dir: str, max_distance_m: int = 200
) -> DataFrame:
    """Group stations into sites so that histories split by relocations can be combined."""
    return group_into_sites(Dataset(spark, data_dir).read(STATIONS), max_distance_m)


STATION_SITE_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT station_id, neighbour_id FROM ({_ALL_DISTANCES_SQL}) WHERE distance_m <= 200
        UNION
        SELECT a.station_id, b.station_id FROM stations a JOIN stations b USING (wmo_id)
        WHERE wmo_id <> ''
    ),
    reached AS (
        SELECT station_id AS origin, station_id FROM stations
        WHERE station_id NOT IN (SELECT station_id FROM links WHERE neighbour_id < station_id)
        UNION
        SELECT origin, neighbour_id FROM reached JOIN links USING (station_id)
    )
    SELECT *, count(*) OVER (PARTITION BY site_id) AS site_size
    FROM (SELECT station_id, min(origin) AS site_id FROM reached GROUP BY station_id)
"""


def monthly_temperature_grid(
    spark: SparkSession, data_dir: str, count: int = 8, radius_m: int = 100_000
) -> DataFrame:
    """Interpolate monthly mean highs onto a half-degree grid, for maps and areas with no station."""
    data = Dataset(spark, data_dir)
    return grid.interpolate_monthly_grid(
        data.read(DAILY_WEATHER), data.read(STATIONS), count, radius_m
    )


MONTHLY_TEMPERATURE_GRID_SQL = f"""
    WITH months AS (
        SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, avg(tmax / 10) AS c
        FROM ({DAY_HIGHS_SQL}) GROUP BY ALL HAVING count(*) >= 20
    ),
    points AS (
        SELECT r::INTEGER AS grid_row, c::INTEGER AS grid_col,
            r / 2 - 89.75 AS lat, c / 2 - 179.75 AS lon
        FROM range(360) grid_rows (r), range(720) grid_columns (c)
    ),
    distances AS (
        SELECT station_id, grid_row, grid_col,
            round(2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
                + cos(radians(lat)) * cos(radians(latitude))
                    * sin(radians(lon - longitude) / 2) ** 2
            ))))::INTEGER AS d
        FROM stations JOIN points ON lat BETWEEN latitude - 1 AND latitude + 1
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
            AND station_id IN (SELECT station_id FROM months)
    ),
    taken AS (
        SELECT *, 1 / greatest(d, 1000) ** 2 AS weight
        FROM distances JOIN months USING (station_id) WHERE d <= 100000
        QUALIFY row_number()
            OVER (PARTITION BY grid_row, grid_col, month_start ORDER BY d, station_id) <= 8
    )
    SELECT grid_row, grid_col, month_start, count(*)::INTEGER AS station_count,
        min(d) AS nearest_m, sum(weight * c) / sum(weight) AS high_c
    FROM taken GROUP BY ALL
"""
