"""Queries on the station catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import catalogue
from stationflow.operators.constraints import STATION_CONSTRAINTS, find_violations
from stationflow.plans import catalogue as catalogue_jobs
from stationflow.queries.common import STATIONS_AS_DOUBLES_SQL, decimals_as_doubles
from stationflow.queries.defaults import HOME_STATES, STATE
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, STATION_FEED, STATIONS


def stations_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a null or empty state."""
    return catalogue.filter_missing_state(_stations(Dataset(spark, data_dir)))


STATIONS_MISSING_STATE_SQL = f"{STATIONS_AS_DOUBLES_SQL} WHERE coalesce(state, '') = ''"


def stations_outside_states(
    spark: SparkSession, data_dir: str, states: Sequence[str] = HOME_STATES
) -> DataFrame:
    """Return stations whose state is not in ``states``."""
    return catalogue.filter_outside_states(_stations(Dataset(spark, data_dir)), states)


STATIONS_OUTSIDE_STATES_SQL = (
    f"{STATIONS_AS_DOUBLES_SQL} WHERE state NOT IN {HOME_STATES}"
)


def stations_by_id_prefix(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = (STATE,),
    prefix: str = "USW",
) -> DataFrame:
    """Return stations in ``states`` whose ID starts with a network prefix, ordered by name."""
    return catalogue.filter_by_id_prefix(
        _stations(Dataset(spark, data_dir)), states, prefix
    )


STATIONS_BY_ID_PREFIX_SQL = f"""
    {STATIONS_AS_DOUBLES_SQL} WHERE state = 'CO' AND starts_with(station_id, 'USW')
"""


def stations_by_name_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "dia"
) -> DataFrame:
    """Return stations whose name starts with ``prefix`` (case-insensitive)."""
    return catalogue.filter_by_name_prefix(_stations(Dataset(spark, data_dir)), prefix)


STATIONS_BY_NAME_PREFIX_SQL = (
    f"{STATIONS_AS_DOUBLES_SQL} WHERE starts_with(lower(name), 'dia')"
)


def stations_in_list(
    spark: SparkSession, data_dir: str, list_name: str = "historic", state: str = STATE
) -> DataFrame:
    """Return the stations in a named list, filtered to one state."""
    data = Dataset(spark, data_dir)
    return catalogue.filter_by_id_list(
        _stations(data), data.station_list(list_name), state
    )


STATIONS_IN_LIST_SQL = f"""
    {STATIONS_AS_DOUBLES_SQL} WHERE state = 'CO'
        AND station_id IN (SELECT station_id FROM station_lists WHERE list_name = 'historic')
"""


def enable_stations(
    spark: SparkSession, data_dir: str, list_name: str = "enable"
) -> DataFrame:
    """Enable the stations in a named list, and return the updated catalogue."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(STATIONS)
    catalogue_jobs.enable_stations(store, data.station_list(list_name))
    return decimals_as_doubles(store.read(STATIONS))


ENABLE_STATIONS_SQL = f"""
    WITH listed AS (SELECT station_id FROM station_lists WHERE list_name = 'enable')
    SELECT * REPLACE (if(station_id IN (FROM listed), true, enabled) AS enabled)
    FROM ({STATIONS_AS_DOUBLES_SQL})
"""


def station_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, length, overflow and unique key violations in the station feed."""
    feed = Dataset(spark, data_dir).read(STATION_FEED)
    return find_violations(feed, STATION_CONSTRAINTS, "feed_id")


STATION_FEED_VIOLATIONS_SQL = """
    WITH rules AS (
        SELECT feed_id, unnest([
            ('station_id', 'not_null', station_id IS NULL),
            ('station_id', 'duplicate_key', copies > 1),
            ('station_id', 'too_long', length(station_id) > 11),
            ('state', 'too_long', length(state) > 2),
            ('name', 'too_long', length(name) > 30),
            ('gsn_flag', 'too_long', length(gsn_flag) > 3),
            ('hcn_crn_flag', 'too_long', length(hcn_crn_flag) > 3),
            ('wmo_id', 'too_long', length(wmo_id) > 5),
            ('latitude', 'overflow', abs(latitude) >= 1000),
            ('longitude', 'overflow', abs(longitude) >= 1000),
            ('elevation', 'overflow', abs(elevation) >= 10000)
        ]) AS test
        FROM (
            SELECT *, count(station_id) OVER (PARTITION BY station_id) AS copies FROM station_feed
        )
    )
    SELECT feed_id, test[1] AS column_name, test[2] AS rule FROM rules WHERE test[3]
"""


def load_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid incoming station records, and return the resulting catalogue."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(STATIONS)
    catalogue_jobs.load_station_feed(store, data.read(STATION_FEED))
    return decimals_as_doubles(store.read(STATIONS))


LOAD_STATION_CATALOGUE_SQL = f"""
    WITH winners AS (
        SELECT * FROM station_feed
        WHERE feed_id NOT IN (
            SELECT feed_id FROM ({STATION_FEED_VIOLATIONS_SQL}) WHERE rule <> 'duplicate_key'
        )
        QUALIFY feed_id = max(feed_id) OVER (PARTITION BY station_id)
    )
    {STATIONS_AS_DOUBLES_SQL} WHERE station_id NOT IN (SELECT station_id FROM winners)
    UNION ALL
    SELECT w.* EXCLUDE (feed_id), if(s.station_id IS NULL, false, s.enabled)
    FROM winners w LEFT JOIN stations s ON s.station_id = w.station_id
"""


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's period of record and day count per measure, for station selection."""
    data = Dataset(spark, data_dir)
    return catalogue.build_inventory(data.read(STATIONS), data.read(DAILY_WEATHER))


STATION_INVENTORY_SQL = """
    SELECT station_id, name, state, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(DISTINCT obs_date) AS day_count,
        count(DISTINCT obs_date) FILTER (tmax IS NOT NULL) AS tmax_days,
        count(DISTINCT obs_date) FILTER (tmin IS NOT NULL) AS tmin_days,
        count(DISTINCT obs_date) FILTER (prcp IS NOT NULL) AS prcp_days,
        count(DISTINCT obs_date) FILTER (snow IS NOT NULL) AS snow_days
    FROM stations LEFT JOIN daily_weather USING (station_id) GROUP BY ALL
"""


def _stations(data: Dataset) -> DataFrame:
    return decimals_as_doubles(data.read(STATIONS))
