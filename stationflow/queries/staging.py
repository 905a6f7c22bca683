"""Data quality queries on the staging table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import sketches, staging
from stationflow.operators.constraints import filter_unknown_stations
from stationflow.queries.common import STATIONS_AS_DOUBLES_SQL, decimals_as_doubles
from stationflow.queries.defaults import ANCHOR_STATION
from stationflow.sources.dataset import Dataset
from stationflow.tables import ELEMENT_CODES, STAGED_READINGS, STATIONS

_FIRST_FLAG_CODES_SQL = """
    SELECT * FROM flag_codes QUALIFY flag_id = min(flag_id) OVER (PARTITION BY flag_kind, flag)
"""


def measurement_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings that have a measurement flag."""
    return staging.flagged(Dataset(spark, data_dir).read(STAGED_READINGS), "mflag")


MEASUREMENT_FLAGGED_SQL = "SELECT * FROM staged_readings WHERE mflag IS NOT NULL"


def quality_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings that have a quality flag, with flag and element descriptions."""
    data = Dataset(spark, data_dir)
    element_codes = data.read(ELEMENT_CODES)
    return staging.explain_quality_flags(
        data.read(STAGED_READINGS), data.flag_codes(), element_codes
    )


QUALITY_FLAGGED_SQL = f"""
    SELECT r.*, f.description AS qflag_description,
        (SELECT description FROM element_codes WHERE name = r.element ORDER BY element_id LIMIT 1)
            AS element_description
    FROM staged_readings r
    LEFT JOIN ({_FIRST_FLAG_CODES_SQL}) f ON f.flag_kind = 'qflag' AND f.flag = r.qflag
    WHERE r.qflag IS NOT NULL
"""


def flags_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged readings per flag, marking flags that are missing from the lookup tables."""
    data = Dataset(spark, data_dir)
    return staging.flags_in_use(data.read(STAGED_READINGS), data.flag_codes())


FLAGS_IN_USE_SQL = f"""
    SELECT flag_kind, flag, count(*) AS reading_count, flag_id IS NOT NULL AS known, description
    FROM (UNPIVOT staged_readings ON mflag, qflag, sflag INTO NAME flag_kind VALUE flag)
    LEFT JOIN ({_FIRST_FLAG_CODES_SQL}) USING (flag_kind, flag)
    GROUP BY ALL
"""


def incomplete_station_days(
    spark: SparkSession, data_dir: str, expected: int = 4
) -> DataFrame:
    """Return staged station-days with fewer rows than expected."""
    return staging.incomplete_station_days(
        Dataset(spark, data_dir).read(STAGED_READINGS), expected
    )


INCOMPLETE_STATION_DAYS_SQL = """
    SELECT station_id, obs_date, count(*) AS row_count
    FROM staged_readings GROUP BY ALL HAVING row_count < 4
"""


def rows_missing_element(
    spark: SparkSession, data_dir: str, element: str = "TMIN"
) -> DataFrame:
    """Return the station and date of each staged row whose station-day is missing ``element``."""
    return staging.rows_missing_element(
        Dataset(spark, data_dir).read(STAGED_READINGS), element
    )


ROWS_MISSING_ELEMENT_SQL = """
    SELECT station_id, obs_date FROM staged_readings
    QUALIFY NOT bool_or(element = 'TMIN') OVER (PARTITION BY station_id, obs_date)
"""


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings that can't be merged because their station is not in the catalogue."""
    data = Dataset(spark, data_dir)
    return filter_unknown_stations(data.read(STAGED_READINGS), data.read(STATIONS))


ORPHAN_OBSERVATIONS_SQL = (
    "SELECT * FROM staged_readings ANTI JOIN stations USING (station_id)"
)


def station_day_detail(
    spark: SparkSession,
    data_dir: str,
    station_id: str = ANCHOR_STATION,
    day: date = date(2010, 1, 24),
) -> DataFrame:
    """Return one station-day's staged readings joined with station metadata, for spot checks."""
    data = Dataset(spark, data_dir)
    stations = decimals_as_doubles(data.read(STATIONS))
    return staging.station_day_detail(
        data.read(STAGED_READINGS), stations, station_id, day
    )


STATION_DAY_DETAIL_SQL = f"""
    SELECT * FROM staged_readings JOIN ({STATIONS_AS_DOUBLES_SQL}) USING (station_id)
    WHERE station_id = 'USC90000001' AND obs_date = DATE '2010-01-24'
"""


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality check failures, superseded readings and corrections per data source."""
    data = Dataset(spark, data_dir)
    return staging.source_scorecard(data.read(STAGED_READINGS), data.flag_codes())


SOURCE_QUALITY_SCORECARD_SQL = f"""
    WITH compared AS (
        SELECT *, row_number() OVER last_first > 1 AS superseded,
            value IS DISTINCT FROM first_value(value) OVER last_first AS corrected
        FROM staged_readings
        WINDOW last_first AS (
            PARTITION BY station_id, obs_date, obs_minute, element ORDER BY seq DESC
        )
    )
    SELECT sflag, description, count(*) AS reading_count,
        count(DISTINCT station_id) AS station_count, count(nullif(qflag, '')) AS failed_count,
        count(*) FILTER (superseded) AS superseded_count,
        count(*) FILTER (corrected) AS corrected_count
    FROM compared LEFT JOIN ({_FIRST_FLAG_CODES_SQL}) ON flag_kind = 'sflag' AND flag = sflag
    GROUP BY ALL
"""


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: stations whose estimated share of staged rows exceeds ``min_share``."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).read(STAGED_READINGS), min_share
    )


APPROX_HEAVY_SENDERS_SQL = """
    SELECT station_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM staged_readings GROUP BY station_id QUALIFY estimated_rows * 100 > total_rows
"""
