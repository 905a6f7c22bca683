"""Coverage and data quality queries for the daily table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.operators import coverage, sketches
from stationflow.queries.common import REPORTED_DAYS_SQL
from stationflow.queries.defaults import ANCHOR_STATION, COLLECT_LIST, RUN_DATE
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, STAGED_READINGS


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct date count and date range of the staging and daily tables."""
    dataset = Dataset(spark, data_dir)
    staged_coverage, daily_coverage = (
        coverage.date_coverage(dataset.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (STAGED_READINGS, DAILY_WEATHER)
    )
    return staged_coverage.union(daily_coverage)


TABLE_COVERAGE_SQL = """
    SELECT 'staged_readings' AS table_name, count(*) AS row_count,
        count(DISTINCT obs_date) AS date_count, min(obs_date) AS first_date,
        max(obs_date) AS last_date
    FROM staged_readings
    UNION ALL
    SELECT 'daily_weather', count(*), count(DISTINCT obs_date), min(obs_date), max(obs_date)
    FROM daily_weather
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur more than once in the daily table."""
    return coverage.duplicate_keys(Dataset(spark, data_dir).read(DAILY_WEATHER))


DUPLICATE_KEYS_SQL = """
    SELECT station_id, obs_date, obs_minute, count(*) AS row_count
    FROM daily_weather GROUP BY ALL HAVING row_count > 1
"""


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the daily table by year."""
    return coverage.rows_per_year(Dataset(spark, data_dir).read(DAILY_WEATHER))


ROWS_PER_YEAR_SQL = """
    SELECT year(obs_date)::INTEGER AS obs_year, count(*) AS row_count
    FROM daily_weather GROUP BY ALL
"""


def irregular_station_years(
    spark: SparkSession, data_dir: str, expected: int = 365
) -> DataFrame:
    """Find station-years where the count of rows with both temperatures is not ``expected``."""
    return coverage.irregular_station_years(
        Dataset(spark, data_dir).read(DAILY_WEATHER), expected
    )


IRREGULAR_STATION_YEARS_SQL = """
    SELECT station_id, year(obs_date)::INTEGER AS obs_year, count(tmax::BIGINT + tmin) AS row_count
    FROM daily_weather GROUP BY ALL HAVING row_count NOT IN (0, 365)
"""


def station_year(
    spark: SparkSession,
    data_dir: str,
    station_id: str = ANCHOR_STATION,
    year: int = 2000,
) -> DataFrame:
    """Return one station-year's rows with both temperatures, ordered by date, for spot checks."""
    return coverage.station_year(
        Dataset(spark, data_dir).read(DAILY_WEATHER, [year]), station_id, year
    )


STATION_YEAR_SQL = """
    SELECT * FROM daily_weather
    WHERE station_id = 'USC90000001' AND year(obs_date) = 2000 AND tmax::BIGINT + tmin IS NOT NULL
"""


def year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing years, per station and for the daily table as a whole."""
    return coverage.year_gaps(Dataset(spark, data_dir).read(DAILY_WEATHER))


YEAR_GAPS_SQL = """
    WITH years AS (
        SELECT 'station' AS scope, station_id, year(obs_date)::INTEGER AS obs_year
        FROM daily_weather
        UNION SELECT 'table', NULL, year(obs_date)::INTEGER FROM daily_weather
    )
    SELECT scope, station_id, obs_year + 1 AS first_missing_year,
        lead(obs_year) OVER (PARTITION BY station_id ORDER BY obs_year) - 1 AS last_missing_year,
        last_missing_year - obs_year AS missing_years
    FROM years QUALIFY missing_years > 0
"""


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from each station's temperature report, for backfilling."""
    return coverage.missing_day_runs(Dataset(spark, data_dir).read(DAILY_WEATHER))


MISSING_DAY_RUNS_SQL = f"""
    SELECT station_id, obs_date + 1 AS gap_start,
        lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap_end,
        (gap_end - obs_date)::INTEGER AS gap_days
    FROM ({REPORTED_DAYS_SQL}) QUALIFY gap_days > 0
"""


def split_temperature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days excluded from reports because the high and low are in different rows."""
    return coverage.split_temperature_days(Dataset(spark, data_dir).read(DAILY_WEATHER))


SPLIT_TEMPERATURE_DAYS_SQL = f"""
    SELECT station_id, obs_date, count(*) AS row_count, max(tmax) AS tmax, min(tmin) AS tmin
    FROM daily_weather ANTI JOIN ({REPORTED_DAYS_SQL}) USING (station_id, obs_date)
    GROUP BY ALL HAVING count(daily_weather.tmax) > 0 AND count(daily_weather.tmin) > 0
"""


def inconsistent_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rows that fail a plausibility check (e.g. low above high), with the reason."""
    return coverage.find_inconsistent_rows(Dataset(spark, data_dir).read(DAILY_WEATHER))


INCONSISTENT_DAILY_ROWS_SQL = """
    WITH tested AS (
        SELECT * EXCLUDE (created_at, modified_at), unnest([
            if(tmin > tmax, 'low_above_high', NULL),
            if(tmax < -900 OR tmax > 600, 'impossible_high', NULL),
            if(tmin < -900 OR tmin > 600, 'impossible_low', NULL),
            if(prcp < 0, 'negative_precipitation', NULL),
            if(snow < 0, 'negative_snow', NULL),
            if(prcp > 19000, 'impossible_precipitation', NULL),
            if(snow > 2600, 'impossible_snow', NULL),
            if(snow > 0 AND tmin >= 70, 'snow_in_warmth', NULL)
        ]) AS problem
        FROM daily_weather
    )
    SELECT * FROM tested WHERE problem IS NOT NULL
"""


def silent_stations(
    spark: SparkSession,
    data_dir: str,
    collect: str = COLLECT_LIST,
    max_days: int = 30,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find stations in the ``collect`` list that have stopped reporting or never reported."""
    dataset = Dataset(spark, data_dir)
    allowlist = dataset.station_list(collect)
    return coverage.silent_stations(
        allowlist,
        dataset.read(DAILY_WEATHER),
        dataset.read(STAGED_READINGS),
        run_date,
        max_days,
    )


SILENT_STATIONS_SQL = """
    SELECT station_id, max(obs_date) AS last_date,
        (DATE '2012-01-24' - last_date)::INTEGER AS silent_days
    FROM station_lists
    LEFT JOIN (FROM daily_weather UNION ALL BY NAME FROM staged_readings) USING (station_id)
    WHERE list_name = 'collect' AND station_id IS NOT NULL
    GROUP BY station_id HAVING coalesce(silent_days > 30, true)
"""


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stations, dates and station-days, per year and overall."""
    return sketches.estimate_coverage_counts(
        Dataset(spark, data_dir).read(DAILY_WEATHER)
    )


EXACT_COVERAGE_COUNTS_SQL = """
    SELECT year(obs_date) AS obs_year, count(*) AS row_count,
        count(DISTINCT station_id) AS station_count, count(DISTINCT obs_date) AS date_count,
        count(DISTINCT (station_id, obs_date)) AS station_day_count
    FROM daily_weather GROUP BY ROLLUP (obs_year) ORDER BY obs_year NULLS FIRST
"""
