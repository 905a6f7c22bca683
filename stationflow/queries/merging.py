"""Queries for merging staged readings into the daily table and for store maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from stationflow.operators import merge, reports
from stationflow.operators.constraints import filter_known_stations
from stationflow.operators.coverage import run_health_checks
from stationflow.plans import repair, schema
from stationflow.plans.merge import discard_staged, merge_staged
from stationflow.queries.common import (
    FAHRENHEIT_COLUMNS_SQL,
    KNOWN_READINGS_SQL,
    MERGE_STEPS_SQL,
)
from stationflow.queries.defaults import EXCLUDED_STATIONS, RUN_TIME, STATE
from stationflow.sources.dataset import Dataset
from stationflow.sources.store import Version
from stationflow.tables import (
    DAILY_WEATHER,
    ELEMENT_CODES,
    FLAG_LOOKUP_TABLES,
    DAILY_KEY,
    MEASURES,
    STAGED_READINGS,
    STATIONS,
    Table,
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, seed its lookup tables, then read back and summarise all seven tables."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    schema.create_store(store, dataset.read(ELEMENT_CODES), dataset.flag_codes())
    version = store.current()
    return reduce(
        DataFrame.union, (_contents(version, table) for table in version.tables())
    )


def _contents(version: Version, table: Table) -> DataFrame:
    codes = lit(None).cast("string")
    if table in (ELEMENT_CODES, *FLAG_LOOKUP_TABLES.values()):
        id_column, code_column, _ = table.columns
        codes = expr(f"listagg({code_column}, ',') WITHIN GROUP (ORDER BY {id_column})")
    return version.read(table).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        codes.alias("codes"),
    )


CREATE_STORE_SQL = """
    SELECT unnest(['staged_readings', 'daily_weather', 'stations']) AS table_name,
        0::BIGINT AS row_count, NULL::VARCHAR AS codes
    UNION ALL
    SELECT 'element_codes', count(*), string_agg(name, ',' ORDER BY element_id) FROM element_codes
    UNION ALL
    SELECT kind || '_codes', count(flag_id), string_agg(flag, ',' ORDER BY flag_id)
    FROM unnest(['mflag', 'qflag', 'sflag']) kinds (kind) LEFT JOIN flag_codes ON flag_kind = kind
    GROUP BY kind
"""


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged readings, keeping the latest per key and element along with its flags."""
    return merge.latest_observations(
        Dataset(spark, data_dir).read(STAGED_READINGS).drop("created_at")
    )


LATEST_OBSERVATIONS_SQL = """
    SELECT * EXCLUDE (created_at) FROM staged_readings
    QUALIFY seq = max(seq) OVER (PARTITION BY station_id, obs_date, obs_minute, element)
"""


def pivot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot staged readings to one row per key, distinguishing absent elements from null values."""
    return merge.pivot_elements(Dataset(spark, data_dir).read(STAGED_READINGS))


PIVOT_ELEMENTS_SQL = f"""
    SELECT station_id, obs_date, obs_minute,
        max(value) FILTER (element = 'TMAX') AS tmax, max(value) FILTER (element = 'TMIN') AS tmin,
        max(value) FILTER (element = 'PRCP') AS prcp, max(value) FILTER (element = 'SNOW') AS snow,
        bool_or(element = 'TMAX') AS has_tmax, bool_or(element = 'TMIN') AS has_tmin,
        bool_or(element = 'PRCP') AS has_prcp, bool_or(element = 'SNOW') AS has_snow
    FROM ({LATEST_OBSERVATIONS_SQL}) GROUP BY ALL
"""


def new_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged keys not yet in the daily table, including those of unknown stations."""
    dataset = Dataset(spark, data_dir)
    return merge.filter_new_keys(
        dataset.read(STAGED_READINGS).select(*DAILY_KEY).distinct(),
        dataset.read(DAILY_WEATHER),
    )


NEW_DAILY_KEYS_SQL = """
    SELECT station_id, obs_date, obs_minute FROM staged_readings
    EXCEPT SELECT station_id, obs_date, obs_minute FROM daily_weather
"""


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a merge would insert and the existing values it would update."""
    dataset = Dataset(spark, data_dir)
    readings = filter_known_stations(
        dataset.read(STAGED_READINGS), dataset.read(STATIONS)
    )
    return merge.preview_merge(dataset.read(DAILY_WEATHER), readings)


MERGE_PREVIEW_SQL = f"""
    WITH matched AS (
        SELECT r.station_id, r.obs_date, r.obs_minute, daily_id, element, value AS new_value,
            CASE element WHEN 'TMAX' THEN tmax WHEN 'TMIN' THEN tmin
                WHEN 'PRCP' THEN prcp WHEN 'SNOW' THEN snow ELSE value END AS old_value
        FROM ({LATEST_OBSERVATIONS_SQL}) r
        LEFT JOIN daily_weather d ON d.station_id = r.station_id AND d.obs_date = r.obs_date
            AND d.obs_minute IS NOT DISTINCT FROM r.obs_minute
        WHERE r.station_id IN (SELECT station_id FROM stations)
    )
    SELECT station_id, obs_date, obs_minute, daily_id, element,
        CASE WHEN old_value IS NULL THEN 'fill' WHEN new_value IS NULL THEN 'erase'
            ELSE 'change' END AS action,
        old_value, new_value
    FROM matched WHERE daily_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
    UNION ALL BY NAME
    SELECT DISTINCT station_id, obs_date, obs_minute, 'insert' AS action
    FROM matched WHERE daily_id IS NULL
"""


def merge_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the staged readings (last write wins) and return the resulting daily table."""
    store = Dataset(spark, data_dir).working_copy(
        STAGED_READINGS, DAILY_WEATHER, STATIONS
    )
    merge_staged(store, run_time)
    return store.read(DAILY_WEATHER).drop("daily_id")


MERGE_DAILY_SQL = (
    f"WITH readings AS ({KNOWN_READINGS_SQL}), {MERGE_STEPS_SQL} SELECT * FROM merged"
)


def merge_daily_screened(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge staged readings, skipping any that failed a quality check; return keys and measures."""
    store = Dataset(spark, data_dir).working_copy(
        STAGED_READINGS, DAILY_WEATHER, STATIONS
    )
    merge_staged(store, run_time, screen=True)
    return store.read(DAILY_WEATHER).select(*DAILY_KEY, *MEASURES)


MERGE_DAILY_SCREENED_SQL = f"""
    WITH readings AS (
        SELECT * FROM ({KNOWN_READINGS_SQL})
        WHERE coalesce(qflag, '') = '' AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
    ),
    {MERGE_STEPS_SQL}
    SELECT * EXCLUDE (created_at, modified_at) FROM merged
"""


def merge_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run health checks on the staging and daily tables before and after a merge."""
    store = Dataset(spark, data_dir).working_copy(
        STAGED_READINGS, DAILY_WEATHER, STATIONS
    )

    def run_checks(phase: str) -> DataFrame:
        version = store.current()
        metrics = run_health_checks(
            version.read(STAGED_READINGS), version.read(DAILY_WEATHER)
        )
        return metrics.select(lit(phase).alias("phase"), "*")

    metrics_before = run_checks("before")
    merge_staged(store, RUN_TIME)
    return metrics_before.union(run_checks("after"))


MERGE_HEALTH_CHECKS_SQL = f"""
    WITH readings AS ({KNOWN_READINGS_SQL}), {MERGE_STEPS_SQL},
    staged AS (SELECT 'before' AS phase, * FROM staged_readings),
    daily AS (
        SELECT 'before' AS phase, * EXCLUDE (daily_id) FROM daily_weather
        UNION ALL SELECT 'after', * FROM merged
    ),
    short_days AS (
        SELECT phase FROM staged GROUP BY phase, station_id, obs_date HAVING count(*) < 4
    ),
    repeats AS (
        SELECT phase FROM daily GROUP BY phase, station_id, obs_date, obs_minute HAVING count(*) > 1
    ),
    odd_years AS (
        SELECT phase FROM daily GROUP BY phase, station_id, year(obs_date)
        HAVING count(tmax::BIGINT + tmin) NOT IN (0, 365)
    )
    SELECT p.phase,
        (SELECT count(*) FROM staged WHERE phase = p.phase) AS staged_rows,
        (SELECT count(DISTINCT obs_date) FROM staged WHERE phase = p.phase) AS staged_dates,
        (SELECT count(*) FROM short_days WHERE phase = p.phase) AS incomplete_days,
        (SELECT count(*) FROM daily WHERE phase = p.phase) AS daily_rows,
        (SELECT count(DISTINCT obs_date) FROM daily WHERE phase = p.phase) AS daily_dates,
        (SELECT min(obs_date) FROM daily WHERE phase = p.phase) AS first_date,
        (SELECT max(obs_date) FROM daily WHERE phase = p.phase) AS last_date,
        (SELECT count(*) FROM repeats WHERE phase = p.phase) AS duplicate_keys,
        (SELECT count(*) FROM odd_years WHERE phase = p.phase) AS irregular_years
    FROM (VALUES ('before'), ('after')) p (phase)
"""


def refresh_same_day_history(
    spark: SparkSession,
    data_dir: str,
    state: str = STATE,
    exclude: Sequence[str] = EXCLUDED_STATIONS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily job: merge staged readings, then report the run's calendar day across years."""
    store = Dataset(spark, data_dir).working_copy(
        STAGED_READINGS, DAILY_WEATHER, STATIONS
    )
    merged_readings = merge_staged(store, run_time)
    daily = store.read(DAILY_WEATHER)
    stations = store.read(STATIONS)
    return reports.same_day_history(
        daily,
        stations,
        state,
        exclude=exclude,
        run_date=run_time.date(),
        merged_readings=merged_readings,
    )


REFRESH_SAME_DAY_HISTORY_SQL = f"""
    WITH readings AS ({KNOWN_READINGS_SQL}), {MERGE_STEPS_SQL}
    SELECT station_id, name, state, obs_date, obs_minute, {FAHRENHEIT_COLUMNS_SQL},
        EXISTS (
            SELECT 1 FROM readings r
            WHERE r.station_id = merged.station_id AND r.obs_date = merged.obs_date
                AND r.obs_minute IS NOT DISTINCT FROM merged.obs_minute
                AND r.element IN ('TMAX', 'TMIN')
        ) AS refreshed
    FROM merged JOIN stations USING (station_id)
    WHERE state = 'CO' AND station_id <> 'USW90000003' AND strftime(obs_date, '%m-%d') = '01-24'
        AND tavg_f IS NOT NULL
"""


def discard_staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate staging without merging; return discarded and remaining row counts per station."""
    store = Dataset(spark, data_dir).working_copy(STAGED_READINGS, DAILY_WEATHER)
    report = discard_staged(store)
    tables_to_count = {"staged_rows": STAGED_READINGS, "daily_rows": DAILY_WEATHER}
    for count_column, table in tables_to_count.items():
        remaining_counts = (
            store.read(table).groupBy("station_id").agg(count("*").alias(count_column))
        )
        report = report.join(remaining_counts, "station_id", "full")
    return report.fillna(0, ["discarded_rows", *tables_to_count])


DISCARD_STAGED_READINGS_SQL = """
    SELECT station_id, count(seq) AS discarded_rows, min(obs_date) AS first_date,
        max(obs_date) AS last_date, 0::BIGINT AS staged_rows, count(daily_id) AS daily_rows
    FROM (
        SELECT station_id, seq, obs_date FROM staged_readings
        UNION ALL BY NAME SELECT station_id, daily_id FROM daily_weather
    )
    GROUP BY station_id
"""


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily table and return it with the number of rows removed per key."""
    store = Dataset(spark, data_dir).working_copy(DAILY_WEATHER)
    removed_counts = repair.repair_duplicate_keys(store)
    daily_with_counts = merge.join_on_key(
        store.read(DAILY_WEATHER), removed_counts, "left"
    ).fillna({"removed_rows": 0})
    return daily_with_counts.select(*DAILY_WEATHER.columns, "removed_rows")


REPAIR_DUPLICATE_KEYS_SQL = """
    SELECT *, count(*) OVER same_key - 1 AS removed_rows FROM daily_weather
    WINDOW same_key AS (PARTITION BY station_id, obs_date, obs_minute)
    QUALIFY daily_id = max(daily_id) OVER same_key
"""
