"""Climate summary queries over the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import climate, sketches
from stationflow.queries.common import DAY_HIGHS_SQL, REPORTED_DAYS_SQL
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, STATIONS


def calendar_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and record temperatures per station and calendar day."""
    return climate.calendar_day_records(Dataset(spark, data_dir).read(DAILY_WEATHER))


CALENDAR_DAY_RECORDS_SQL = f"""
    SELECT station_id, month(obs_date)::INTEGER AS obs_month, day(obs_date)::INTEGER AS obs_day,
        count(*)::INTEGER AS year_count,
        avg(tmax * 0.18 + 32) AS mean_high_f, avg(tmin * 0.18 + 32) AS mean_low_f,
        max(tmax * 0.18 + 32)::DOUBLE AS record_high_f,
        year(last(obs_date ORDER BY tmax, obs_date))::INTEGER AS record_high_year,
        min(tmin * 0.18 + 32)::DOUBLE AS record_low_f,
        year(last(obs_date ORDER BY tmin DESC, obs_date))::INTEGER AS record_low_year
    FROM ({REPORTED_DAYS_SQL}) GROUP BY ALL
"""


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperatures, frost days, and precipitation and snow totals per station-month."""
    return climate.summarise_by_month(Dataset(spark, data_dir).read(DAILY_WEATHER))


MONTHLY_STATION_SUMMARY_SQL = """
    WITH days AS (
        SELECT station_id, obs_date, max(tmax) AS high, min(tmin) AS low, max(prcp) AS rain,
            max(snow) AS snowfall
        FROM daily_weather GROUP BY ALL
    )
    SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
        count(*)::INTEGER AS day_count,
        avg(high * 0.18 + 32) AS mean_high_f, avg(low * 0.18 + 32) AS mean_low_f,
        (count(*) FILTER (low < 0))::INTEGER AS frost_days,
        sum(rain) / 10 AS prcp_mm, sum(snowfall)::BIGINT AS snow_mm
    FROM days GROUP BY ALL
"""


def state_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature coverage, means and extremes by state and year, including totals."""
    dataset = Dataset(spark, data_dir)
    return climate.state_year_rollup(
        dataset.read(DAILY_WEATHER), dataset.read(STATIONS)
    )


STATE_YEAR_ROLLUP_SQL = f"""
    WITH days AS (
        SELECT *, year(obs_date)::INTEGER AS obs_year
        FROM ({REPORTED_DAYS_SQL}) JOIN stations USING (station_id)
    )
    SELECT
        CASE grouping(state, obs_year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'all' END
            AS level,
        state, obs_year, count(DISTINCT station_id) AS station_count, count(*) AS day_count,
        avg((tmax::BIGINT + tmin) * 0.09 + 32) AS mean_f,
        max(tmax * 0.18 + 32)::DOUBLE AS highest_f, min(tmin * 0.18 + 32)::DOUBLE AS lowest_f
    FROM days GROUP BY ROLLUP (state, obs_year) HAVING day_count > 0
"""


def state_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-temperature anomaly (deviation from normal) per state and month."""
    dataset = Dataset(spark, data_dir)
    return climate.state_monthly_anomalies(
        dataset.read(DAILY_WEATHER), dataset.read(STATIONS)
    )


STATE_MONTHLY_ANOMALIES_SQL = f"""
    WITH months AS (
        SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
            month(obs_date) AS obs_month, avg(tmax / 10) AS mean_c
        FROM ({DAY_HIGHS_SQL}) GROUP BY ALL HAVING count(*) >= 20
    ),
    normals AS (
        SELECT station_id, obs_month, avg(mean_c) AS normal_c
        FROM months GROUP BY ALL HAVING count(*) >= 2
    )
    SELECT state, month_start, count(*) AS station_count, avg(mean_c - normal_c) AS anomaly_c
    FROM months JOIN normals USING (station_id, obs_month) JOIN stations USING (station_id)
    GROUP BY ALL
"""


def heat_waves(
    spark: SparkSession,
    data_dir: str,
    hot_tmax: int = climate.HOT_DAY_TMAX,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of consecutive hot days for each station."""
    return climate.heat_waves(
        Dataset(spark, data_dir).read(DAILY_WEATHER), hot_tmax, min_days
    )


HEAT_WAVES_SQL = f"""
    WITH hot AS (SELECT * FROM ({DAY_HIGHS_SQL}) WHERE tmax >= 322),
    starts AS (
        SELECT station_id, obs_date AS start_date FROM hot
        EXCEPT SELECT station_id, obs_date + 1 FROM hot
    )
    SELECT hot.station_id, start_date, max(obs_date) AS end_date, count(*)::INTEGER AS day_count,
        max(tmax * 0.18 + 32)::DOUBLE AS peak_f,
        first(obs_date ORDER BY tmax DESC, obs_date) AS peak_date
    FROM hot ASOF JOIN starts ON hot.station_id = starts.station_id AND obs_date >= start_date
    GROUP BY ALL HAVING day_count >= 3
"""


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-day window with the most precipitation per station and year."""
    return climate.find_wettest_spells(
        Dataset(spark, data_dir).read(DAILY_WEATHER), days=5
    )


WETTEST_FIVE_DAYS_SQL = """
    WITH days AS (
        SELECT station_id, obs_date, max(prcp) AS rain
        FROM daily_weather WHERE prcp >= 0 GROUP BY ALL
    ),
    spells AS (
        SELECT station_id, obs_date, sum(rain) OVER spell AS total FROM days
        WINDOW spell AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
        QUALIFY count(*) OVER spell = 5
    )
    SELECT station_id, year(obs_date)::INTEGER AS obs_year,
        first(obs_date ORDER BY total DESC, obs_date) AS end_date, max(total) / 10 AS total_mm
    FROM spells GROUP BY ALL
"""


def frost_free_season(
    spark: SparkSession, data_dir: str, min_days: int = 300
) -> DataFrame:
    """Return the frost-free season per station and year, with the station's median length."""
    dataset = Dataset(spark, data_dir)
    return climate.compute_frost_free_seasons(
        dataset.read(DAILY_WEATHER), dataset.read(STATIONS), min_days
    )


FROST_FREE_SEASON_SQL = """
    WITH lows AS (
        SELECT station_id, obs_date, min(tmin) < 0 AS frost, coalesce(latitude < 0, false) AS south
        FROM daily_weather LEFT JOIN stations USING (station_id) WHERE tmin IS NOT NULL GROUP BY ALL
    ),
    seasons AS (
        SELECT station_id,
            (year(obs_date) + if(south AND month(obs_date) > 6, 1, 0))::INTEGER AS season_year,
            count(*)::INTEGER AS day_count,
            max(obs_date) FILTER (frost AND (month(obs_date) > 6) = south) AS last_spring_frost,
            min(obs_date) FILTER (frost AND (month(obs_date) > 6) <> south) AS first_autumn_frost
        FROM lows GROUP BY ALL HAVING day_count >= 300
    )
    SELECT *, (first_autumn_frost - last_spring_frost - 1)::INTEGER AS frost_free_days,
        median(frost_free_days) OVER (PARTITION BY station_id) AS usual_days
    FROM seasons
"""


def approx_high_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily highs per state and calendar month, for use as a baseline."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_high_percentiles(
        dataset.read(DAILY_WEATHER), dataset.read(STATIONS)
    )


HIGHS_BY_STATE_AND_MONTH_SQL = """
    SELECT state, month(obs_date) AS obs_month, list(tmax) AS highs
    FROM daily_weather JOIN stations USING (station_id) WHERE tmax IS NOT NULL GROUP BY ALL
"""
