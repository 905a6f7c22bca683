"""Result formatting helpers and SQL fragments shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns, such as coordinates, to double for plotting and data frame tools."""
    decimal_columns = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


STATIONS_AS_DOUBLES_SQL = """
    SELECT * REPLACE (
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, elevation::DOUBLE AS elevation
    ) FROM stations
"""

DAY_HIGHS_SQL = """
    SELECT station_id, obs_date, max(tmax) AS tmax
    FROM daily_weather WHERE tmax IS NOT NULL GROUP BY ALL
"""

REPORTED_DAYS_SQL = """
    SELECT station_id, obs_date, max(tmax) AS tmax, min(tmin) AS tmin
    FROM daily_weather WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY ALL
"""

KNOWN_READINGS_SQL = """
    SELECT * FROM staged_readings WHERE station_id IN (SELECT station_id FROM stations)
"""

FAHRENHEIT_COLUMNS_SQL = """
    (tmax * 0.18 + 32)::DOUBLE AS tmax_f,
    (tmin * 0.18 + 32)::DOUBLE AS tmin_f,
    ((tmax::BIGINT + tmin) * 0.09 + 32)::DOUBLE AS tavg_f
"""

# Requires a `readings` relation. Defines `merged`, the daily table after upserting the readings.
MERGE_STEPS_SQL = """
    winners AS (
        SELECT * FROM readings
        QUALIFY seq = max(seq) OVER (PARTITION BY station_id, obs_date, obs_minute, element)
    ),
    sent AS (
        SELECT station_id, obs_date, obs_minute, map(list(element), list(value)) AS cell
        FROM winners WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') GROUP BY ALL
    ),
    extended AS (
        SELECT * EXCLUDE (daily_id) FROM daily_weather
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '2012-01-24 12:00:00' AS created_at, created_at AS modified_at
        FROM (
            SELECT station_id, obs_date, obs_minute FROM readings
            EXCEPT SELECT station_id, obs_date, obs_minute FROM daily_weather
        )
    ),
    merged AS (
        SELECT d.station_id, d.obs_date, d.obs_minute,
            if(map_contains(cell, 'TMAX'), cell['TMAX'], tmax) AS tmax,
            if(map_contains(cell, 'TMIN'), cell['TMIN'], tmin) AS tmin,
            if(map_contains(cell, 'PRCP'), cell['PRCP'], prcp) AS prcp,
            if(map_contains(cell, 'SNOW'), cell['SNOW'], snow) AS snow,
            created_at,
            if(cell IS NULL, modified_at, TIMESTAMP '2012-01-24 12:00:00') AS modified_at
        FROM extended d
        LEFT JOIN sent s ON s.station_id = d.station_id AND s.obs_date = d.obs_date
            AND s.obs_minute IS NOT DISTINCT FROM d.obs_minute
    )
"""

# Requires a `lines` relation. Defines `parsed` (typed fields, with any parse error in `fault`) and
# `checked`, which adds whether the line passes the load's filters and its rejection `reason`.
LINE_CHECK_STEPS_SQL = r"""
    split AS (
        SELECT *, [
            regexp_replace(part, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')
            FOR part IN string_split(line, ',')
        ] AS f
        FROM lines
    ),
    parsed AS (
        SELECT file_name, line_no, line, f[1] AS station_id,
            CASE WHEN regexp_full_match(f[2], '\d{8}|\d{4}-\d\d-\d\d') AND f[2] NOT LIKE '0000%'
                THEN try_strptime(replace(f[2], '-', ''), '%Y%m%d')::DATE END AS obs_date,
            f[3] AS element,
            CASE WHEN regexp_full_match(f[4], '[+-]?\d+(\.\d+)?')
                    AND abs(try_cast(f[4] AS DOUBLE)) < 99999.5
                THEN try_cast(round(try_cast(f[4] AS DOUBLE)) AS INTEGER) END AS value,
            nullif(f[5], '') AS mflag, nullif(f[6], '') AS qflag, nullif(f[7], '') AS sflag,
            CASE WHEN regexp_full_match(f[8], '\d\d[0-5]\d') AND f[8] <= '2400'
                THEN try_cast(f[8][1:2] AS INTEGER) * 60 + try_cast(f[8][3:4] AS INTEGER)
                END AS obs_minute,
            CASE WHEN len(f) < 3 THEN 'short_line'
                WHEN len(f) < 8 THEN 'missing_fields'
                WHEN obs_date IS NULL THEN 'bad_date'
                WHEN value IS NULL THEN 'bad_value'
                WHEN length(f[5]) > 1 OR length(f[6]) > 1 OR length(f[7]) > 1 THEN 'long_flag'
                WHEN f[8] <> '' AND obs_minute IS NULL THEN 'bad_time' END AS fault
        FROM split
    ),
    marked AS (
        SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq,
            coalesce(
                element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
                AND station_id IN (
                    SELECT station_id FROM station_lists WHERE list_name = 'collect'
                ),
                false
            ) AS collected,
            station_id IN (SELECT station_id FROM stations) AS known
        FROM parsed
    ),
    checked AS (
        SELECT *,
            CASE WHEN fault = 'short_line' THEN fault
                WHEN collected THEN coalesce(fault, if(known, NULL, 'unknown_station'))
            END AS reason
        FROM marked
    )
"""

CHECKED_LINES_SQL = f"""
    lines AS (SELECT * FROM archive_lines WHERE file_name LIKE '%.gz'), {LINE_CHECK_STEPS_SQL}
"""

# Parses each payload, adding `highs` (its forecast highs) and `readable` (true for a JSON object).
FORECAST_HIGHS_SQL = """
    SELECT *,
        coalesce(json_type(body) = 'OBJECT', false) AS readable,
        [
            if(json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(item AS DOUBLE), NULL)
            FOR item IN json_extract(body, '$.temperatureMax[*]')
        ] AS highs
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM forecast_payloads)
"""
