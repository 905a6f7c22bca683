"""Data quality checks on staged readings. Run them before the merge, which drops the flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    year,
)

from stationflow.functions.dates import date_literal
from stationflow.functions.measures import failed_quality_check
from stationflow.operators.merge import join_on_key
from stationflow.operators.skew import lookup, materialise_if_large, repeat_rows
from stationflow.tables import ELEMENTS, FLAG_COLUMNS, DAILY_KEY, STATION_DAY_KEY


def flagged(readings: DataFrame, flag_col: str) -> DataFrame:
    """Return readings with a non-null (even empty) ``flag_col``: ``mflag``, ``qflag`` or ``sflag``."""
    return readings.filter(col(flag_col).isNotNull())


def explain_quality_flags(
    readings: DataFrame, flag_codes: DataFrame, element_codes: DataFrame
) -> DataFrame:
    """Return quality-flagged readings enriched with flag and element descriptions."""
    elements = element_codes.groupBy(col("name").alias("element")).agg(
        min_by("description", "element_id").alias("element_description")
    )
    flags = _flag_descriptions(flag_codes, "qflag").toDF("qflag", "qflag_description")
    enriched = lookup(flagged(readings, "qflag"), flags, ["qflag"], "left")
    return lookup(enriched, elements, ["element"], "left")


def flags_in_use(readings: DataFrame, flag_codes: DataFrame) -> DataFrame:
    """Count the readings per flag and report whether each flag is in its lookup table."""
    combinations = readings.groupBy(*FLAG_COLUMNS).count()
    flag_counts = (
        combinations.unpivot("count", list(FLAG_COLUMNS), "flag_kind", "flag")
        .filter(col("flag").isNotNull())
        .groupBy("flag_kind", "flag")
        .agg(F.sum("count").alias("reading_count"))
    )
    known_flags = _deduplicate_flag_codes(flag_codes).withColumn("known", lit(True))
    enriched = flag_counts.join(known_flags, ["flag_kind", "flag"], "left").fillna(
        {"known": False}
    )
    return enriched.select("flag_kind", "flag", "reading_count", "known", "description")


def incomplete_station_days(
    readings: DataFrame, expected_rows: int = len(ELEMENTS)
) -> DataFrame:
    """Return station-days with too few rows. Duplicates count, so they can mask missing elements."""
    station_days = readings.groupBy(*STATION_DAY_KEY).agg(count("*").alias("row_count"))
    return station_days.filter(col("row_count") < expected_rows)


def rows_missing_element(readings: DataFrame, element: str = "TMIN") -> DataFrame:
    """Return the station and date of every row whose station-day has no reading of ``element``.

    Counting per station-day and re-expanding the few matches takes one scan and no join.
    """
    station_days = readings.groupBy(*STATION_DAY_KEY).agg(
        count("*").alias("row_count"),
        bool_or(col("element") == element).alias("present"),
    )
    return repeat_rows(station_days.filter(~col("present")), "row_count").select(
        *STATION_DAY_KEY
    )


def station_day_detail(
    readings: DataFrame, stations: DataFrame, station_id: str, obs_date: date
) -> DataFrame:
    """Return all readings for one station and date, joined to the station's catalogue entry."""
    station_filter = col("station_id") == station_id
    day_readings = readings.filter(
        station_filter & (col("obs_date") == date_literal(obs_date))
    )
    return lookup(day_readings, stations.filter(station_filter), ["station_id"])


def summarise_by_year(readings: DataFrame) -> DataFrame:
    """Compute control totals per year and element to reconcile a converted table with its source."""
    aggregates = {
        "row_count": count("*"),
        "value_sum": F.sum("value"),
        "timed_rows": count("obs_minute"),
        "quality_flagged": count("qflag"),
    }
    per_station = readings.groupBy(
        year("obs_date").alias("obs_year"), "element", "station_id"
    )
    return (
        per_station.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("obs_year", "element")
        .agg(
            count("*").alias("station_count"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .select(
            "obs_year", "element", "row_count", "station_count", *list(aggregates)[1:]
        )
    )


def source_scorecard(readings: DataFrame, flag_codes: DataFrame) -> DataFrame:
    """Count the readings per source that failed a quality check, were superseded or were corrected.

    A reading is superseded if any source has a later reading with the same key and element, and
    corrected if the latest one has a different value. Only duplicated keys are joined back.
    """
    readings = readings.select("seq", *DAILY_KEY, "element", "value", "qflag", "sflag")
    duplicate_keys = (
        readings.groupBy(*DAILY_KEY, "element")
        .agg(
            count("*").alias("sendings"),
            F.max("seq").alias("last_seq"),
            max_by("value", "seq").alias("last_value"),
        )
        .filter(col("sendings") > 1)
    )
    is_superseded = col("seq") < col("last_seq")
    conditions = {
        "failed_count": failed_quality_check(),
        "superseded_count": is_superseded,
        "corrected_count": is_superseded & ~col("value").eqNullSafe(col("last_value")),
    }
    metrics = (
        join_on_key(
            readings, materialise_if_large(duplicate_keys), "left", also_on=["element"]
        )
        .groupBy("sflag", "station_id")
        .agg(
            count("*").alias("rows"),
            *(count_if(c).alias(n) for n, c in conditions.items()),
        )
        .groupBy("sflag")
        .agg(
            F.sum("rows").alias("reading_count"),
            count("*").alias("station_count"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )
    enriched = metrics.join(_flag_descriptions(flag_codes, "sflag"), "sflag", "left")
    return enriched.select(
        "sflag", "description", "reading_count", "station_count", *conditions
    )


def _deduplicate_flag_codes(flag_codes: DataFrame) -> DataFrame:
    """Keep the first entry per flag code, so that duplicate codes don't cause join fan-out."""
    first_description = min_by("description", "flag_id").alias("description")
    return flag_codes.groupBy("flag_kind", "flag").agg(first_description)


def _flag_descriptions(flag_codes: DataFrame, flag_kind: str) -> DataFrame:
    entries = _deduplicate_flag_codes(flag_codes.filter(col("flag_kind") == flag_kind))
    return entries.select(col("flag").alias(flag_kind), "description")
