"""Filters and updates for the station catalogue. String matching is exact unless stated."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from stationflow.operators.constraints import STATION_CONSTRAINTS
from stationflow.operators.days import day_bitmask, with_block
from stationflow.operators.skew import keep_latest_per_key, lookup, materialise_if_large
from stationflow.tables import MEASURES, STATIONS


def filter_missing_state(stations: DataFrame) -> DataFrame:
    """Return stations whose state is null or empty. Whitespace does not count as empty."""
    return stations.filter(col("state").isNull() | (col("state") == ""))


def filter_outside_states(stations: DataFrame, states: Collection[str]) -> DataFrame:
    """Return stations with a non-null state, possibly empty, that is not in ``states``."""
    return stations.filter(col("state").isNotNull() & ~col("state").isin(list(states)))


def filter_by_id_prefix(
    stations: DataFrame, states: Collection[str], prefix: str
) -> DataFrame:
    """Return stations in ``states`` with a network's id prefix, sorted by name with nulls last."""
    is_match = col("state").isin(list(states)) & col("station_id").startswith(prefix)
    return stations.filter(is_match).orderBy(asc_nulls_last("name"))


def filter_by_name_prefix(stations: DataFrame, prefix: str) -> DataFrame:
    """Return stations whose name starts with ``prefix``, ignoring case but not accents or padding."""
    return stations.filter(lower("name").startswith(prefix.lower()))


def filter_by_id_list(stations: DataFrame, ids: DataFrame, state: str) -> DataFrame:
    """Return stations in ``state`` that appear in ``ids``, which may be as large as the catalogue."""
    distinct_ids = ids.select("station_id").distinct()
    return stations.filter(col("state") == state).join(
        distinct_ids, "station_id", "left_semi"
    )


def enable(stations: DataFrame, ids: DataFrame) -> DataFrame:
    """Enable the stations in ``ids``. Other stations keep their ``enabled`` value, even if null."""
    ids_to_enable = ids.select("station_id").distinct().withColumn("_listed", lit(True))
    joined = stations.join(ids_to_enable, "station_id", "left")
    return joined.withColumn("enabled", coalesce("_listed", "enabled")).drop("_listed")


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``reason``: a record's comma-separated ``column:rule`` violations, or null if valid."""
    labels = transform(
        STATION_CONSTRAINTS.broken_rules(),
        lambda violation: concat_ws(":", violation["column_name"], violation["rule"]),
    )
    return feed.withColumn("reason", nullif(array_join(labels, ","), lit("")))


def upsert(
    stations: DataFrame,
    records: DataFrame,
    defaults: Mapping[str, object] = STATIONS.defaults,
) -> DataFrame:
    """Upsert valid feed records into the catalogue, using the latest record per station.

    Columns in the feed are overwritten, even with nulls. The others, such as ``enabled``, are
    maintained manually: existing stations keep their values, and new stations get the ``defaults``.
    """
    latest = keep_latest_per_key(records, ["station_id"], "feed_id")
    manual_columns = [name for name in stations.columns if name not in records.columns]
    existing = stations.select("station_id", *manual_columns, lit(True).alias("_known"))
    updates = latest.join(existing, "station_id", "left")
    for name in manual_columns:
        value = when(col("_known"), col(name)).otherwise(defaults.get(name))
        updates = updates.withColumn(name, value)
    typed_updates = updates.select(
        [col(field.name).cast(field.dataType) for field in stations.schema]
    )
    return stations.join(latest, "station_id", "left_anti").unionByName(typed_updates)


def with_station_columns(
    df: DataFrame, stations: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join catalogue columns onto ``df``. ``how="left"`` keeps the rows of unknown stations."""
    return lookup(
        df,
        materialise_if_large(stations.select("station_id", *columns)),
        ["station_id"],
        how,
    )


def build_inventory(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each station's period of record and its distinct date count for each measure."""
    count_conditions = {
        "day_count": "true",
        **{f"{name}_days": f"{name} IS NOT NULL" for name in MEASURES},
    }
    station_coverage = (
        with_block(daily)
        .groupBy("station_id", "block")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            *(
                bit_count(day_bitmask(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy("station_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
    station_details = stations.select("station_id", "name", "state")
    return station_details.join(station_coverage, "station_id", "left").fillna(
        0, list(count_conditions)
    )
