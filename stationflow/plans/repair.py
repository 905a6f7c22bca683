"""Repair duplicate keys in the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stationflow.operators.days import aggregate_by_day
from stationflow.operators.merge import join_on_key
from stationflow.sources.scratch import materialize
from stationflow.sources.store import Store
from stationflow.tables import DAILY_WEATHER, DAILY_KEY, REMOVED_DAILY_ROWS


def repair_duplicate_keys(store: Store) -> DataFrame:
    """Keep the last inserted row per key and move the duplicates to ``removed_daily_rows``.

    Values from different rows are never combined, and only partitions with duplicates are
    rewritten. Returns the deduplicated keys with their ``removed_rows`` count.
    """
    with store.transaction() as draft:
        aggregates = {"row_count": ("count", "1"), "kept_id": ("max", "daily_id")}
        key_stats = aggregate_by_day(
            draft.read(DAILY_WEATHER), aggregates, also_by=["obs_minute"]
        )
        duplicate_keys = materialize(key_stats.filter(col("row_count") > 1))
        if partitions := draft.parts_of(DAILY_WEATHER, duplicate_keys):
            rows = join_on_key(
                draft.read(DAILY_WEATHER, parts=partitions), duplicate_keys, "left"
            )
            is_duplicate = coalesce(col("daily_id") != col("kept_id"), lit(False))
            draft.append(REMOVED_DAILY_ROWS, rows.filter(is_duplicate))
            draft.replace(DAILY_WEATHER, rows.filter(~is_duplicate), partitions)
    return duplicate_keys.select(
        *DAILY_KEY, (col("row_count") - 1).alias("removed_rows")
    )
