"""Maintain each station's latest forecast high from a stream of raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.forecasts import (
    get_latest_forecast_highs,
    with_forecast_high,
)
from stationflow.operators.skew import repartition_if_small
from stationflow.plans.upsert import find_partitions_to_rewrite
from stationflow.sources.scratch import ScratchFolder
from stationflow.sources.store import Store, Version
from stationflow.streaming.runner import FileStreamSource, start_stream
from stationflow.tables import CURRENT_FORECASTS, FORECASTS, UNREADABLE_PAYLOADS


def track_forecasts(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Upsert the latest forecast that has a high, per station and date, into ``current_forecasts``.

    New and existing records are deduplicated by fetch time, so a late-arriving payload never
    overwrites a newer one. Payloads that aren't JSON objects go to ``unreadable_payloads``.
    """

    def upsert_batch(txn: Version, batch_df: DataFrame) -> None:
        is_unreadable = col("status") == "unreadable"
        unreadable_payload = when(is_unreadable, col("payload"))
        forecasts_df = with_forecast_high(repartition_if_small(batch_df, "forecast_id"))
        with ScratchFolder(txn.spark) as scratch:
            parsed_df = scratch.save(
                forecasts_df.withColumn("payload", unreadable_payload)
            )
            txn.append(UNREADABLE_PAYLOADS, parsed_df.filter(is_unreadable))
            partitions = find_partitions_to_rewrite(txn, CURRENT_FORECASTS, parsed_df)
            existing_df = txn.read(CURRENT_FORECASTS, parts=partitions)
            combined_df = existing_df.unionByName(
                parsed_df.select(*existing_df.columns)
            )
            txn.replace(
                CURRENT_FORECASTS, get_latest_forecast_highs(combined_df), partitions
            )

    return start_stream(feed.rows(store.spark, FORECASTS), feed, store, upsert_batch)
