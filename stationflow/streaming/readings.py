"""Streaming jobs for readings, which may be years late, out of order or duplicated.

Lateness is unbounded, so no watermark could expire state keyed by station and date. That state is
kept in store tables instead of executor memory, and each micro-batch rewrites only the partitions
in which it matches an existing key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.dates import utc_now
from stationflow.operators import arrivals
from stationflow.plans.merge import quarantine_readings, merge_out_of_order
from stationflow.plans.upsert import find_partitions_to_rewrite
from stationflow.sources.scratch import ScratchFolder
from stationflow.sources.store import Store, Version
from stationflow.streaming.runner import FileStreamSource, start_stream
from stationflow.tables import (
    ARRIVAL_COUNTS,
    ARRIVED_ELEMENTS,
    RECORD_ALERTS,
    STAGED_READINGS,
)

_MONITOR_STATE_PARTITIONS = 4


def merge_stream(
    feed: FileStreamSource, store: Store, clock: Callable[[], datetime] = utc_now
) -> StreamingQuery:
    """Merge readings into the daily table, keeping the highest ``seq`` per key and element.

    ``streamed_cells`` tracks those sequence numbers, so a stale reading in a later batch is
    ignored. Readings from unknown stations are quarantined in ``held_readings``.
    """

    def merge_batch(txn: Version, batch_df: DataFrame) -> None:
        merge_out_of_order(txn, quarantine_readings(txn, batch_df), clock())

    return start_stream(
        feed.rows(store.spark, STAGED_READINGS), feed, store, merge_batch
    )


def track_missing_elements(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Maintain ``arrived_elements``; :func:`get_incomplete_days` lists what is still missing.

    Completed days are retained; otherwise a duplicate reading would mark them incomplete again.
    """

    def upsert_batch(txn: Version, batch_df: DataFrame) -> None:
        partitions = find_partitions_to_rewrite(txn, ARRIVED_ELEMENTS, batch_df)
        existing_df = txn.read(ARRIVED_ELEMENTS, parts=partitions)
        txn.replace(
            ARRIVED_ELEMENTS,
            arrivals.update_missing_elements(existing_df, batch_df),
            partitions,
        )

    return start_stream(
        feed.rows(store.spark, STAGED_READINGS), feed, store, upsert_batch
    )


def get_incomplete_days(store: Store) -> DataFrame:
    """Return the station-days for which some, but not all, collected elements have arrived."""
    days_df = store.read(ARRIVED_ELEMENTS)
    return days_df.filter(col("missing_elements") != "")


def monitor_arrivals(
    feed: FileStreamSource, store: Store, late_after_days: int = 30
) -> StreamingQuery:
    """Maintain ``arrival_counts``. At one row per day and element, it fits in Spark's state store."""
    # State has one partition per shuffle partition. This state is small, so use a separate session with fewer.
    session = store.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _MONITOR_STATE_PARTITIONS)
    counts_df = arrivals.count_arrivals(
        feed.rows(session, STAGED_READINGS), late_after_days
    )

    def overwrite_counts(txn: Version, totals_df: DataFrame) -> None:
        txn.replace(ARRIVAL_COUNTS, totals_df)

    return start_stream(
        counts_df, feed, store, overwrite_counts, output_mode="complete"
    )


def prepare_record_histories(daily_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Materialize the history used by :func:`alert_on_record_highs`, partitioned by calendar day."""
    histories_df = arrivals.build_calendar_day_histories(daily_df, min_years).hint(
        "rebalance", "calendar_day"
    )
    sorted_df = histories_df.sortWithinPartitions("calendar_day", "station_id")
    return ScratchFolder(daily_df.sparkSession).save(sorted_df, by="calendar_day")


def alert_on_record_highs(
    feed: FileStreamSource, histories_df: DataFrame, store: Store, min_years: int = 3
) -> StreamingQuery:
    """Append each valid high that exceeds its calendar day's stored record to ``record_alerts``.

    ``histories_df`` comes from :func:`prepare_record_histories`. Streamed readings are not added
    to it, and each micro-batch reads only the partitions for its own calendar days.
    """

    def append_alerts(txn: Version, batch_df: DataFrame) -> None:
        txn.append(
            RECORD_ALERTS, arrivals.find_record_highs(batch_df, histories_df, min_years)
        )

    return start_stream(
        feed.rows(store.spark, STAGED_READINGS), feed, store, append_alerts
    )
