"""Merge readings into the stored daily table and quarantine those that can't be merged yet."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from stationflow.functions.dates import utc_now
from stationflow.functions.measures import failed_quality_check
from stationflow.operators.constraints import mark_orphans, filter_known_stations
from stationflow.operators.merge import (
    apply_changes,
    join_on_key,
    pivot_elements,
    pivot_newer_elements,
)
from stationflow.plans.upsert import find_partitions_to_rewrite
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.sources.store import Store, Version, with_defaults
from stationflow.tables import (
    CELL_KEY,
    DAILY_WEATHER,
    ELEMENTS,
    HELD_READINGS,
    OVERTAKEN_CELLS,
    STAGED_READINGS,
    STATIONS,
    STREAMED_CELLS,
)

log = logging.getLogger(__name__)

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_POSITION_BITS = 33
_UNKNOWN_STATION = "unknown_station"


def merge_staged(
    store: Store, run_time: datetime | None = None, *, screen: bool = False
) -> DataFrame:
    """Merge staged readings into the daily table, truncate staging and return the merged readings.

    Readings from unknown stations are quarantined in ``held_readings`` until :func:`release_held`
    releases them. With ``screen``, readings that failed a quality check are quarantined too, so an
    earlier valid reading takes precedence. It also ignores elements with no target column, which
    would otherwise insert a row without measures.

    All tables are updated in one transaction, so an interrupted run leaves no partial changes and
    is safe to retry.
    """
    with store.transaction() as draft:
        staged = draft.read(STAGED_READINGS)
        if staged.isEmpty():
            return staged
        readings = quarantine_readings(draft, staged, screen=screen)
        if screen:
            readings = readings.filter(col("element").isin(*ELEMENTS))
        merge_readings(draft, readings, run_time or utc_now())
        draft.clear(STAGED_READINGS)
    return readings


def discard_staged(store: Store) -> DataFrame:
    """Truncate the staging table without merging and summarise the discarded rows per station."""
    with store.transaction() as draft:
        staged = draft.read(STAGED_READINGS)
        draft.clear(STAGED_READINGS)
    return staged.groupBy("station_id").agg(
        count("*").alias("discarded_rows"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def release_held(
    store: Store, run_time: datetime | None = None, *, screen: bool = False
) -> DataFrame:
    """Release and merge quarantined readings whose station is now in the catalogue.

    Returns every previously quarantined reading with its ``outcome``: ``held`` if it remains in
    quarantine, ``superseded`` if a newer reading for its cell was already merged or is released
    with it, and ``merged`` otherwise. See :func:`merge_staged` for ``screen``.
    """
    with ScratchFolder(store.spark) as scratch, store.transaction() as draft:
        quarantined = mark_orphans(draft.read(HELD_READINGS), draft.read(STATIONS))
        was_orphan = col("reason") == _UNKNOWN_STATION
        reason = when(was_orphan, _quarantine_reason(screen)).otherwise(col("reason"))
        revalidated = scratch.save(
            quarantined.withColumn("reason", reason).drop("orphan")
        )

        is_valid = col("reason").isNull()
        candidates = (
            revalidated.filter(is_valid)
            .select(*CELL_KEY, "seq")
            .union(draft.read(OVERTAKEN_CELLS))
        )
        latest_seqs = candidates.groupBy(*CELL_KEY).agg(F.max("seq").alias("newest"))
        outcome = when(~is_valid, "held").when(col("seq") < col("newest"), "superseded")
        classified = materialize(
            join_on_key(revalidated, latest_seqs, "left", also_on=["element"])
            .withColumn("outcome", outcome.otherwise("merged"))
            .drop("newest")
        )
        if not classified.filter(is_valid).isEmpty():
            to_merge = classified.filter(col("outcome") == "merged")
            if screen:
                to_merge = to_merge.filter(col("element").isin(*ELEMENTS))
            merge_fn = (
                merge_out_of_order
                if STREAMED_CELLS in draft.tables()
                else merge_readings
            )
            merge_fn(draft, to_merge, run_time or utc_now())
            draft.replace(HELD_READINGS, classified.filter(~is_valid))
            draft.clear(OVERTAKEN_CELLS)
    return classified


def quarantine_readings(
    draft: Version, readings: DataFrame, *, screen: bool = False
) -> DataFrame:
    """Write readings that fail validation to ``held_readings`` and return the valid ones."""
    with_orphan_flag = mark_orphans(readings, draft.read(STATIONS))
    with_reason = with_orphan_flag.withColumn("reason", _quarantine_reason(screen))
    valid_readings = with_reason.filter(col("reason").isNull()).select(
        *readings.columns
    )
    record_superseding_seqs(draft, valid_readings)
    draft.append(HELD_READINGS, with_reason.filter(col("reason").isNotNull()))
    return valid_readings


def record_superseding_seqs(draft: Version, incoming: DataFrame) -> None:
    """Record the latest incoming ``seq`` for each cell that has readings awaiting release.

    The daily table has no ``seq``, so a release needs this to detect superseded readings. It only
    applies after a station is added to the catalogue and before its readings are released.
    """
    if not draft.may_hold(HELD_READINGS):
        return
    pending = draft.read(HELD_READINGS).filter(col("reason") == _UNKNOWN_STATION)
    pending_cells = filter_known_stations(
        pending.select(*CELL_KEY), draft.read(STATIONS)
    )
    if not pending_cells.isEmpty():
        matched = join_on_key(
            incoming, pending_cells.distinct(), "left_semi", also_on=["element"]
        )
        draft.append(
            OVERTAKEN_CELLS, matched.groupBy(*CELL_KEY).agg(F.max("seq").alias("seq"))
        )


def merge_readings(draft: Version, readings: DataFrame, run_time: datetime) -> None:
    """Upsert readings from known stations into the daily table."""
    with ScratchFolder(draft.spark) as scratch:
        _merge_changes(
            draft, _save_changes(scratch, pivot_elements(readings)), run_time
        )


def merge_out_of_order(draft: Version, readings: DataFrame, run_time: datetime) -> None:
    """Like :func:`merge_readings`, but skip cells that have a newer entry in ``streamed_cells``."""
    partitions = find_partitions_to_rewrite(draft, STREAMED_CELLS, readings)
    state = draft.read(STREAMED_CELLS, parts=partitions)
    with ScratchFolder(draft.spark) as scratch:
        updated_state = _save_changes(scratch, pivot_newer_elements(readings, state))
        _merge_changes(draft, updated_state.filter("sent"), run_time)
        draft.replace(STREAMED_CELLS, updated_state, partitions)


def _save_changes(scratch: ScratchFolder, changes: DataFrame) -> DataFrame:
    """Materialise pivoted changes with each row's Spark partition ID and index in that partition.

    These give every new row a unique ID that is stable across retries and needs no global sort.
    """
    row_index = monotonically_increasing_id() % 2**_ROW_POSITION_BITS
    return scratch.save(
        changes.withColumns({"task": spark_partition_id(), "place": row_index})
    )


def _merge_changes(draft: Version, changes: DataFrame, run_time: datetime) -> None:
    """Upsert materialised changes, rewriting only the partitions that contain a matching key."""
    num_tasks, ids_per_task = changes.agg(F.max("task") + 1, F.max("place") + 1).first()
    if not num_tasks:
        return
    last_id = draft.last_serial(DAILY_WEATHER)
    new_id = col("task").cast("bigint") * ids_per_task + col("place") + (last_id + 1)
    changes_with_ids = with_defaults(
        changes.withColumn(DAILY_WEATHER.serial, new_id),
        draft.definition(DAILY_WEATHER),
    )
    partitions = find_partitions_to_rewrite(draft, DAILY_WEATHER, changes)
    merged = apply_changes(
        draft.read(DAILY_WEATHER, parts=partitions), changes_with_ids, run_time
    )
    draft.replace(
        DAILY_WEATHER,
        merged,
        partitions,
        last_serial=last_id + num_tasks * ids_per_task,
    )
    log.info(
        "merged; %d parts of %s were rewritten", len(partitions), DAILY_WEATHER.name
    )


def _quarantine_reason(screen: bool) -> Column:
    reason = when(col("orphan"), _UNKNOWN_STATION)
    return (
        reason.when(failed_quality_check(), "failed_quality_check")
        if screen
        else reason
    )
