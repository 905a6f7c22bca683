"""Upsert long-format readings into the wide daily table at cell level.

The merge key is station, date and time, with null-safe matching on time. For each key and element,
the reading with the highest ``seq`` is used, regardless of its flags. An absent element leaves its
cell unchanged, while a null value clears it; the ``has_*`` columns distinguish the two cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    trunc,
    when,
)

from stationflow.functions.dates import timestamp_ntz_literal
from stationflow.operators.days import day_bitmask, has_day, with_block
from stationflow.operators.skew import (
    balanced_join,
    bounded_aggregate,
    keep_latest_per_key,
    lookup,
    materialise_if_large,
)
from stationflow.sources.sizes import fits_broadcast
from stationflow.tables import (
    CELL_KEY,
    DAILY_KEY,
    ELEMENT_TO_MEASURE,
    MEASURES,
    STATION_DAY_KEY,
)

# Null times are replaced with a sentinel outside the int range to make joins null-safe.
_NULL_TIME_SENTINEL = -(2**31) - 1
_JOIN_KEY = [*STATION_DAY_KEY, "_time"]


def latest_observations(readings: DataFrame) -> DataFrame:
    """Return the latest reading per key and element, including its flags and other columns."""
    return keep_latest_per_key(readings, CELL_KEY, "seq")


def pivot_elements(readings: DataFrame) -> DataFrame:
    """Pivot to one row per key, with the latest value and a presence flag per supported element.

    Deduplication and pivoting share one aggregation, so there is a single shuffle of partially
    aggregated rows. A key with only unsupported elements still gets a row.
    """
    measure_seqs = _seq_by_measure()
    presence_flags = (
        bool_or(seq.isNotNull()).alias(f"has_{name}")
        for name, seq in measure_seqs.items()
    )
    return readings.groupBy(*DAILY_KEY).agg(
        *_latest_value_aggregates(measure_seqs), *presence_flags
    )


def pivot_newer_elements(readings: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Pivot like :func:`pivot_elements`, allowing for out-of-order readings.

    ``high_water_marks`` holds the highest ``<measure>_seq`` merged so far per key. The result
    updates those values, flags an element as present only if it is newer, and sets ``sent`` for
    keys that occur in ``readings``.
    """
    measure_seqs = _seq_by_measure()
    presence_flags, max_seqs = [], []
    for name, seq in measure_seqs.items():
        incoming_seq = F.max(seq)
        stored_seq = F.max(f"{name}_seq")
        presence_flags.append(
            coalesce(incoming_seq > stored_seq, incoming_seq.isNotNull()).alias(
                f"has_{name}"
            )
        )
        max_seqs.append(greatest(incoming_seq, stored_seq).alias(f"{name}_seq"))
    in_batch = (count("seq") > 0).alias("sent")
    combined = readings.unionByName(high_water_marks, allowMissingColumns=True)
    return combined.groupBy(*DAILY_KEY).agg(
        *_latest_value_aggregates(measure_seqs), *presence_flags, *max_seqs, in_batch
    )


def join_on_key(
    df: DataFrame, lookup_df: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using null-safe matching on time."""
    right = _with_time_key(lookup_df).drop("obs_minute")
    return balanced_join(_with_time_key(df), right, [*_JOIN_KEY, *also_on], how).drop(
        "_time"
    )


def stored_measures(daily: DataFrame) -> DataFrame:
    """Select the key, ``daily_id`` and measures. A row with a null id is treated as the oldest."""
    daily_id = coalesce("daily_id", lit(-(2**63))).alias("daily_id")
    return daily.select(*DAILY_KEY, daily_id, *MEASURES)


def last_row_aggregates() -> list[Column]:
    """Return aggregates that select the latest :func:`stored_measures` row by ``daily_id``."""
    measures = (max_by(measure, "daily_id").alias(measure) for measure in MEASURES)
    return [F.max("daily_id").alias("daily_id"), *measures]


def with_stored_value(cells: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``stored_value`` for each key and element, taken from the key's latest daily row.

    Daily rows are filtered to the station-months in ``cells`` and joined without unpivoting.
    """
    relevant_daily = lookup(daily, _station_months(cells), ["station_id"]).filter(
        _in_months()
    )
    keyed = _with_time_key(stored_measures(relevant_daily)).drop("obs_minute")
    latest = bounded_aggregate(keyed, _JOIN_KEY, last_row_aggregates())
    stored = latest.select(*_JOIN_KEY, struct(*MEASURES).alias("_stored"))
    values = (
        when(col("element") == element, col("_stored")[measure])
        for element, measure in ELEMENT_TO_MEASURE.items()
    )
    joined = balanced_join(_with_time_key(cells), stored, _JOIN_KEY, "left")
    return joined.select(*cells.columns, coalesce(*values).alias("stored_value"))


def filter_new_keys(changes: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the rows of ``changes``, one per key, whose key is not in the daily table.

    Existing keys are compressed to bitmasks, with one bit per date, before the shuffle.
    """
    block_key = ["block", "station_id", "_time"]
    bitmasks = with_block(_with_time_key(daily)).groupBy(*block_key).agg(day_bitmask())
    joined = with_block(_with_time_key(changes)).join(bitmasks, block_key, "left")
    return joined.filter(~has_day()).select(*changes.columns)


def update_measures(
    daily: DataFrame, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the measures present in ``changes`` in every daily row with a matching key.

    Updated rows have ``modified_at`` set to ``run_time``, even if no value changed.
    """
    presence_flags = {measure: col(f"has_{measure}") for measure in MEASURES}
    new_values = (col(measure).alias(f"new_{measure}") for measure in MEASURES)
    updates = {
        measure: when(presence_flags[measure], col(f"new_{measure}")).otherwise(
            col(measure)
        )
        for measure in MEASURES
    }
    is_updated = reduce(or_, presence_flags.values())
    updates["modified_at"] = when(
        is_updated, timestamp_ntz_literal(run_time)
    ).otherwise(col("modified_at"))
    joined = join_on_key(
        daily, changes.select(*DAILY_KEY, *new_values, *presence_flags.values()), "left"
    )
    return joined.withColumns(updates).select(*daily.columns)


def apply_changes(
    daily: DataFrame, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the pivoted ``changes`` into ``daily``: update existing rows and insert new keys.

    Inserted rows take any additional ``daily`` columns, such as ``daily_id``, from ``changes``.

    Uses a left join plus an anti join rather than a full outer join, which Spark can neither
    broadcast when the batch is small nor split when an existing key is skewed. For large batches,
    rows in station-months with no changes bypass both joins.
    """
    affected, unaffected = _split_by_months(daily, changes)
    audit_columns = dict.fromkeys(
        ("created_at", "modified_at"), timestamp_ntz_literal(run_time)
    )
    inserts = (
        filter_new_keys(changes, affected)
        .withColumns(audit_columns)
        .select(*daily.columns)
    )
    merged = update_measures(affected, changes, run_time).unionByName(inserts)
    return merged if unaffected is None else merged.unionByName(unaffected)


def preview_merge(daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Dry-run a merge, listing an ``insert`` per new key and each cell to fill, erase or change."""
    stored = daily.select(
        *DAILY_KEY, "daily_id", *(col(m).alias(f"old_{m}") for m in MEASURES)
    )
    changes = pivot_elements(readings)
    cells = (
        struct(
            lit(element).alias("element"),
            col(f"has_{measure}").alias("sent"),
            col(f"old_{measure}").alias("old_value"),
            col(measure).alias("new_value"),
        )
        for element, measure in ELEMENT_TO_MEASURE.items()
    )
    old, new = col("old_value"), col("new_value")
    action = when(old.isNull(), "fill").when(new.isNull(), "erase").otherwise("change")
    updates = (
        join_on_key(stored, changes, "inner")
        .select(*DAILY_KEY, "daily_id", inline(array(*cells)))
        .filter(col("sent") & ~old.eqNullSafe(new))
        .select(*DAILY_KEY, "daily_id", "element", action.alias("action"), old, new)
    )
    inserts = filter_new_keys(changes, daily).select(
        *DAILY_KEY, lit("insert").alias("action")
    )
    return updates.unionByName(inserts, allowMissingColumns=True)


def _seq_by_measure() -> dict[str, Column]:
    """Map each measure to a column that is ``seq`` for readings of its element, otherwise null."""
    return {
        measure: when(col("element") == element, col("seq"))
        for element, measure in ELEMENT_TO_MEASURE.items()
    }


def _latest_value_aggregates(measure_seqs: dict[str, Column]) -> list[Column]:
    return [
        max_by("value", seq).alias(measure) for measure, seq in measure_seqs.items()
    ]


def _split_by_months(
    daily: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``daily`` into the station-months affected by ``changes`` and the rest.

    Returns ``(daily, None)`` if splitting would not avoid a shuffle.
    """
    if fits_broadcast(changes) or not fits_broadcast(
        months := _station_months(changes)
    ):
        return daily, None
    joined = lookup(daily, months, ["station_id"], "left")
    return joined.filter(_in_months()).drop("_months"), joined.filter(
        ~_in_months()
    ).drop("_months")


def _station_months(df: DataFrame) -> DataFrame:
    """Return one row per station, with its distinct observation months in ``_months``."""
    months = df.select(
        "station_id", trunc("obs_date", "month").alias("month")
    ).distinct()
    sorted_months = sort_array(collect_list("month")).alias("_months")
    return materialise_if_large(months.groupBy("station_id").agg(sorted_months))


def _in_months() -> Column:
    return array_contains("_months", trunc("obs_date", "month")).eqNullSafe(True)


def _with_time_key(df: DataFrame) -> DataFrame:
    time_key = coalesce(col("obs_minute").cast("bigint"), lit(_NULL_TIME_SENTINEL))
    return df.withColumn("_time", time_key)
