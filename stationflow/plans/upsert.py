"""Incremental writes whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, struct, trunc

from stationflow.sources.store import Version
from stationflow.tables import Table


def find_partitions_to_rewrite(
    version: Version, table: Table, rows: DataFrame
) -> list[str]:
    """Return the partitions that already contain the station, date and time of any of ``rows``.

    An upsert reads and overwrites only these; rows for other partitions are new and are appended.
    To find matches, the keys in the candidate partitions are encoded as bitmaps, one bit per date.
    """
    candidate_partitions = version.parts_of(table, rows)
    if not version.may_hold(table, candidate_partitions):
        return []
    month_key = ["station_id", trunc(table.year_of, "month").alias(table.year_of)]
    month_key += {"obs_minute"} & table.columns.keys()
    day_bit = expr(f"shiftleft(1, dayofmonth({table.year_of}) - 1)")
    existing = version.read(table, parts=candidate_partitions).select(
        *month_key, day_bit.alias("stored")
    )
    combined = rows.select(*month_key, day_bit.alias("sent")).unionByName(
        existing, allowMissingColumns=True
    )
    overlap_mask = bit_or("sent").bitwiseAND(bit_or("stored")).alias("shared")
    monthly_overlap = combined.groupBy(existing.columns[:-1]).agg(overlap_mask)
    return version.parts_of(table, monthly_overlap.filter(col("shared") != 0))


def append_if_absent(
    draft: Version,
    table: Table,
    rows: DataFrame,
    scan_filter: Column | None = None,
    ignoring: Sequence[str] = (),
) -> None:
    """Append only the rows missing from a ledger or quarantine table, making reruns idempotent.

    Args:
        scan_filter: A predicate that all ``rows`` satisfy, used to prune the scan of existing rows.
        ignoring: Columns to exclude when comparing against existing rows.
    """
    if draft.may_hold(table):
        existing = draft.read(table).filter(
            lit(True) if scan_filter is None else scan_filter
        )
        join_key = struct(
            *(name for name in existing.columns if name not in ignoring)
        ).alias("_entry")
        rows = rows.select("*", join_key).join(
            existing.select(join_key), "_entry", "left_anti"
        )
    draft.append(table, rows)
