"""Store creation, table compaction and schema evolution."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sources.layout import Layout
from stationflow.sources.store import Store, part_of_folder
from stationflow.tables import CORE_TABLES, ELEMENT_CODES, FLAG_LOOKUP_TABLES, Table


def create_store(
    store: Store,
    element_codes: DataFrame,
    flag_codes: DataFrame,
    layout: Layout = Layout(),
) -> None:
    """Drop all existing tables, create the seven core tables and populate the four lookup tables.

    Ledger, quarantine and streaming tables are dropped too, since they describe the old data.
    """
    with store.transaction() as draft:
        for table in draft.tables():
            draft.drop(table)
        draft.counters.clear()
        draft.layout = layout
        for table in CORE_TABLES:
            draft.define(table)
        draft.append(ELEMENT_CODES, element_codes)
        for flag_kind, table in FLAG_LOOKUP_TABLES.items():
            draft.append(table, flag_codes.filter(F.col("flag_kind") == flag_kind))


def compact_tables(store: Store, most_folders: int = 20) -> None:
    """Compact each table or partition fragmented across more than ``most_folders`` folders."""
    with store.transaction() as draft:
        for table in draft.tables():
            folders = draft.folders(table)
            if table.year_of:
                folder_counts = Counter(map(part_of_folder, folders))
                if partitions := [
                    name
                    for name, count in folder_counts.items()
                    if count > most_folders
                ]:
                    draft.replace(
                        table, draft.read(table, parts=partitions), partitions
                    )
            elif len(folders) > most_folders:
                draft.replace(table, draft.read(table).hint("rebalance"))


def change_layout(store: Store, layout: Layout) -> None:
    """Repartition all date-partitioned tables, e.g. when partitions get too big to rewrite often."""
    with store.transaction() as draft:
        if layout != draft.layout:
            partitioned = [
                (table, draft.read(table)) for table in draft.tables() if table.year_of
            ]
            draft.layout = layout
            for table, rows in partitioned:
                draft.replace(table, rows)


def add_column(
    store: Store,
    table: Table,
    name: str,
    data_type: str,
    default: bool | int | float | str | None,
) -> None:
    """Add a column, using ``default`` to backfill existing rows and fill later rows that omit it.

    This is a no-op if the column already exists.
    """
    with store.transaction() as draft:
        table_def = draft.definition(table)
        if name in table_def.columns:
            return
        rows = draft.read(table_def)
        columns = {**table_def.columns, name: data_type}
        defaults = {**table_def.defaults, name: default}
        draft.define(replace(table_def, columns=columns, defaults=defaults))
        draft.replace(table_def, rows)


def drop_column(
    store: Store, table: Table, name: str, *, rewrite: bool = False
) -> None:
    """Drop a column from the stored schema. By default, this is a metadata-only operation.

    The values remain in the data files until their partition is next rewritten, unless ``rewrite``
    forces an immediate rewrite. This is a no-op if the column doesn't exist.
    """
    with store.transaction() as draft:
        table_def = draft.definition(table)
        if name not in table_def.columns:
            return
        if name in (table_def.year_of, table_def.serial, *table_def.order):
            raise ValueError(
                f"{table_def.name} is laid out by {name}, so it can't be dropped"
            )
        columns = {
            col: data_type
            for col, data_type in table_def.columns.items()
            if col != name
        }
        defaults = {
            col: value for col, value in table_def.defaults.items() if col != name
        }
        draft.define(replace(table_def, columns=columns, defaults=defaults))
        if rewrite:
            draft.replace(table_def, draft.read(table_def))
