"""Read-only access to a data directory: a store, or a snapshot of ``<table>.parquet`` entries."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationflow.functions.dates import in_years
from stationflow.sources.filesystem import Folder
from stationflow.sources.layout import Layout
from stationflow.sources.scratch import ScratchFolder
from stationflow.sources.store import Store
from stationflow.tables import (
    DAILY_WEATHER,
    FLAG_CODES,
    FLAG_LOOKUP_TABLES,
    STATION_LISTS,
    Table,
)


class Dataset:
    """A consistent, point-in-time view of the tables in a data directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        store = Store(spark, folder)
        if not store.root.exists():
            raise FileNotFoundError(f"no such data folder: {folder}")
        self._version = store.current() if store.exists() else None

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to the given years."""
        if self._version:
            return self._version.read(table, years)
        df = self.spark.read.schema(table.ddl).parquet(self._snapshot_path(table))
        return df if years is None else df.filter(in_years(table.year_of, years))

    def station_list(self, name: str) -> DataFrame:
        """Return the ``station_id`` values in the named station list."""
        return (
            self.read(STATION_LISTS)
            .filter(col("list_name") == name)
            .select("station_id")
        )

    def flag_codes(self) -> DataFrame:
        """Return the union of the three flag lookup tables, labelled by ``flag_kind``."""
        if not self._version:
            return self.read(FLAG_CODES)
        lookup_dfs = (
            self.read(table).withColumn("flag_kind", lit(kind))
            for kind, table in FLAG_LOOKUP_TABLES.items()
        )
        return reduce(DataFrame.unionByName, lookup_dfs)

    def copy_to(self, store: Store, *tables: Table) -> None:
        """Overwrite the given tables in ``store`` with the data from this dataset."""
        with store.transaction() as txn:
            for table in tables:
                txn.replace(table, self.read(table))

    def working_copy(self, *tables: Table) -> Store:
        """Create a store in the shared scratch directory for running a job in isolation.

        Its tables are copy-on-write, so the cost of creating it is independent of data size.
        """
        store = Store(self.spark, ScratchFolder(self.spark).path)
        with store.transaction() as txn:
            txn.layout = self._layout()
            for table in tables:
                if not self._version:
                    txn.clone(table, [self._snapshot_path(table)])
                elif self._version.is_clone(table):
                    txn.append(self._version.definition(table), self.read(table))
                else:
                    paths = [
                        f"{self.folder}/{subdir}"
                        for subdir in self._version.folders(table)
                    ]
                    txn.clone(self._version.definition(table), paths)
        return store

    def _layout(self) -> Layout:
        if self._version:
            return self._version.layout
        return Layout.for_bytes(
            Folder(self.spark, self._snapshot_path(DAILY_WEATHER)).total_bytes()
        )

    def _snapshot_path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
