"""A store of Parquet tables with atomic multi-table transactions.

Parquet can't be updated in place, and overwriting a directory is not atomic. A job therefore writes
new directories, then commits a small JSON manifest listing every table's current directories. A job
that stops early commits nothing, and readers never see a partial merge. Nothing is deleted.

    <root>/_commits/0000000007.json
    <root>/daily_weather/write-<id>/part=2010_1/part-*.parquet
    <root>/stations/write-<id>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stationflow.functions.dates import in_years
from stationflow.sources.filesystem import Folder
from stationflow.sources.layout import Layout, year_of_part
from stationflow.sources.literals import create_literal_df
from stationflow.tables import Table

Years = Collection[int] | None
Partitions = Collection[str] | None

_PARTITION_COLUMN = "part"


class ConcurrentModificationError(RuntimeError):
    """Another job committed first. This transaction was not committed; retry the job."""


class Store:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = self.root / "_commits"

    def exists(self) -> bool:
        return self._commits.exists()

    def read(self, table: Table, years: Years = None) -> DataFrame:
        """Read the current snapshot of a table; later commits don't affect the result."""
        return self.current().read(table, years)

    def current(self) -> Version:
        """Return the latest committed version of the store."""
        version = Version(self.root)
        if latest_commit := self._commits.last_name("[0-9]*.json"):
            version.load(self._commits.read_text(latest_commit))
        return version

    @contextmanager
    def transaction(self) -> Iterator[Version]:
        """Yield the next, uncommitted version, and commit it if the block exits without an error."""
        txn = self.current()
        base_manifest = txn.dump()
        yield txn
        if txn.dump() == base_manifest:
            return
        txn.number += 1
        try:
            self._commits.publish_text(f"{txn.number:010d}.json", txn.dump())
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root.path} was changed by another job"
            ) from error

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for use in ``spark.sql``."""
        version = self.current()
        for table in version.tables():
            version.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List the data directories that the current version doesn't reference.

        They are safe to delete once no job is running and no reader is using an older version.
        """
        version = self.current()
        referenced = {
            folder for table in version.tables() for folder in version.folders(table)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in self.root.subfolders():
            for write_dir in (
                f"{table}/{name}" for name in (self.root / table).subfolders()
            ):
                if write_dir in referenced_parents:
                    candidates += [
                        f"{write_dir}/{subdir}"
                        for subdir in (self.root / write_dir).subfolders()
                    ]
                elif write_dir.startswith(f"{table}/write-"):
                    candidates.append(write_dir)
        return [
            f"{self.root.path}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]


@dataclass
class _TableLocations:
    """A table's data locations: its own directories and any source paths it was cloned from."""

    definition: Table
    folders: list[str] = field(default_factory=list)
    cloned_paths: list[str] = field(default_factory=list)
    replaced_parts: list[str] = field(default_factory=list)
    last_serial: int | None = None


class Version:
    """A snapshot of a store. Changes to it take effect only when a transaction commits it.

    ``counters`` tracks load and stream progress, so that it is committed atomically with the data.
    ``layout`` defines the partitioning of all dated tables.
    """

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.number = 0
        self.counters: dict[str, int] = {}
        self.layout = Layout()
        self._root = root
        self._tables: dict[str, _TableLocations] = {}

    def dump(self) -> str:
        tables = [asdict(locations) for locations in self._tables.values()]
        manifest = {
            "number": self.number,
            "counters": self.counters,
            "layout": asdict(self.layout),
        }
        return json.dumps({**manifest, "tables": tables})

    def load(self, text: str) -> None:
        manifest = json.loads(text)
        self.number, self.counters = manifest["number"], manifest["counters"]
        # Legacy stores have no layout entry and are partitioned by year.
        self.layout = Layout(**manifest.get("layout", {"monthly": False}))
        for entry in manifest["tables"]:
            entry.pop("replaced_years", None)
            fields = entry.pop("definition")
            table = Table(**{**fields, "order": tuple(fields["order"])})
            self._tables[table.name] = _TableLocations(table, **entry)

    def tables(self) -> list[Table]:
        return [locations.definition for locations in self._tables.values()]

    def definition(self, table: Table) -> Table:
        """Return the stored, possibly migrated, definition, falling back to the declared one."""
        return self._contents(table).definition

    def folders(self, table: Table, parts: Partitions = None) -> list[str]:
        """List the directories of the table or the given partitions, relative to the root."""
        locations = self._contents(table)
        if parts is None or not locations.definition.year_of:
            return list(locations.folders)
        requested_parts = set(parts)
        return [
            folder
            for folder in locations.folders
            if part_of_folder(folder) in requested_parts
        ]

    def parts_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the partitions of a dated table that the rows of ``df`` belong to."""
        partitions_df = df.select(self.layout.part(table.year_of)).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def may_hold(self, table: Table, parts: Partitions = None) -> bool:
        """Return False if metadata alone shows that the table or the given partitions are empty."""
        return bool(self.folders(table, parts)) or self.is_clone(table)

    def is_clone(self, table: Table) -> bool:
        """Return whether the table still references data outside the store; see :meth:`clone`."""
        return bool(self._contents(table).cloned_paths)

    def read(
        self, table: Table, years: Years = None, parts: Partitions = None
    ) -> DataFrame:
        """Read a table, optionally pruned by year or partition. An unwritten table is empty."""
        locations = self._contents(table)
        ddl, folders = locations.definition.ddl, self.folders(table, parts)
        if years is not None:
            if not table.year_of:
                raise ValueError(f"{table.name} is not stored by date")
            folders = [
                folder
                for folder in folders
                if year_of_part(part_of_folder(folder)) in years
            ]
        dfs = []
        if folders:
            paths = (f"{self._root.path}/{folder}" for folder in folders)
            dfs.append(self.spark.read.schema(ddl).parquet(*paths))
        cloned_parts = (
            None if parts is None else set(parts).difference(locations.replaced_parts)
        )
        if locations.cloned_paths and cloned_parts != set():
            df = self.spark.read.schema(ddl).parquet(*locations.cloned_paths)
            if cloned_parts:
                year_filter = in_years(
                    table.year_of, set(map(year_of_part, cloned_parts))
                )
                df = df.filter(
                    year_filter & self.layout.in_parts(table.year_of, cloned_parts)
                )
            elif locations.replaced_parts:
                df = df.filter(
                    ~self.layout.in_parts(table.year_of, locations.replaced_parts)
                )
            dfs.append(
                df if years is None else df.filter(in_years(table.year_of, years))
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_literal_df(self.spark, [], ddl)
        )

    def last_serial(self, table: Table) -> int:
        """Return the highest assigned serial ID. Scans the table only if no writer recorded it."""
        recorded_serial = self._contents(table).last_serial
        if recorded_serial is not None:
            return recorded_serial
        return self.read(table).agg(F.max(table.serial)).first()[0] or 0

    def define(self, table: Table) -> None:
        """Create an empty table, or change the definition of an existing one."""
        self._tables.setdefault(table.name, _TableLocations(table)).definition = table

    def clone(self, table: Table, paths: list[str]) -> None:
        """Create a table as a shallow clone of external Parquet data, which is never modified.

        The clone is copy-on-write: only partitions that a job overwrites get their own files.
        """
        self._tables[table.name] = _TableLocations(table, cloned_paths=paths)

    def drop(self, table: Table) -> None:
        self._tables.pop(table.name, None)

    def clear(self, table: Table) -> None:
        """Truncate the table without resetting its recorded serial ID."""
        previous = self._contents(table)
        self._tables[table.name] = _TableLocations(
            previous.definition, last_serial=previous.last_serial
        )

    def append(
        self, table: Table, df: DataFrame, last_serial: int | None = None
    ) -> None:
        """Append rows. Writers that assign serial IDs pass the highest one as ``last_serial``."""
        self._write(table, df, last_serial)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        parts: Partitions = None,
        last_serial: int | None = None,
    ) -> None:
        """Overwrite the table or the given partitions. Rows for other partitions are appended."""
        if parts is None:
            self.clear(table)
        else:
            locations = self._contents(table)
            replaced = set(self.folders(table, parts))
            locations.folders = [
                folder for folder in locations.folders if folder not in replaced
            ]
            if locations.cloned_paths:
                locations.replaced_parts = sorted({*locations.replaced_parts, *parts})
        self._write(table, df, last_serial)

    def _contents(self, table: Table) -> _TableLocations:
        return self._tables.get(table.name) or _TableLocations(table)

    def _write(self, table: Table, df: DataFrame, last_serial: int | None) -> None:
        locations = self._tables.setdefault(table.name, _TableLocations(table))
        table = locations.definition
        write_dir = f"{table.name}/write-{uuid.uuid4().hex}"
        target = self._root / write_dir
        cast_exprs = (
            f"CAST(`{column}` AS {data_type})"
            for column, data_type in table.columns.items()
        )
        df = with_defaults(df, table).selectExpr(*cast_exprs)
        if table.year_of:
            # Rebalancing coalesces small partitions and splits those too large for one task.
            keyed_df = df.withColumn(_PARTITION_COLUMN, self.layout.part(table.year_of))
            sorted_df = keyed_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, *table.order)
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
            partition_dirs = (
                folder
                for folder in target.subfolders()
                if folder.startswith(f"{_PARTITION_COLUMN}=")
            )
            locations.folders += [f"{write_dir}/{subdir}" for subdir in partition_dirs]
        else:
            df.write.parquet(target.path)
            locations.folders.append(write_dir)
        locations.last_serial = last_serial


def part_of_folder(folder: str) -> str:
    return folder.rpartition("=")[2]


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add any columns missing from ``df`` for which the table declares a default."""
    missing_defaults = {
        name: value for name, value in table.defaults.items() if name not in df.columns
    }
    return df.withColumns(
        {name: lit(value) for name, value in missing_defaults.items()}
    )
