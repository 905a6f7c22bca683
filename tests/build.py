"""Helpers for building small test tables, archives and snapshots."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.scratch import materialize
from stationflow.sources.store import Store
from stationflow.streaming.runner import FileStreamSource
from stationflow.tables import DAILY_WEATHER, STAGED_READINGS, STATIONS, Table

DEFAULT_DATE = date(2010, 1, 24)
EARLIER = datetime(2012, 1, 23, 6)
LATER = datetime(2012, 1, 24, 6)

_mtime_counter = count(1_600_000_000)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(7,4)": pa.decimal128(7, 4),
    "decimal(5,1)": pa.decimal128(5, 1),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(10,1)": pa.decimal128(10, 1),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, except a leading ID, which counts from 1."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
    )
    has_id = schema.types[0] == pa.int64()
    records = []
    for row_id, row in enumerate(rows, start=1):
        record = {schema.names[0]: row_id, **row} if has_id else dict(row)
        for field in schema:
            if pa.types.is_decimal(field.type) and record.get(field.name) is not None:
                record[field.name] = Decimal(
                    f"{record[field.name]:.{field.type.scale}f}"
                )
        records.append(record)
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build staged readings, defaulting to TMAX for station A on ``DEFAULT_DATE``."""
    defaults = {"station_id": "A", "obs_date": DEFAULT_DATE, "element": "TMAX"}
    return make_df(spark, STAGED_READINGS, ({**defaults, **row} for row in rows))


def make_daily_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build daily rows, defaulting to station A on ``DEFAULT_DATE``."""
    return make_df(
        spark,
        DAILY_WEATHER,
        ({"station_id": "A", "obs_date": DEFAULT_DATE, **row} for row in rows),
    )


def make_daily_history_df(spark: SparkSession, num_days: int) -> DataFrame:
    """Materialize station A's daily rows back from ``DEFAULT_DATE``; ``tmax`` is the day offset."""
    rows = (
        {"obs_date": DEFAULT_DATE - timedelta(offset), "tmax": offset, "tmin": -offset}
        for offset in range(num_days)
    )
    return materialize(make_daily_df(spark, *rows))


def stations(spark: SparkSession, *ids: str) -> DataFrame:
    return make_df(
        spark,
        STATIONS,
        ({"station_id": station_id, "state": "CO"} for station_id in ids),
    )


def append_rows(store: Store, table: Table, df: DataFrame) -> None:
    with store.transaction() as txn:
        txn.append(table, df)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_archive(folder: Path, name: str, lines: Sequence[str]) -> None:
    folder.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    (folder / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )


def write_corrupt_archives(folder: Path, lines: Sequence[str]) -> dict[str, str]:
    """Write synthetic corrupt or misnamed archives; return each one's expected error substring."""
    valid_gzip = gzip.compress("".join(f"{line}\n" for line in lines).encode())
    invalid_archives = {
        "2010_cut.gz": (valid_gzip[:-20], "cut"),
        "2010_no_end.gz": (valid_gzip[:-4], "cut"),
        "2010_second_member_cut.gz": (valid_gzip + valid_gzip[:30], "cut"),
        "2010_checksum.gz": (valid_gzip[:-8] + bytes(4) + valid_gzip[-4:], "corrupt"),
        "2010_not_gzip.gz": (b"<html>Not found</html>", "corrupt"),
        "2010_void.gz": (b"", "no bytes"),
        **dict.fromkeys(
            ("_2010.gz", ".2010.gz", "2010 12:00.gz"), (valid_gzip, "name")
        ),
    }
    for name, (content, _) in invalid_archives.items():
        (folder / name).write_bytes(content)
    return {
        name: expected_error for name, (_, expected_error) in invalid_archives.items()
    }


def deliver_rows(
    source: FileStreamSource, *rows: dict, table: Table = STAGED_READINGS
) -> None:
    """Write a Parquet file to the stream's source folder with a monotonically increasing mtime."""
    mtime = next(_mtime_counter)
    path = Path(source.folder, f"{mtime}.parquet")
    defaults = {
        "station_id": "A",
        "obs_date": DEFAULT_DATE,
        "element": "TMAX",
        "created_at": LATER,
    }
    pq.write_table(make_arrow_table(table, ({**defaults, **row} for row in rows)), path)
    os.utime(path, (mtime, mtime))


def deliver_archive(
    source: FileStreamSource, name: str, lines: list[str], mtime: int | None = None
) -> None:
    write_archive(Path(source.folder), name, lines)
    os.utime(Path(source.folder, name), (mtime or next(_mtime_counter),) * 2)


def write_snapshot(folder: Path, tables: Iterable[tuple[Table, Iterable[dict]]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables:
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)
