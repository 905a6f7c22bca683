"""Streaming ingestion of archives from a watched directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.dates import utc_now
from stationflow.plans.load import LoadOptions, LoadRun, Precedence, not_in_ledger
from stationflow.sources.archives import ARCHIVE_SUFFIX, ArchiveFolder, own_name
from stationflow.sources.store import Store, Version
from stationflow.streaming.runner import FileStreamSource, start_stream

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def watch_archives(
    feed: FileStreamSource,
    stations_df: DataFrame,
    store: Store,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Atomically merge each new ``.gz`` file into the daily table, as a batch load would.

    If two files contain the same cell, the one whose name sorts last takes precedence regardless
    of arrival order, as tracked in ``cell_origins``. The result is therefore independent of file
    timestamps, batch sizes and restarts. Invalid or corrupt files are recorded in ``load_ledger``
    without stopping the stream. There is no watermark, since a correction may be for any date.
    Spark processes each file name only once, so a corrected yearly file needs a new name.
    """

    def load_files(txn: Version, new_files: Sequence[str]) -> None:
        folder = ArchiveFolder(store.spark, feed.folder)
        # Spark skips hidden and empty files, so list them explicitly to report them.
        skipped_files = not_in_ledger(txn, list(folder.unseen(folder.select().files)))
        if files := sorted({*new_files, *skipped_files}):
            run = LoadRun(
                folder, stations_df, LoadOptions(run_time=clock()), Precedence.FILE_NAME
            )
            run.load_group(txn, files)
            run.report.log()

    def load_batch(txn: Version, batch_df: DataFrame) -> None:
        load_files(txn, [own_name(unquote(name)) for (name,) in batch_df.collect()])

    with store.transaction() as txn:
        load_files(txn, [])
    reader = feed.reader(store.spark).format("binaryFile").schema(_FILE_COLUMNS)
    files_df = reader.load(feed.folder, pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
    return start_stream(files_df.select("_metadata.file_name"), feed, store, load_batch)
