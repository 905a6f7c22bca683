"""Replay stored data through a stream to backfill a store or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stationflow.sources.archives import own_name, pack_archives
from stationflow.sources.filesystem import Folder
from stationflow.sources.scratch import ScratchFolder
from stationflow.streaming.runner import FileStreamSource

StartStream = Callable[[FileStreamSource], StreamingQuery]


def replay_rows_in_batches(
    df: DataFrame, id_column: str, start_query: StartStream, deliveries: int = 2
) -> None:
    """Replay all rows in ``deliveries`` batches, restarting the stream for each one.

    Rows are assigned to batches by a hash of ``id_column``, so they arrive out of order. Each batch
    is written separately, since a task that writes to several directories sorts all its rows.
    """
    with ScratchFolder(df.sparkSession) as scratch:
        batches = []
        for batch_index in range(deliveries):
            batch_df = df.filter(
                pmod(xxhash64(id_column), lit(deliveries)) == batch_index
            )
            if not batch_df.isEmpty():
                staging_dir = scratch / f"lot-{batch_index}"
                batch_df.write.parquet(staging_dir.path)
                batches.append((staging_dir, staging_dir.part_files()))
        _run_deliveries(scratch, batches, start_query, keep_names=False)


def replay_archives(
    lines_df: DataFrame, start_query: StartStream, deliveries: int = 2
) -> None:
    """Replay archive lines as files in name order, restarting the stream for each batch."""
    with pack_archives(lines_df) as staging_dir, ScratchFolder(
        lines_df.sparkSession
    ) as scratch:
        file_names = sorted(staging_dir.file_sizes(), key=own_name)
        boundaries = [
            len(file_names) * index // deliveries for index in range(deliveries + 1)
        ]
        batches = [
            (staging_dir, file_names[start:end]) for start, end in pairwise(boundaries)
        ]
        _run_deliveries(scratch, batches, start_query, keep_names=True)


def _run_deliveries(
    scratch: ScratchFolder,
    batches: Sequence[tuple[Folder, list[str]]],
    start_query: StartStream,
    keep_names: bool,
) -> None:
    input_dir = (scratch / "inbox").create()
    feed = FileStreamSource(input_dir.path, (scratch / "checkpoint").path)
    for batch_index, (staging_dir, file_names) in enumerate(batches):
        for name in file_names:
            staging_dir.move(
                name, input_dir, name if keep_names else f"{batch_index}-{name}"
            )
        start_query(feed).awaitTermination()
