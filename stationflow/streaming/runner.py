"""Apply micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stationflow.sources.filesystem import Folder
from stationflow.sources.store import Store, Version
from stationflow.tables import Table


@dataclass(frozen=True)
class FileStreamSource:
    """A watched directory. Files must be moved in atomically, and are processed oldest first.

    Attributes:
        checkpoint: The checkpoint location; use one directory per stream and store.
        files_per_batch: The maximum number of files per micro-batch, or None for no limit.
        interval: The trigger interval, e.g. ``"5 minutes"``. None processes available files and stops.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files more than a week older than the newest one it has seen.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit)

    def rows(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the directory's Parquet files as a stream with the table's declared schema."""
        return self.reader(spark).schema(table.ddl).parquet(self.folder)


def start_stream(
    stream_df: DataFrame,
    feed: FileStreamSource,
    store: Store,
    process_batch: Callable[[Version, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch in its own transaction.

    The batch ID is committed atomically with the batch's writes. If the stream stops between that
    commit and its checkpoint, Spark replays the batch, which is recognised by its ID and skipped.
    """
    checkpoint = Folder(store.spark, feed.checkpoint)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        counter_key = "stream " + json.loads(checkpoint.read_text("metadata"))["id"]
        with store.transaction() as txn:
            if batch_id <= txn.counters.get(counter_key, -1):
                # Spark's state store advances only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch_df)
            txn.counters[counter_key] = batch_id

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", feed.checkpoint).start()
