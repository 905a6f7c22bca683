"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stationflow.session import is_local_mode
from stationflow.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A uniquely named temporary directory under the shared directory.

    As a context manager, it is deleted on exit. Otherwise it remains available to lazy DataFrames
    that still read from it, until the shared directory's retention policy removes it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_folder(spark)}/stationflow-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def save(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Materialize ``rows`` to Parquet and read them back with no lineage and a known size.

        Args:
            by: A column to partition by, so that filters on it can prune partitions.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        # Parquet v2 delta-encodes increasing line and row numbers, so they take very little space.
        rows.write.option("parquet.writer.version", "v2").parquet(path, partitionBy=by)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Save ``rows`` to a scratch directory that outlives the call; see :meth:`ScratchFolder.save`."""
    return ScratchFolder(rows.sparkSession).save(rows)
