"""SparkSession setup with defaults tuned for stationflow jobs."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

# These settings never affect results. Cluster size, memory and the shared checkpoint directory are
# left to spark-submit and spark-defaults.conf.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of these tables holds about 200,000 rows, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # A load overflows the default codegen cache, and streams reuse those classes every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # List up to this many directories on the driver, which is faster than one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This works on a single machine or a shared mount. Otherwise, install the package on the workers
    or use ``--py-files``.
    """
    import_root = str(Path(__file__).resolve().parents[1])
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the library defaults.

    ``memory``, such as ``"8g"``, sets the driver memory of a local session launched from Python.
    """
    builder = SparkSession.builder.appName("stationflow")
    if master:
        builder = builder.master(master)
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
