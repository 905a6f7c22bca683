"""Estimate DataFrame sizes from query plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which ignores filters and is inflated by most joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input table of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def known_bytes(df: DataFrame) -> int:
    """Return the smaller of the estimate and the largest input; 0 if an input size is unknown."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    max_input_size = input_bytes(df)
    return (
        min(max_input_size, estimated_bytes(df)) if max_input_size < default_size else 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def task_count(df: DataFrame) -> int:
    """Return the tasks per stage: the larger of shuffle partitions and default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
