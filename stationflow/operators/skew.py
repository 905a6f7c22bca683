"""Skew-resistant joins, aggregations and row expansions."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, FractionalType

from stationflow.sources.scratch import materialize
from stationflow.sources.sizes import (
    estimated_bytes,
    fits_broadcast,
    input_bytes,
    known_bytes,
    task_count,
)

_LEFT_JOINS = ("inner", "left", "left_semi", "left_anti")
_FEWEST_SALTS = 8
_FACT_BYTES_PER_COPIED_BYTE = 10
_SAMPLE_SHARE = 0.01
_HOT_KEYS_SOUGHT = 100
_FEWEST_HOT_ROWS = 10_000
_SMALLEST_SPLIT_BYTES = 4 << 20
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TASK = 500_000


def materialise_if_large(dimension: DataFrame) -> DataFrame:
    """Materialise a dimension estimated to be too large to broadcast, to get its actual size.

    The estimate ignores filters and aggregates. Materialising is cheaper than shuffling the facts.
    """
    return dimension if fits_broadcast(dimension) else materialize(dimension)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``dimension`` with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise a salted join spreads each hot key
    over several tasks, using more salts the smaller the dimension is relative to the facts.
    Salting also forces a plain shuffle on both sides whose partitioning no later stage can reuse,
    which adaptive query execution (AQE) requires to split any remaining skewed partitions.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        salt_by: Columns hashed to compute the salt. Defaults to all atomic, non-fractional columns.
    """
    if fits_broadcast(dimension):
        return _join(facts, broadcast(dimension), on, how)
    return _salted_join(
        facts, dimension, on, how, lit(_salt_count(facts, dimension)), salt_by
    )


def balanced_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`lookup`, for a ``per_key`` table that is too large to replicate for every salt.

    Hot keys are detected by sampling ``rows``, and only those are salted, across all tasks. The
    sample affects partitioning, never the result. It runs eagerly, so ``rows`` should be a stored
    table or cheap to compute.
    """
    if fits_broadcast(per_key):
        return _join(rows, broadcast(per_key), on, how)
    # Cast so that equal keys have the same hash on both sides, even if one has a narrower type.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    num_tasks = task_count(rows)
    hot_keys = [] if fits_broadcast(rows) else _find_hot_keys(rows, key_hash, num_tasks)
    if not hot_keys:
        return _join(rows, per_key, on, how)
    num_salts = when(key_hash.isin(hot_keys), 4 * num_tasks).otherwise(1)
    return _salted_join(rows, per_key, on, how, num_salts, salt_by)


def bounded_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column],
    together: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by a high-cardinality ``key`` in bounded memory.

    A plain ``groupBy`` holds every key of an input split in memory, and a well-compressed split has
    tens of millions. This repartitions by row count first and pre-aggregates only the hot keys.
    Both the row count and the hot keys are estimated from a sample, as in :func:`balanced_join`.

    Args:
        aggregates: One expression per non-key column of ``rows``, aliased to that column's name.
            Each must be safe to reapply to its own partial results.
        together: Key columns to repartition by. Defaults to the whole key.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*aggregates)

    if fits_broadcast(rows):
        return aggregate(rows)
    key_hash = xxhash64(*together or key)
    total_rows, key_counts = _estimate_key_frequencies(rows, key_hash)
    num_tasks = estimate_partition_count(rows.sparkSession, total_rows)
    if hot_keys := _keys_over_skew_threshold(
        total_rows, key_counts, max(num_tasks, task_count(rows))
    ):
        rows = rows.filter(~key_hash.isin(hot_keys)).unionByName(
            aggregate(rows.filter(key_hash.isin(hot_keys)))
        )
    return aggregate(rows.repartition(num_tasks, *together or key))


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that uses all cores and lets each task sort or group in memory."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / _ROWS_PER_TASK))


def repartition_across_cores(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The partition count is explicit to prevent AQE from coalescing the partitions.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_splits = input_bytes(rows) // _SMALLEST_SPLIT_BYTES
    return rows.repartition(max(num_cores, min(max_splits, task_count(rows))), *by)


def repartition_if_small(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition a table if scanning it would use fewer than half of the cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = 2 * estimated_bytes(rows) < num_cores * _SMALLEST_SPLIT_BYTES
    return repartition_across_cores(rows, *by) if is_small else rows


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive count in ``count_col``, adding a 1-based ``copy_no``.

    This restores duplicates after processing distinct rows. Large counts are split into chunks
    first, so that no single task writes all copies of a row.
    """
    chunk_starts = sequence(
        lit(1).cast("bigint"), col(count_col), lit(_COPIES_PER_CHUNK)
    )
    chunks = rows.withColumn("_first", explode(chunk_starts))
    chunk_end = least(col("_first") + (_COPIES_PER_CHUNK - 1), col(count_col))
    copy_no = explode(sequence(col("_first"), chunk_end))
    return (
        repartition_across_cores(chunks, *_deterministic_columns(chunks))
        .withColumn("copy_no", copy_no)
        .drop("_first")
    )


def keep_latest_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the row with the largest ``order`` per key. Spark also applies the limit pre-shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(desc, order))
    )
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Equi-join two DataFrames, preserving the left side's column order."""
    if how not in _LEFT_JOINS:
        raise ValueError(f"how must be one of {_LEFT_JOINS}, not {how!r}")
    joined = left.join(right, list(on), how)
    ordered_columns = dict.fromkeys(left.columns + joined.columns)
    return joined.selectExpr(*(f"`{name}`" for name in ordered_columns))


def _salt_count(facts: DataFrame, dimension: DataFrame) -> int:
    """Choose up to one salt per task, targeting a replicated dimension 10% of the facts' size."""
    fact_bytes_per_salt = _FACT_BYTES_PER_COPIED_BYTE * max(
        estimated_bytes(dimension), 1
    )
    return max(
        _FEWEST_SALTS, min(known_bytes(facts) // fact_bytes_per_salt, task_count(facts))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    num_salts: Column,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join on key and salt, hashing each left row to a salt and replicating right rows per salt."""
    salted = left.withColumn(
        "_salt", pmod(F.hash(*salt_by or _deterministic_columns(left)), num_salts)
    )
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to hash-partition by.

    A retried task must send its rows to the same partitions, or rows are lost or duplicated.
    Floating-point sums and collected lists can differ between attempts.
    """
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]


def _find_hot_keys(rows: DataFrame, key: Column, num_tasks: int) -> list[int]:
    """Return the most frequent ``key`` values that exceed half the average row count per task."""
    return _keys_over_skew_threshold(*_estimate_key_frequencies(rows, key), num_tasks)


def _estimate_key_frequencies(
    rows: DataFrame, key: Column
) -> tuple[float, dict[int, float]]:
    """Estimate the total row count and the counts of the most frequent ``key`` values."""
    sample = rows.select(key.alias("key")).sample(_SAMPLE_SHARE, seed=0)
    sample_size, top_keys = sample.selectExpr(
        "count(*)", f"approx_top_k(key, {_HOT_KEYS_SOUGHT})"
    ).first()
    return sample_size / _SAMPLE_SHARE, {
        value: count / _SAMPLE_SHARE for value, count in top_keys
    }


def _keys_over_skew_threshold(
    total_rows: float, key_counts: dict[int, float], num_tasks: int
) -> list[int]:
    threshold = max(total_rows / num_tasks / 2, _FEWEST_HOT_ROWS)
    return [value for value, count in key_counts.items() if count > threshold]
