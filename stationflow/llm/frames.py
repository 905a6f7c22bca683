"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from stationflow.sources.scratch import ScratchFolder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a join and sort key for documents: ``doc_id`` (nulls last), then a hash of the text.

    Rows share a key only if both match. The key is a struct, so joins on it are null-safe.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("content"),
    )


def nest_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with ``working_columns``."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def restore_input_columns(nested_df: DataFrame, *result_columns: str) -> DataFrame:
    """Unnest the input columns and add ``result_columns``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(columns | {name: col(name) for name in result_columns}).values()
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows, taking those with the smallest ``key`` hash.

    Rows are pre-filtered by hash, so only about twice the sample size reaches the sort.
    """
    key_hash = pmod(xxhash64(key), lit(1 << 62))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * (1 << 62)))
        .orderBy(key_hash, key)
        .limit(size)
    )


def add_running_totals(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    scratch: ScratchFolder,
) -> DataFrame:
    """Add a per-group running total, excluding the current row, for each entry in ``totals``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, summed
    within each partition, and then offset by the group's total from preceding partitions. Only a
    partition's first group can start earlier, so there is at most one offset row per partition.
    """
    partitioned = (
        df.withColumns(
            {
                "_group": group_key,
                **{f"_{name}": value for name, value in totals.items()},
            }
        )
        .repartitionByRange("_group", *order_by)
        .withColumn("_range", spark_partition_id())
    )
    preceding_rows = _preceding_rows_window(["_range", "_group"], order_by)
    local_totals = scratch.save(
        partitioned.withColumns(
            {name: F.sum(f"_{name}").over(preceding_rows) for name in totals}
        )
        .withColumn("_part", struct("_group", "_range"))
        .drop("_group", "_range")
    )
    preceding_ranges = _preceding_rows_window(["_part._group"], ["_part._range"])
    offsets = (
        local_totals.groupBy("_part")
        .agg(*(F.sum(f"_{name}").alias(name) for name in totals))
        .select(
            "_part",
            *(F.sum(name).over(preceding_ranges).alias(f"_{name}") for name in totals),
        )
        .dropna(how="all", subset=[f"_{name}" for name in totals])
    )
    temp_columns = [f"_{name}" for name in totals]
    return (
        local_totals.drop(*temp_columns)
        .join(broadcast(offsets), "_part", "left")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_{name}") for name in totals}
        )
        .drop("_part", *temp_columns)
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
