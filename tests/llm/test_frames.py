"""Tests that the shared helpers give exact results regardless of partitioning or batching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from stationflow.llm.batches import slice_by_weight, rebatch_by_group
from stationflow.llm.frames import (
    bounded_sample,
    add_running_totals,
    restore_input_columns,
    nest_input_columns,
)
from stationflow.sources.scratch import ScratchFolder
from tests.build import collect_sorted_rows


def test_running_totals_match_window_sum_when_skewed_key_spans_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, NULL) AS key", "id % 5 AS n"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with ScratchFolder(spark) as scratch:
        actual_df = add_running_totals(
            df, col("key"), ["id"], {"before": col("n")}, scratch
        )
        expected_df = df.withColumn("before", zeroifnull(F.sum("n").over(window)))
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 40))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]


def test_output_column_replaces_input_column_with_same_name(spark):
    df = spark.range(1).selectExpr("1 AS Size", "2 AS `a.b`")
    assert restore_input_columns(
        nest_input_columns(df, size=lit(3)), "size"
    ).first().asDict() == {"size": 3, "a.b": 2}


def test_batches_are_split_at_group_boundaries_and_by_weight():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 3, 4])
    ]
    groups = [table["key"].to_pylist() for table in rebatch_by_group(batches, "key")]
    assert groups == [[1, 1, 1], [2, 2, 3, 3], [4]]
    assert list(slice_by_weight(np.array([4, 0, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
    ]
