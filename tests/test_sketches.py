"""Test that approximate counts and percentiles stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, date_from_unix_date

from stationflow.operators.sketches import estimate_coverage_counts
from stationflow.queries.climate import (
    HIGHS_BY_STATE_AND_MONTH_SQL,
    approx_high_percentiles,
)
from stationflow.queries.coverage import (
    EXACT_COVERAGE_COUNTS_SQL,
    approx_coverage_counts,
)
from tests.build import collect_sorted_rows
from tests.compare import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data", ["medium_dir", "awkward_dir", "empty_dir"]
)


@parametrize_datasets
def test_coverage_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = run_sql(EXACT_COVERAGE_COUNTS_SQL, data_dir)
    exact = [tuple(row.values()) for row in counts.to_pylist()]
    estimated = collect_sorted_rows(approx_coverage_counts(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.03) for row in exact
    ]


def test_coverage_counts_at_high_cardinality(spark):
    daily = spark.range(2_000_000, numPartitions=8).select(
        (col("id") % 200_000).cast("string").alias("station_id"),
        date_from_unix_date((col("id") / 200_000).cast("int")).alias("obs_date"),
    )
    for _, *counts in collect_sorted_rows(estimate_coverage_counts(daily)):
        assert counts == pytest.approx([2_000_000, 200_000, 10, 2_000_000], rel=0.03)


@parametrize_datasets
def test_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = {
        (row["state"], row["obs_month"]): np.array(row["highs"])
        for row in run_sql(HIGHS_BY_STATE_AND_MONTH_SQL, data_dir).to_pylist()
    }
    result = collect_sorted_rows(approx_high_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for state, month, count, *estimates in result:
        highs = groups[state, month]
        assert count == len(highs)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in highs
            assert (highs < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (highs <= estimate).sum() >= (quantile - 0.002) * count - 1
