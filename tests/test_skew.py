"""Test that skew-aware joins match a plain join and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
)

from stationflow.operators import skew
from stationflow.operators.merge import pivot_elements, update_measures
from stationflow.operators.skew import (
    balanced_join,
    lookup,
    materialise_if_large,
    repeat_rows,
)
from stationflow.sources.literals import create_literal_df
from stationflow.sources.sizes import fits_broadcast
from tests import build
from tests.build import LATER, collect_sorted_rows
from tests.costs import count_shuffled_rows

NUM_ROWS = 60_000
HOT_KEY_CONDITION = "id % 3 = 0"


def get_max_partition_fraction(df: DataFrame) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def facts(spark) -> DataFrame:
    key = when(expr(HOT_KEY_CONDITION), 0).when(col("id") % 100 != 1, col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=4).withColumn("key", key)


@pytest.fixture
def dimension(spark) -> DataFrame:
    keys = [None, *range(0, 2000, 2)]
    return create_literal_df(
        spark, ((key, f"name {key}") for key in keys), "key bigint, name string"
    )


@pytest.fixture
def fixed_partitions(configure, no_broadcast) -> None:
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("join", [lookup, balanced_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, no_broadcast, join, how):
    salted = join(facts, dimension, ["key"], how)
    assert salted.columns[:2] == facts.columns
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(dimension, "key", how), *salted.columns
    )


@pytest.mark.parametrize("join", [lookup, balanced_join])
def test_hot_key_is_distributed_without_adaptive_execution(
    facts, dimension, fixed_partitions, join
):
    assert get_max_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(join(facts, dimension, ["key"], "left")) < 1 / 4


@pytest.mark.parametrize(
    ("keys", "tasks"), [(10, range(30, 65)), (NUM_ROWS, range(2, 9))]
)
def test_hot_key_parallelism_depends_on_dimension_replication_cost(
    spark, facts, configure, fixed_partitions, keys, tasks
):
    configure("spark.sql.shuffle.partitions", "64")
    joined = lookup(facts, spark.range(keys).toDF("key"), ["key"])
    assignments = collect_sorted_rows(
        joined.select("key", spark_partition_id().alias("task"))
    )
    hot_key_tasks = [task for key, task in assignments if key == 0]
    assert (
        len(set(hot_key_tasks)) in tasks
        and len(hot_key_tasks) == facts.filter("key = 0").count()
    )


def test_salt_count_is_capped_when_fact_size_is_unknown(
    spark, facts, configure, fixed_partitions
):
    configure("spark.sql.shuffle.partitions", "64")
    facts_without_stats = spark.createDataFrame(
        facts.filter("key = 0").take(500), facts.schema
    )
    joined = lookup(facts_without_stats, spark.range(10).toDF("key"), ["key"])
    assert 1 < joined.select(spark_partition_id()).distinct().count() <= 8


def test_partition_assignment_is_stable_when_float_values_change(
    facts, dimension, fixed_partitions
):
    def get_partition_assignments(seed: int) -> list[tuple]:
        joined = lookup(facts.withColumn("mean", rand(seed)), dimension, ["key"])
        return collect_sorted_rows(
            joined.select("id", spark_partition_id().alias("task"))
        )

    assert get_partition_assignments(seed=1) == get_partition_assignments(seed=2)


def test_lookup_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup(facts, dimension, ["key"], "full")


def test_merge_distributes_hot_stored_key(spark, fixed_partitions):
    single_row_df = build.make_daily_df(spark, {}).drop("daily_id", "obs_minute")
    copies = single_row_df.withColumn("id", explode(sequence(lit(1), lit(NUM_ROWS))))
    daily = copies.withColumn("obs_minute", when(~expr(HOT_KEY_CONDITION), col("id")))
    merged = update_measures(
        daily, pivot_elements(build.readings(spark, {"value": 5})), LATER
    )
    assert (
        get_max_partition_fraction(
            merged.filter("tmax <=> 5 OR obs_minute IS NOT NULL")
        )
        < 1 / 4
    )
    assert merged.filter("tmax = 5").count() == NUM_ROWS // 3


def test_bounded_aggregate_is_exact_and_scales_partitions_with_row_count(
    facts, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", NUM_ROWS // 40)
    sum_expr = F.sum("id").alias("id")
    sums = skew.bounded_aggregate(facts, ["key"], [sum_expr])
    assert collect_sorted_rows(sums) == collect_sorted_rows(
        facts.groupBy("key").agg(sum_expr)
    )
    assert get_max_partition_fraction(sums) < 1 / 20
    assert count_shuffled_rows(sums) < 0.7 * NUM_ROWS


def test_materialising_makes_small_filtered_table_broadcastable(spark):
    filtered = spark.range(5_000_000).filter("id < 3")
    assert (
        fits_broadcast(filtered),
        fits_broadcast(materialise_if_large(filtered)),
    ) == (False, True)


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = create_literal_df(
        spark, [("hot", 200_001), ("cold", 1)], "key string, times bigint"
    )
    copies = repeat_rows(counts, "times")
    expected = [("cold", 1)] + [("hot", copy_no) for copy_no in range(1, 200_002)]
    assert collect_sorted_rows(copies, "key", "copy_no") == expected
    assert get_max_partition_fraction(copies) < 1 / 3
