"""Tests for sharding: sizes against a greedy baseline, group co-location and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.sharding import assign_shards, write_shards
from tests.build import collect_sorted_rows
from tests.llm import corpora

TEXTS = [f"{number} " + "é" * (number * number % 701) for number in range(1500)]


def validate_and_get_shard_sizes(sharded_df, group_column: str = "text") -> list[int]:
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for shard, slot, size, key in collect_sorted_rows(
        sharded_df, "shard", "slot", "size", group_column
    ):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
        shards_by_key[key or ""].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    return sorted(shard_sizes.values())


@pytest.mark.parametrize("lane_groups", [800, 8192])
def test_matches_greedy_assignment_with_up_to_two_lanes(spark, lane_groups):
    texts = TEXTS + TEXTS[:30] * 9
    expected_sizes = [0] * 7
    group_sizes = [
        (len(text.encode()) + 8) * count for text, count in Counter(texts).items()
    ]
    for size in sorted(group_sizes, reverse=True):
        expected_sizes[expected_sizes.index(min(expected_sizes))] += size
    sharded_df = assign_shards(
        corpora.documents(spark, texts), 7, lane_groups=lane_groups
    )
    assert validate_and_get_shard_sizes(sharded_df) == sorted(expected_sizes)


@pytest.mark.parametrize(("copies", "level_shards"), [(150, 5), (2000, 4)])
def test_balances_shards_with_many_lanes_and_a_hot_key(
    spark, configure, no_broadcast, copies, level_shards
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = corpora.documents(spark, TEXTS + ["x" * 992] * copies)
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(docs_df, 5, lane_groups=100)
    )
    assert shard_sizes[level_shards - 1] < 1.01 * shard_sizes[0]
    assert shard_sizes[level_shards:] == [1000 * copies] * (5 - level_shards)


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.generate_edge_case_rows())
    )
    sharded_df = assign_shards(docs_df, 3)
    total_bytes = sum(
        len((text or "").encode()) + 8
        for _, text, _ in corpora.generate_edge_case_rows()
    )
    assert sum(validate_and_get_shard_sizes(sharded_df)) == total_bytes
    corpora.assert_conflicting_columns_preserved(sharded_df)
    write_shards(docs_df.repartition(4), f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "shard"
    ) == collect_sorted_rows(sharded_df, "doc_id", "text", "shard")
    assert assign_shards(docs_df.limit(0), 3).isEmpty()


def test_query_balances_shards_by_bytes(spark, medium_dir):
    sharded_df = queries.shard_slots(spark, medium_dir)
    input_rows = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in input_rows
    ]
    shard_sizes = validate_and_get_shard_sizes(sharded_df, "text_crc32")
    assert len(shard_sizes) == 24 and shard_sizes[-1] < 1.01 * shard_sizes[0]
