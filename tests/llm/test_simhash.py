"""Tests for SimHash fingerprints and connected components against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.gray_index import GrayIndex, gray_rank
from stationflow.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import ScratchFolder
from tests.build import collect_sorted_rows
from tests.llm import corpora


def compute_reference_fingerprint(text: str | None) -> int:
    words = corpora.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    is_near = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints[None, :]) <= max_distance
    )
    return list(zip(*np.nonzero(np.tril(is_near, -1))))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        range(len(rows)), brute_force_near_pairs(np.array(fingerprints, np.uint64), 3)
    )
    return [
        (
            row[0],
            f"{fingerprints[i]:016x}",
            min({rows[j][0] for j in components[i]} - {None}, default=None),
        )
        for i, row in enumerate(rows)
    ]


def generate_clustered_fingerprints() -> np.ndarray:
    """Return random fingerprints plus three dense clusters, one varying only in its high bits."""
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(64) for _ in range(300)}
    clusters = {
        0: range(64),
        2**64 - 1: range(0, 64, 4),
        min(fingerprints): range(40, 64),
    }
    for centre, bits in clusters.items():
        for _ in range(250):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
            )
    return np.array(sorted(fingerprints), np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_index_near_pairs_match_brute_force_per_bucket(distance):
    fingerprints = generate_clustered_fingerprints()
    index = GrayIndex(fingerprints % 3, fingerprints)
    actual = [pair for batch in index.near_pairs(distance) for pair in zip(*batch)]
    buckets = index.fingerprints % 3
    near_pairs = brute_force_near_pairs(index.fingerprints, distance)
    assert sorted(actual) == [
        (left, right) for left, right in near_pairs if buckets[left] == buckets[right]
    ]


@pytest.mark.parametrize("max_bucket", [40, 16_384])
def test_splitting_oversized_buckets_preserves_components(spark, max_bucket):
    fingerprints = generate_clustered_fingerprints()
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_literal_df(spark, zip(signed), "fingerprint bigint")
    with ScratchFolder(spark) as scratch:
        edges = collect_sorted_rows(
            link_fingerprints(fingerprints_df, 3, max_bucket, scratch)
        )
    expected_edges = [
        (signed[left], signed[right])
        for left, right in brute_force_near_pairs(fingerprints, 3)
    ]
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, expected_edges
    )


def test_handles_edge_case_rows_and_transitive_near_duplicates(spark, no_broadcast):
    words = corpora.generate_text(1, 600).split()
    edit_chain = [
        (100 - step, " ".join(words[2 * step :]).title()) for step in range(60)
    ]
    rows = [
        *corpora.generate_edge_case_rows(),
        *edit_chain,
        (200, "Two words"),
        (201, "two\n\tWORDS "),
        (202, "one"),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    expected = compute_expected_rows(rows)
    assert sorted(
        collect_sorted_rows(group_near_duplicates(docs_df)), key=str
    ) == sorted(expected, key=str)

    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected
        if doc_id == component_id
    }
    actual = [
        (row.doc_id, f"{compute_reference_fingerprint(row.text):016x}")
        for row in deduped_df.collect()
    ]
    assert (
        sorted(actual, key=str) == sorted(representatives, key=str) and len(actual) < 20
    )
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert group_near_duplicates(docs_df.limit(0)).isEmpty()


def test_salts_large_duplicate_group(spark, no_broadcast):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id * int(id < 99)) AS text"
    )
    grouped_df = group_near_duplicates(docs_df)
    assert "_salt" in corpora.get_executed_plan(grouped_df)
    sizes = collect_sorted_rows(grouped_df.groupBy("component_id").count())
    assert sizes == [(0, 39_902), *((doc_id, 1) for doc_id in range(1, 99))]


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.simhash_components(spark, small_dir)
    ) == compute_expected_rows(rows)
