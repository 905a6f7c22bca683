"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.multi_index import MultiIndex
from stationflow.llm.vector_search import VectorIndex, tile_blocks
from stationflow.sources.literals import create_literal_df
from tests.build import collect_sorted_rows
from tests.llm import corpora


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")


def find_nearest_neighbours(embeddings_df, query_filter: str, **options):
    return VectorIndex.build(embeddings_df, sample_vectors=2000).search(
        embeddings_df.filter(query_filter), **options
    )


def brute_force_search(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    vectors = vectors.astype(np.float32).astype(float)
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(index.left @ query[:4], index.right @ query[4:])
    assert list(index.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_exhaustive_search_is_exact_across_blocks_with_many_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 9))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings_df, "vec_id % 4 = 0", k=6, recall=1, block_size=50
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_search(vectors, 4, 6)


def test_replicates_blocks_once_per_probe_batch(spark):
    blocks_df = spark.range(3).selectExpr("id AS vec_id", "id AS block")
    probes_df = spark.range(1005).selectExpr("id AS vec_id", "id DIV 1000 AS block")
    replicated_df, batched_probes_df = tile_blocks(blocks_df, probes_df, 250)
    tiles = collect_sorted_rows(batched_probes_df.groupBy("block", "batch").count())
    expected = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]
    assert (
        collect_sorted_rows(replicated_df, "block", "batch")
        == [tile[:2] for tile in tiles]
        == expected
    )
    assert (
        sum(size for *_, size in tiles) == 1005
        and max(size for *_, size in tiles) < 300
    )


def test_meets_recall_target_on_unseen_queries_while_pruning_most_entries(
    spark, caplog
):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=8000)]
    vectors = (centres + rng.normal(0, 0.3, centres.shape)) * rng.uniform(
        0.5, 2, (8000, 1)
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    with caplog.at_level("INFO", "stationflow"):
        neighbours_df = find_nearest_neighbours(embeddings_df, "vec_id % 8 = 0", k=10)
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df), brute_force_search(vectors, 8, 10)
        )
        >= 0.9
    )
    _, scanned_entries, total_entries = caplog.records[-1].args
    assert scanned_entries < total_entries / 5


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [9, 0]),
        (2, [2, 5]),
        (None, [7, 7]),
    ]
    embeddings_df = corpora.with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=3)])
    )
    neighbours_df = find_nearest_neighbours(embeddings_df, "vec_id NOT IN (1, 2)")
    assert collect_sorted_rows(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    for input_rows in ([], rows[:1]):
        empty_df = find_nearest_neighbours(embeddings(spark, input_rows), "true")
        assert empty_df.isEmpty() and empty_df.dtypes == neighbours_df.dtypes


def test_one_dimensional_index_is_reusable_for_external_queries(spark):
    index = VectorIndex.build(embeddings(spark, [(0, [1.0]), (1, [-2.0]), (2, [3.0])]))
    for query, expected in (([2.0], (2, 6.0)), ([-1.0], (1, 2.0))):
        assert collect_sorted_rows(
            index.search(embeddings(spark, [(9, query)]), k=1)
        ) == [(9, 1, *expected)]


def test_query_reaches_90_percent_recall_with_exact_scores(spark, medium_dir):
    input_rows = collect_sorted_rows(
        read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in input_rows])
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, medium_dir))
    assert compute_recall(actual, brute_force_search(vectors, 20, 20)) >= 0.9
    exact_scores = [
        vectors[query_id] @ vectors[neighbour_id]
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-12)
