"""Tests that source mix targets match iterative redistribution and samples follow their weights."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from stationflow.llm import queries
from stationflow.llm.mixing import mix_sources, plan_mix
from tests.build import collect_sorted_rows
from tests.llm import corpora


def compute_redistributed_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = dict(zip(names, cycle((5, 2, 1)))), {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_mix_matches_targets(plan_df, tolerance: float = 0.5) -> None:
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows, copies = by_source[source], {row.copies for row in by_source[source]}
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert abs(sum(row.taken for row in rows) - target) <= tolerance * max(
            r.size for r in rows
        )
        assert max(copies) <= 3 and max(copies) - min(copies) <= 1


def test_plan_meets_targets_with_cascading_caps_and_skewed_source(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = {"a": 3, "B": 40, "é": 900, "c": 25, "d": 60, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (1 + doc_id % 17), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = corpora.documents(spark, [*rows, (-1, None, "without words")])
    plan_df = plan_mix(docs_df, (5, 2, 1))
    assert_mix_matches_targets(plan_df)
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(5), (5, 2, 1))
    ) == collect_sorted_rows(plan_df)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = corpora.documents(spark, ["word"] * 21_000)
    quality = lit([4.0, 1.0, None])[(col("doc_id") % 3).cast("int")]
    mixed_df = mix_sources(docs_df, {"web": 1}, share=0.04, quality=quality)
    sample_counts = Counter(
        doc_id % 3 for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    )
    assert sum(sample_counts.values()) == 840 and sample_counts[2] == 0
    assert sample_counts[0] / sample_counts[1] == pytest.approx(3.9, rel=0.2)


def test_excludes_unlisted_sources_and_caps_copies_at_max_epochs(spark):
    docs_df = corpora.documents(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "d", "unlisted")]
    )
    mixed_df = mix_sources(docs_df, {"x": 1, None: 9}, share=50, max_epochs=2)
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,), (1,), (2,), (2,)]


def test_handles_edge_case_rows(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.generate_edge_case_rows())
    )
    plan_df = plan_mix(docs_df.withColumn("size", lit("stale")), (5, 2, 1))
    assert plan_df.count() == docs_df.count()
    assert all(
        n == len(corpora.split_words(text))
        for text, n in collect_sorted_rows(plan_df, "text", "size")
    )
    assert_mix_matches_targets(plan_df, tolerance=1.5)
    corpora.assert_conflicting_columns_preserved(plan_df)
    assert plan_mix(docs_df.limit(0), (5, 2, 1)).isEmpty()


def test_query_meets_targets_without_python_udfs(spark, medium_dir):
    plan_df = queries.source_mix(spark, medium_dir)
    assert_mix_matches_targets(plan_df)
    assert not any(
        keyword in corpora.get_executed_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
