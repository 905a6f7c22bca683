"""Tests for line deduplication against sequential and SQL reference implementations."""

from __future__ import annotations

import random

from stationflow.llm import queries
from stationflow.llm.line_dedup import (
    deduplicate_lines_and_drop_empty,
    remove_repeated_lines,
)
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.llm import corpora


def deduplicate_lines_sequentially(texts: list[str]) -> list[str]:
    seen, cleaned = set(), []
    for lines in (text.split("\n") for text in texts):
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return cleaned


def test_removes_duplicate_spans_and_drops_empty_documents(spark):
    expected = {
        "a\nb\nc\nd": ("a\nb\nc\nd", []),
        "x\na\nb\nc\nd\ny\na\nb\nc": ("x\ny", [(1, 5), (6, 9)]),
        "a\nb\nz\nc\nd": ("a\nb\nz\nc\nd", []),
        "\n a\r\n\nb\t\nc\n": ("\n", [(1, 5)]),
        "ab\nc\nd": ("ab\nc\nd", []),
        "p\nq\nr\np\nq\nr": ("p\nq\nr", [(3, 6)]),
        "b\nc\nd": ("", [(0, 3)]),
    }
    docs_df = corpora.documents(spark, expected)
    actual = collect_sorted_rows(
        remove_repeated_lines(docs_df), "doc_id", "text", "removed_spans"
    )
    assert [row[1:] for row in actual] == list(expected.values())
    assert collect_sorted_rows(deduplicate_lines_and_drop_empty(docs_df), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_matches_sequential_reference_on_skewed_random_texts(spark, no_broadcast):
    rng = random.Random(1)
    lengths = [*(rng.randrange(25) for _ in range(300)), 40_000]
    texts = [
        "\n".join(rng.choices([*"aaabcdefgé", "", " a"], k=length))
        for length in lengths
    ]
    cleaned_df = remove_repeated_lines(corpora.documents(spark, texts).repartition(5))
    assert [
        text for _, text in collect_sorted_rows(cleaned_df, "doc_id", "text")
    ] == deduplicate_lines_sequentially(texts)


def test_window_shared_by_all_documents_is_kept_once(spark, no_broadcast):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", r"concat('a\nb\nc\n', id) AS text"
    )
    unchanged_df = remove_repeated_lines(docs_df).filter("text <> string(doc_id)")
    assert collect_sorted_rows(unchanged_df, "doc_id", "text") == [(0, "a\nb\nc\n0")]


def test_handles_edge_case_rows(spark):
    rows = [
        *corpora.generate_edge_case_rows(),
        (None, corpora.generate_text(4, lines=4)),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    cleaned_df = remove_repeated_lines(docs_df)
    changed_df = cleaned_df.filter("n_removed_lines > 0")
    assert collect_sorted_rows(changed_df, "doc_id", "text", "n_removed_lines") == [
        (None, "", 4),
        (5, "", 4),
    ]
    assert (
        cleaned_df.select("doc_id", "text")
        .exceptAll(docs_df.select("doc_id", "text"))
        .count()
        == 2
    )
    assert cleaned_df.count() == len(rows)
    corpora.assert_conflicting_columns_preserved(cleaned_df)
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()


def test_query_matches_sql(spark, medium_dir):
    cleaned_df = queries.deduplicated_lines(spark, medium_dir)
    assert_matches_sql(cleaned_df, queries.DEDUPLICATED_LINES_SQL, medium_dir)
    assert not cleaned_df.filter("n_removed_lines > 0").isEmpty()
