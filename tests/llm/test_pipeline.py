"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stationflow.llm.corpus import read_table
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import materialize
from tests.build import collect_sorted_rows
from tests.llm import corpora


def run_pipeline_stages(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results[1:]


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_injected_documents_are_handled_by_expected_stages(spark, small_dir):
    base_df = read_table(spark, small_dir, "documents")
    high_quality_df = base_df.join(
        read_table(spark, small_dir, "labels").filter("quality = 1"), "doc_id"
    )
    words = max(
        (text.split() for (text,) in collect_sorted_rows(high_quality_df, "text")),
        key=len,
    )[::-1]
    unique_texts = [" ".join(words[start::3]) for start in range(3)]
    passage = "\n".join(" ".join(words[start : start + 20]) for start in (0, 20, 40))
    injected_docs = {
        1001: " ".join(f"{word}###" for word in words[:200]),
        1002: f"{unique_texts[0]}\n{passage}",
        1003: f"{passage}\n{unique_texts[1]}",
        1004: f"{unique_texts[0]}\n{passage}",
        1005: unique_texts[2],
        1006: f"{unique_texts[2]} indeed",
    }
    docs_df = base_df.unionByName(corpora.documents(spark, injected_docs.items()))
    filtered_df, trimmed_df, deduped_df, mixed_df, packed_df = run_pipeline_stages(
        spark, docs_df, small_dir
    )

    remaining_ids = [
        sorted(count_doc_ids(df).keys() & injected_docs)
        for df in (filtered_df, trimmed_df, deduped_df)
    ]
    assert remaining_ids == [
        [1002, 1003, 1004, 1005, 1006],
        [1002, 1003, 1005, 1006],
        [1002, 1003, 1005],
    ]
    assert collect_sorted_rows(
        trimmed_df.filter("doc_id = 1003"), "text", "n_chars"
    ) == [(unique_texts[1], len(unique_texts[1]))]
    assert (
        count_doc_ids(mixed_df).keys() < count_doc_ids(deduped_df).keys()
        and 1 < max(count_doc_ids(mixed_df).values()) <= 3
    )
    assert count_doc_ids(packed_df.filter("start = 0")) == count_doc_ids(mixed_df)
    assert (
        max(Counter(collect_sorted_rows(packed_df, "doc_id", "sequence_id")).values())
        == 1
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path):
    empty_labels_df = create_literal_df(spark, [], "doc_id bigint, quality int")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.generate_edge_case_rows())
    )
    result_columns = ("size", "copies", "kept", "n_words", "n_removed_lines")
    docs_df = docs_df.selectExpr("*", *(f"'mine' AS {name}" for name in result_columns))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        corpora.assert_conflicting_columns_preserved(result_df)
    assert (
        corpus_pipeline.pack(spark, docs_df, "").filter("start = 0").count()
        == docs_df.count()
    )

    docs_df.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
