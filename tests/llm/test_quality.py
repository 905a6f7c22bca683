"""Tests for quality filtering: rule counts against SQL, and the classifier on held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.quality import (
    score_quality,
    filter_by_quality,
    train_quality_model,
)
from stationflow.llm.quality_model import Example, QualityModel
from stationflow.sources.literals import create_literal_df
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.llm import corpora

UNTRAINED_MODEL = QualityModel.fit([])


def test_query_rule_counts_match_sql(spark, medium_dir):
    scored_df = queries.quality_verdicts(spark, medium_dir)
    counts_df = scored_df.drop("kept", "probability")
    assert_matches_sql(counts_df, queries.QUALITY_RULE_COUNTS_SQL, medium_dir)
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_rule_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "é😀\u00a0# <b>": (2, 7, 3, 0, 0),
        "a\n\n \n \na\na\r\n": (3, 3, 0, 1, 0),
        "a b c x a b\nc y": (8, 8, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        # These two words have the same CRC-32.
        "plumless b c buckeroo b c": (6, 20, 0, 0, 0),
    }
    scored_df = score_quality(corpora.documents(spark, expected), UNTRAINED_MODEL)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [
        row[1:] for row in collect_sorted_rows(scored_df, "doc_id", *columns)
    ] == list(expected.values())


def test_rule_thresholds_are_inclusive(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["x"] * num_repeated])

    docs_df = corpora.documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
    )
    assert collect_sorted_rows(
        filter_by_quality(docs_df, UNTRAINED_MODEL), "doc_id"
    ) == [(1,), (2,)]


def test_classifies_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert false_positive_rate <= 0.05 and true_positive_rate >= 0.99


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(1)
    positive_rates = [0.1, 0.4, 0.7, 0.95]
    examples = [
        Example(np.array([feature]), np.ones(1), rng.random() < positive_rates[feature])
        for feature in rng.integers(4, size=4000)
    ]
    model = QualityModel.fit(examples)
    predicted = [model.probability([np.array([feature])]) for feature in range(4)]
    assert predicted == pytest.approx(positive_rates, abs=0.06)


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_examples": 20}, 20), ({"max_entries": 3000}, 9)]
)
def test_training_sample_respects_size_limits(
    spark, small_dir, monkeypatch, bound, most
):
    monkeypatch.setattr(QualityModel, "fit", list)
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    assert 0 < len(train_quality_model(docs_df, labels_df, **bound)) <= most


def test_handles_edge_case_rows_and_insufficient_labels(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.generate_edge_case_rows())
    )
    label_rows = [
        (1, 0),
        (4, 1),
        (4, 0),
        (6, 1),
        (5, None),
        (None, 1),
        (777, 0),
        (2, 7),
    ]
    labels_df = create_literal_df(spark, label_rows, "doc_id bigint, quality int")
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels_df))
    assert collect_sorted_rows(scored_df, "probability") == [(0.5,)] * docs_df.count()
    assert collect_sorted_rows(scored_df.filter("kept"), "doc_id") == [
        (n,) for n in (None, 4, 4, 5, 6, 6, 2**62)
    ]
    corpora.assert_conflicting_columns_preserved(scored_df)
    empty_df = docs_df.limit(0)
    assert score_quality(
        empty_df, train_quality_model(empty_df, labels_df.limit(0))
    ).isEmpty()
