"""Tests for sequence packing: token IDs against the tokenizer, placement against a linear search."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationflow.llm import corpus, queries, tokens
from stationflow.llm.packing import (
    SequenceCapacityTree,
    assemble_sequences,
    pack_documents,
)
from tests.build import collect_sorted_rows
from tests.llm import corpora

VOCABULARY_PATH = tokens.vocabulary_path(corpus.VOCABULARY_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
WORD_ENCODER = tokens.encoder_for(Path(VOCABULARY_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [
    *"The cat J I İ ß É ǅ Σ ς Я 字 😀 's ' 'LL . , ! $ ) < 42 <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \n\t\x0b\x00\x1c\x85\xa0\u030c\u0301\u2003",
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


def get_expected_token_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def assert_sequences_are_gapless(pieces_df, window: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= window
        )
    return len(sequences)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(text_strategy, min_size=1, max_size=5))
def test_word_encoder_matches_reference_tokenizer(batch):
    assert isinstance(WORD_ENCODER, tokens.WordEncoder)
    ids, ends = WORD_ENCODER.encode(pa.array(["skipped", *batch])[1:])
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [
        get_expected_token_ids(t)[:-1] for t in batch
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = tokens.vocabulary_path("byte_bpe_50k.json")
    ids, _ = tokens.encoder_for(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(["A  b\n"])
    )
    assert ids.tolist() == Tokenizer.from_file(path).encode("A  b\n").ids


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.sampled_from([16, 21]), st.lists(st.integers(1, 16), max_size=60))
def test_capacity_tree_selects_best_fit_sequence(window, lengths):
    tree, capacities = SequenceCapacityTree(window), []
    for length in lengths:
        sequence_id, offset = tree.place(length)
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities += [window] * (best_fit == window)
        assert capacities[sequence_id] == window - offset == best_fit
        capacities[sequence_id] -= length


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(1, 16), st.integers(1, 3)), max_size=30))
def test_repeated_piece_uses_best_fit_sequence_without_a_copy(pieces):
    tree, capacities = SequenceCapacityTree(16), {}
    for length, num_copies in pieces:
        used_ids = set()
        for copy_index in range(num_copies):
            sequence_id, offset = tree.place(length, is_repeat=copy_index > 0)
            candidates = (
                capacity
                for i, capacity in capacities.items()
                if capacity >= length and i not in used_ids
            )
            assert (
                capacities.get(sequence_id, 16)
                == 16 - offset
                == min(candidates, default=16)
            )
            capacities[sequence_id] = 16 - offset - length
            used_ids.add(sequence_id)
        assert len(used_ids) == num_copies


def test_separates_repeats_and_fills_sequences_despite_heavy_duplication(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    repeated_rows = [
        (doc_id, corpora.generate_text(doc_id, 1 + doc_id % 9)) for doc_id in range(60)
    ] * 3
    docs_df = corpora.documents(
        spark, [*repeated_rows, *[(-1, "a b c"), (None, "a b")] * 300]
    )
    pieces_df = pack_documents(docs_df, VOCABULARY_PATH, window=100, repeats_apart=3)
    placements = collect_sorted_rows(
        pieces_df.filter("doc_id >= 0"), "doc_id", "sequence_id"
    )
    assert len(set(placements)) == len(placements) == len(repeated_rows)
    total_tokens = sum(length for (length,) in collect_sorted_rows(pieces_df, "length"))
    assert assert_sequences_are_gapless(pieces_df, 100) <= total_tokens / 100 + 3


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.generate_edge_case_rows())
    )
    pieces_df = pack_documents(docs_df, VOCABULARY_PATH, window=100, pool_size=5)
    assert_sequences_are_gapless(pieces_df, 100)
    assembled = assemble_sequences(pieces_df, window=100).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert all(
        len(ids) == 100 or len(ids).bit_count() == 1 for ids in sequences.values()
    )

    actual = Counter(
        (doc_id, start, doc_tokens, *sequences[sequence_id][offset : offset + length])
        for doc_id, start, length, _, doc_tokens, sequence_id, offset in pieces_df.collect()
    )
    encoded = [
        (doc_id, get_expected_token_ids(text))
        for doc_id, text, _ in corpora.generate_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), VOCABULARY_PATH, window=100, pool_size=5
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(pieces_df)
    assert pack_documents(docs_df.limit(0), VOCABULARY_PATH).isEmpty()


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="fit"):
        SequenceCapacityTree(8).place(9)


def test_query_checksums_all_token_ids_and_limits_padding(spark, medium_dir):
    input_rows = collect_sorted_rows(
        corpus.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    encoded = {
        doc_id: np.array(get_expected_token_ids(text), "<u4")
        for doc_id, text in input_rows
    }
    pieces_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted_rows(
        pieces_df, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == [
        (doc_id, start, zlib.crc32(ids[start : start + 2048]), len(ids))
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    ]
    num_sequences = assert_sequences_are_gapless(pieces_df, 2048)
    assert num_sequences * 2048 < 1.01 * sum(map(len, encoded.values()))
