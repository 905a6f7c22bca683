"""Pack documents into training sequences with best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than
a sequence are split, into full windows plus a remainder. Pieces are then assigned, longest first,
to the open sequence with the smallest remaining capacity that fits them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stationflow.llm.batches import Batches, map_batches, slice_by_weight
from stationflow.llm.frames import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.llm.tokens import TOKEN_ID_DTYPE, encoder_for
from stationflow.sources.sizes import task_count

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_ENCODE_BATCH_BYTES = 1 << 20
_SEQUENCES_PER_POOL = 1 << 32


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str,
    *,
    window: int = 2048,
    end_id: int = 1,
    pool_size: int = 8192,
    repeats_apart: int = 1,
) -> DataFrame:
    """Pack documents into sequences with :func:`tokenise_and_split` and :func:`pack_pieces`.

    Args:
        pool_size: Approximate number of documents packed together. Larger pools reduce padding.
        repeats_apart: See :func:`pack_pieces`.
    """
    pieces = tokenise_and_split(
        documents, vocabulary_file, window=window, end_id=end_id
    )
    pools = compute_num_pools(documents, pool_size)
    return pack_pieces(pieces, window=window, pools=pools, repeats_apart=repeats_apart)


def compute_num_pools(documents: DataFrame, pool_size: int = 8192) -> int:
    return max(1, math.ceil(documents.count() / pool_size))


def tokenise_and_split(
    documents: DataFrame, vocabulary_file: str, *, window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32) and ``doc_tokens``.
    Only ``doc_id`` and ``text`` are read. A null or empty text yields one piece containing just
    ``end_id``. Rows are processed independently, so duplicate rows yield duplicate pieces and null
    ids are preserved.
    """
    if window < 1:
        raise ValueError("a window must hold a token")
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_batches(
        texts,
        partial(_tokenise_and_split_batches, definition_bc, window, end_id),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, *, window: int = 2048, pools: int = 1, repeats_apart: int = 1
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into ``pools``, which are packed independently. Spark sorts each
    pool and the pieces are streamed, so a task only keeps track of its open sequences. Ties on
    length are broken by ``doc_id`` and ``start``. Sequence ids are unique but not consecutive.

    Args:
        repeats_apart: Maximum number of duplicates of a piece (same ``doc_id``, ``start`` and
            length) to keep in separate sequences. Each goes to the best-fitting sequence that
            contains none of the others. Set this to the mix's maximum number of epochs, or a model
            can copy a text from earlier in the same sequence. Pieces with a null id are never
            treated as duplicates.
    """
    if repeats_apart < 1:
        raise ValueError("repeats_apart must be positive")
    pooled = nest_input_columns(
        pieces, length=F.col("length").cast("bigint")
    ).withColumn(
        "pool", pmod(xxhash64("row.doc_id", "row.start", "length"), lit(pools))
    )
    tie_breakers = ["row.doc_id", "row.start", xxhash64("row")]
    partitioned = pooled.repartitionById(
        min(pools, task_count(pooled)), F.col("pool").cast("int")
    )
    ordered = partitioned.sortWithinPartitions("pool", desc("length"), *tie_breakers)
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_batches(ordered, partial(_place, window, repeats_apart), schema)
    return restore_input_columns(packed, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and piece ``offsets``.

    A sequence is padded to ``window`` tokens unless its length is already a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded = rpad(ids, window * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        when(bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


class SequenceCapacityTree:
    """Segment tree of open sequences, indexed by remaining capacity.

    A leaf stores its capacity if any sequence has exactly that much left, and 0 otherwise. Internal
    nodes store the maximum of their children, so a single descent finds the best fit.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._just_used: list[tuple[int, int]] = []
        self._opened = 0

    def place(self, length: int, is_repeat: bool = False) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return (sequence, offset).

        If ``is_repeat`` is set, sequences holding the previous piece or its duplicates are skipped.
        """
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {self._window}"
            )
        if not is_repeat:
            self._offer_again()
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, sequence = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._just_used.append((sequence, capacity - length))
        return sequence, self._window - capacity

    def _offer_again(self) -> None:
        for sequence, capacity in self._just_used:
            self._with_room[capacity].append(sequence)
            self._refresh(capacity)
        self._just_used.clear()

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def _tokenise_and_split_batches(
    definition: Broadcast, window: int, end_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        encoder = encoder_for(definition.value)
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for rows in slice_by_weight(sizes, _ENCODE_BATCH_BYTES):
            ids, end_offsets = encoder.encode(batch["text"][rows])
            token_counts = np.diff(end_offsets, prepend=0) + 1
            yield _build_pieces_batch(
                batch["doc_id"][rows],
                np.insert(ids, end_offsets, end_id),
                token_counts,
                window,
            )
            # Arrow's allocator would otherwise retain the word buffers, many times the slice's size.
            pa.default_memory_pool().release_unused()


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // window)
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    ) * window
    length = np.minimum(token_counts[doc_idx] - start, window)
    byte_offsets = np.append(0, np.cumsum(length)) * TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": token_counts[doc_idx],
        }
    )


def _place(window: int, repeats_apart: int, batches: Batches) -> Batches:
    current_pool = None
    capacity_tree = None
    previous_piece = None
    repeat_idx = 0
    for batch in batches:
        sequence_ids, offsets = [], []
        key_columns = (batch["row"].field(name) for name in ("doc_id", "start"))
        for piece in zip(
            *(col.to_pylist() for col in (batch["pool"], batch["length"], *key_columns))
        ):
            pool, length, doc_id, _ = piece
            if pool != current_pool:
                current_pool = pool
                capacity_tree = SequenceCapacityTree(window)
            repeat_idx = (
                (repeat_idx + 1) % repeats_apart if piece == previous_piece else 0
            )
            previous_piece = None if doc_id is None else piece
            sequence, offset = capacity_tree.place(length, is_repeat=repeat_idx > 0)
            sequence_ids.append(pool * _SEQUENCES_PER_POOL + sequence)
            offsets.append(offset)
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
