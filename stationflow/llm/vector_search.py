"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and consecutive cells form blocks of bounded size. A query is
routed only to the blocks containing its nearest cells and scored exactly against those cells'
entries. The search depth (entries scanned per query) is calibrated by running a sample of queries
by brute force and measuring the depth they would need to reach the target recall.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    isnan,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from stationflow.llm.batches import Batches, map_batches
from stationflow.llm.frames import bounded_sample
from stationflow.llm.multi_index import MultiIndex, TopKCandidates
from stationflow.operators.skew import lookup
from stationflow.sources.scratch import ScratchFolder, materialize

log = logging.getLogger(__name__)

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ENTRIES_PER_CELL = 32
_MAX_CENTROIDS = 512
_MIN_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class VectorIndex:
    """Index over a table of ``vec_id`` and ``embedding``, with each entry assigned to a cell.

    Rows are ignored, both as entries and as queries, if the id or vector is null, or if the vector
    is empty, all zeros, has a null or non-finite component, or does not match ``dimension``. The
    dimension is the most common vector length, with ties going to the longer one. Remaining rows
    are deduplicated by id, keeping the smallest vector.
    """

    entries: DataFrame
    dimension: int
    quantiser: MultiIndex
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, *, sample_vectors: int = 20_000
    ) -> VectorIndex:
        """Index all valid rows, fitting the centroids on at most ``sample_vectors`` of them."""
        length_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dimension = (
            length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 0
        )
        with ScratchFolder(embeddings.sparkSession) as scratch:
            vectors = scratch.save(_prepare_embeddings(embeddings, dimension))
            num_centroids = min(
                math.ceil(math.sqrt(vectors.count() / _ENTRIES_PER_CELL)),
                _MAX_CENTROIDS,
            )
            sample = bounded_sample(vectors, "vec_id", sample_vectors).toArrow()
            quantiser = MultiIndex.fit(_to_matrix(sample), num_centroids)
            schema = f"{vectors.schema.toDDL()}, cell bigint"
            entries = materialize(
                map_batches(vectors, partial(_assign_cells, quantiser), schema)
            )
        cell_sizes = np.zeros(quantiser.cell_count, np.int64)
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, dimension, quantiser, cell_sizes)

    def search(
        self,
        queries: DataFrame,
        *,
        k: int = 20,
        recall: float = 0.96,
        sample_queries: int = 256,
        block_size: int = 32_768,
    ) -> DataFrame:
        """Find each query's approximate top ``k`` entries by inner product, excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
        double precision. Ties go to the smaller id. A query returns fewer than ``k`` rows only if
        the index has too few entries.

        Args:
            recall: Target fraction of true neighbours to find, measured on the sample queries.
            sample_queries: Maximum number of queries also run by brute force for calibration.
            block_size: Approximate number of entries, and of queries, a task holds at once.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        queries = materialize(_prepare_embeddings(queries, self.dimension))
        num_entries = int(self.cell_sizes.sum())
        depth = num_entries
        if recall < 1 and num_entries > k + 1 and not queries.isEmpty():
            trial = bounded_sample(queries, "vec_id", sample_queries).toArrow()
            depth = self._depth_for_recall(trial, k, recall)
        return _select_top_k(self._best_per_block(queries, depth, k, block_size), k)

    def _depth_for_recall(self, trial: pa.Table, k: int, recall: float) -> int:
        """Return how many entries the ``trial`` queries must scan to reach the target recall."""
        ids = trial["vec_id"].to_numpy()
        queries = _to_matrix(trial)
        sizes = self.cell_sizes
        trial_bc = self.entries.sparkSession.sparkContext.broadcast((ids, queries))
        ground_truth = _select_top_k(
            map_batches(
                self.entries, partial(_search_brute_force, trial_bc, k), _SCORES_SCHEMA
            ),
            k,
        )
        neighbours = (
            self.entries.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "cell")
            .toArrow()
        )
        neighbour_query_ids = neighbours["query_id"].to_numpy()
        cells = neighbours["cell"].to_numpy()
        required_depths = []
        for query_id, query in zip(ids, queries):
            order = np.fromiter(self.quantiser.traverse(query), np.int64)
            scan_offsets = np.empty_like(order)
            scan_offsets[order] = np.cumsum(sizes[order]) - sizes[order]
            required_depths.extend(
                scan_offsets[cells[neighbour_query_ids == query_id]] + 1
            )
        depth = max(int(np.quantile(required_depths, recall, method="higher")), k + 1)
        measured_recall = np.mean(np.array(required_depths) <= depth)
        log.info(
            "recall %.3f with %d of %d entries per query",
            measured_recall,
            depth,
            sizes.sum(),
        )
        return depth

    def _best_per_block(
        self, queries: DataFrame, depth: int, k: int, block_size: int
    ) -> DataFrame:
        """Return each query's top ``k`` entries in every block it probes.

        Cells are laid out contiguously and each entry is hashed to a position within its cell's
        range, so an oversized cell spans several blocks.
        """
        sc = queries.sparkSession.sparkContext
        layout = sc.broadcast((self.quantiser, self.cell_sizes))
        routing_tasks = max(
            sc.defaultParallelism, math.ceil(queries.count() / block_size)
        )
        entries_per_core = math.ceil(self.cell_sizes.sum() / sc.defaultParallelism)
        entries_per_block = min(block_size, max(entries_per_core, _MIN_BLOCK_SIZE))
        blocks = map_batches(
            self.entries,
            partial(_assign_blocks, layout, entries_per_block),
            f"{self.entries.schema.toDDL()}, block bigint",
        )
        probes = map_batches(
            queries.repartition(routing_tasks, "vec_id"),
            partial(_route_queries, layout, entries_per_block, depth),
            f"{queries.schema.toDDL()}, block bigint, cells array<int>",
        )
        blocks, probes = tile_blocks(blocks, materialize(probes), block_size)

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return pa.Table.from_batches([_rerank(entries, probes, k)])

        tiles = blocks.groupBy("block", "batch").cogroup(
            probes.groupBy("block", "batch")
        )
        return tiles.applyInArrow(rerank, _SCORES_SCHEMA)


def tile_blocks(
    blocks: DataFrame, probes: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each block's probes into batches of about ``batch_size``, replicating the block for each.

    Entries are shuffled once per ``batch``, and not at all if no query probes their block.
    """
    num_batches = ceil(count("*") / batch_size).cast("int").alias("batches")
    batch_counts = materialize(probes.groupBy("block").agg(num_batches))

    def with_batch(df: DataFrame, batch: Column) -> DataFrame:
        return (
            lookup(df, batch_counts, ["block"])
            .withColumn("batch", batch)
            .drop("batches")
        )

    return (
        with_batch(blocks, explode(sequence(lit(0), col("batches") - 1))),
        with_batch(probes, pmod(xxhash64("vec_id"), col("batches")).cast("int")),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_invalid(component: Column) -> Column:
        return component.isNull() | isnan(component) | (F.abs(component) == math.inf)

    return embeddings.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id")
        & ~exists("embedding", is_invalid)
        & exists("embedding", lambda component: component != 0)
    )


def _prepare_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    valid_embeddings = _filter_valid_embeddings(embeddings).filter(
        size("embedding") == dimension
    )
    return valid_embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    components = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
    return components.reshape(len(rows), len(components) // max(len(rows), 1))


def _to_record_batch(candidates: TopKCandidates) -> pa.RecordBatch:
    return pa.record_batch(
        list(candidates.best()), names=["query_id", "vec_id", "score"]
    )


def _assign_cells(index: MultiIndex, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column("cell", pa.array(index.cells_of(_to_matrix(batch))))


def _search_brute_force(trial: Broadcast, k: int, batches: Batches) -> Batches:
    ids, queries = trial.value
    candidates = TopKCandidates(ids, queries, k)
    for batch in batches:
        candidates.offer(
            np.arange(len(ids)), batch["vec_id"].to_numpy(), _to_matrix(batch)
        )
    yield _to_record_batch(candidates)


def _assign_blocks(layout: Broadcast, block_size: int, batches: Batches) -> Batches:
    _, cell_sizes = layout.value
    cell_starts = np.cumsum(cell_sizes) - cell_sizes
    for batch in batches:
        cells = batch["cell"].to_numpy()
        hashes = batch["vec_id"].to_numpy().view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        fractions = (hashes >> np.uint64(40)) / 2.0**24
        positions = cell_starts[cells] + (fractions * cell_sizes[cells]).astype(
            np.int64
        )
        yield batch.append_column("block", pa.array(positions // block_size))


def _route_queries(
    layout: Broadcast, block_size: int, depth: int, batches: Batches
) -> Batches:
    """Emit one row per query and probed block, listing the cells to scan in that block."""
    index, cell_sizes = layout.value
    cell_ends = np.cumsum(cell_sizes)
    sizes = cell_sizes.tolist()
    first_block = (cell_ends - cell_sizes) // block_size
    last_block = (cell_ends - 1) // block_size
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch)):
            cells = np.sort(index.probe(query, sizes, depth)).astype(np.int32)
            cells = np.repeat(cells, last_block[cells] - first_block[cells] + 1)
            blocks = (
                first_block[cells]
                + np.arange(len(cells))
                - np.searchsorted(cells, cells)
            )
            blocks, offsets = np.unique(blocks, return_index=True)
            cell_lists = pa.ListArray.from_arrays(np.append(offsets, len(cells)), cells)
            probes = batch.take(np.full(len(blocks), row))
            yield probes.append_column("block", pa.array(blocks)).append_column(
                "cells", cell_lists
            )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.RecordBatch:
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries)
    cells = entries["cell"].to_numpy()
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_indices = pc.list_parent_indices(probes["cells"]).to_numpy()[order]
    candidates = TopKCandidates(probes["vec_id"].to_numpy(), _to_matrix(probes), k)
    for cell in np.unique(cells).astype(probed_cells.dtype):
        entry_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
        query_slice = slice(*np.searchsorted(probed_cells, [cell, cell + 1]))
        candidates.offer(
            query_indices[query_slice], ids[entry_slice], vectors[entry_slice]
        )
    return _to_record_batch(candidates)
