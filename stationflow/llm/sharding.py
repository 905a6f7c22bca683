"""Build size-balanced shards that keep groups together, using longest-processing-time scheduling.

See Graham, "Bounds on Multiprocessing Timing Anomalies" (1969): groups are assigned, largest first,
to the least-loaded shard. A single heap for all groups would run as one task, so groups are split
into independently scheduled partitions, called lanes. The largest groups get their own lane, and
the rest are hash-partitioned into lanes with a similar number of groups. Each of those lanes starts
from an equal share of the largest groups' shard loads and compensates for their skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    md5,
    octet_length,
    pmod,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.frames import (
    add_running_totals,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.operators.skew import balanced_join
from stationflow.session import add_package_to_worker_path
from stationflow.sources.scratch import ScratchFolder, materialize

_ID_BYTES = 8
_HEAVY_LANE = -1


def document_size_bytes() -> Column:
    """Return the UTF-8 byte length of a document's text, plus eight bytes for its id."""
    return octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def text_hash() -> Column:
    """Return the text's MD5 digest, a compact key for grouping identical texts."""
    return unhex(md5(text_or_empty()))


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
    lane_groups: int = 8192,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (contiguous from 0 per shard).

    Rows in a group get consecutive slots, ordered by ``doc_id``. A group larger than the average
    shard is never split, and the remaining shards are balanced without it. Null texts are grouped
    with empty ones, null ``group`` keys form one group, and null sizes count as 0. Ties on group
    size are broken by key. Duplicate rows each get their own slot, and null ids sort first.

    Args:
        group: Key for rows that must share a shard. Defaults to grouping identical texts.
        size: Weight of each row. Defaults to :func:`document_size_bytes`.
        lane_groups: Approximate number of groups scheduled per heap. With at most twice this many
            groups in total, the result matches that of a single heap.
    """
    sharded = _with_shard(documents, num_shards, group, size, lane_groups)
    sort_columns = ["group", "row.doc_id", "size"]
    with ScratchFolder(documents.sparkSession) as scratch:
        with_slots = add_running_totals(
            scratch.save(sharded),
            col("shard"),
            sort_columns,
            {"slot": lit(1)},
            ScratchFolder(scratch.spark),
        )
    return restore_input_columns(with_slots, "size", "shard", "slot")


def write_shards(
    documents: DataFrame, output_dir: str, num_shards: int, lane_groups: int = 8192
) -> None:
    """Shard as in :func:`assign_shards` and write Parquet ``shard=N`` partitions to a new folder."""
    sharded = restore_input_columns(
        _with_shard(documents, num_shards, None, None, lane_groups), "shard"
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def assign_to_least_loaded(
    sizes: Iterable[int], loads: Sequence[float], first_shard: int = 0
) -> list[int]:
    """Assign each size to the least-loaded shard, breaking ties cyclically from ``first_shard``."""
    heap = [
        (load, (shard - first_shard) % len(loads), shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tie_breaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tie_breaker, shard))
        assignments.append(shard)
    return assignments


def _with_shard(
    documents: DataFrame,
    num_shards: int,
    group: Column | None,
    size: Column | None,
    lane_groups: int,
) -> DataFrame:
    if num_shards < 1 or lane_groups < 1:
        raise ValueError("there must be a shard, and room for a group in a lane")
    # Hash collisions are harmless: the colliding groups just share a shard.
    group = xxhash64(text_hash() if group is None else group)
    size = zeroifnull(document_size_bytes() if size is None else size).cast("bigint")
    nested = nest_input_columns(documents, doc_id=col("doc_id"), group=group, size=size)
    with ScratchFolder(documents.sparkSession) as scratch:
        groups = scratch.save(nested.groupBy("group").agg(F.sum("size").alias("size")))
        assignments = materialize(
            _assign_groups_to_shards(
                groups, num_shards, max(lane_groups, 4 * num_shards)
            )
        )
    return balanced_join(nested, assignments, ["group"]).drop("doc_id")


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, lane_groups: int
) -> DataFrame:
    """Assign each group a shard. Only the largest groups are collected, to compute initial loads."""
    largest = groups.orderBy(desc("size"), desc("group")).limit(lane_groups).collect()
    num_lanes = max(1, math.ceil((groups.count() - len(largest)) / lane_groups))
    zero_loads = [0.0] * num_shards
    initial_loads = [0.0] * num_shards
    for row, shard in zip(
        largest, assign_to_least_loaded((row.size for row in largest), zero_loads)
    ):
        initial_loads[shard] += row.size / num_lanes

    def schedule_lane(table: pa.Table) -> pa.Table:
        lane_id = table["lane"][0].as_py()
        table = table.sort_by([("size", "descending"), ("group", "descending")])
        loads, first_shard = (
            (zero_loads, 0) if lane_id == _HEAVY_LANE else (initial_loads, lane_id)
        )
        assignments = assign_to_least_loaded(
            table["size"].to_pylist(), loads, first_shard
        )
        return pa.table(
            {"group": table["group"], "shard": pa.array(assignments, pa.int32())}
        )

    cutoff_group, cutoff_size = largest[-1] if largest else (0, 0)
    is_heavy = (col("size") > cutoff_size) | (
        (col("size") == cutoff_size) & (col("group") >= cutoff_group)
    )
    lane = when(is_heavy, _HEAVY_LANE).otherwise(pmod("group", lit(num_lanes)))
    add_package_to_worker_path(groups.sparkSession)
    by_lane = groups.withColumn("lane", lane).groupBy("lane")
    return by_lane.applyInArrow(schedule_lane, "group bigint, shard int")
