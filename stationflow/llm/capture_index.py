"""Build a globally sorted index of web archive captures using an external merge sort.

Each task writes its captures to shared storage as a sorted run. The runs are then range-partitioned
by key, and the run slices in each partition are merged with a loser tree (Knuth, "The Art of
Computer Programming", 5.4.1). Concatenating the partitions in order gives the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from stationflow.llm.batches import Batches, map_batches
from stationflow.llm.frames import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.sources.sizes import task_count

_SORT_COLUMNS = ("url_key", "moment", "page", "file", "offset")
_URL_PARTS_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalise a URL into a SURT-style sort key that keeps a site's pages adjacent.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PARTS_PATTERN, n) for n in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def merge_capture_index(captures: DataFrame, *, range_size: int = 200_000) -> DataFrame:
    """Assign a global sort order to captures, such as ``read_warc`` output without payloads.

    Adds ``url_key``; ``position``, a contiguous 0-based index ordered by that key and
    ``captured_at``; and ``capture_no``, a 1-based row number within each key. Ties are broken by
    ``page_id``, ``file`` and ``offset``, and duplicate rows get distinct positions. A null url or
    file sorts as an empty string, and any other null as 0. A key with many captures is split across
    several range partitions.

    Args:
        range_size: Approximate maximum number of captures merged by one task.
    """
    entries = nest_input_columns(
        captures,
        url_key=url_key(text_or_empty("url")),
        moment=coalesce(col("captured_at").cast("string"), lit("1970-01-01 00:00:00")),
        page=zeroifnull("page_id"),
        file=text_or_empty("file"),
        offset=zeroifnull("offset"),
    )
    schema = StructType([entries.schema["row"], entries.schema["url_key"]])
    schema.add("position", "long").add("capture_no", "long")
    with ScratchFolder(captures.sparkSession) as scratch:
        runs = scratch.save(
            entries.sortWithinPartitions(*_SORT_COLUMNS).withColumns(
                {"run": spark_partition_id(), "entry": monotonically_increasing_id()}
            )
        )
        num_ranges = max(task_count(runs), math.ceil(runs.count() / range_size))
        slices = runs.repartitionByRange(
            num_ranges, *_SORT_COLUMNS, "entry"
        ).sortWithinPartitions("entry")
        merged = map_batches(slices, _merge_range, schema)
        index = materialize(merged.withColumn("range", spark_partition_id()))

    with_offsets = index.join(broadcast(_compute_range_offsets(index)), "range")
    capture_no_offset = when(col("url_key") == col("first_key"), col("history_before"))
    global_numbering = {
        "position": col("position") + zeroifnull("captures_before"),
        "capture_no": col("capture_no") + zeroifnull(capture_no_offset),
    }
    return restore_input_columns(
        with_offsets.withColumns(global_numbering), "url_key", *global_numbering
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the run that lost the comparison at that node. When the winning run
    advances, only the comparisons on its leaf-to-root path are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    num_leaves = len(iterators)
    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in reversed(range(1, num_leaves)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if num_leaves else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_leaves) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Batches) -> Batches:
    """Merge one range partition and number its rows locally. Input must be grouped by run."""
    if not (input_batches := list(batches)):
        return
    entries = pa.Table.from_batches(input_batches)
    keys = list(
        zip(*(entries[name].to_pylist() for name in _SORT_COLUMNS), range(len(entries)))
    )
    run_starts = np.flatnonzero(
        np.diff(entries["run"].to_numpy(), prepend=-1, append=-1)
    )
    order, capture_nos, previous_key = [], [], None
    for key, *_, row_index in merge_runs(
        [keys[start:end] for start, end in pairwise(run_starts)]
    ):
        order.append(row_index)
        capture_nos.append(capture_nos[-1] + 1 if key == previous_key else 1)
        previous_key = key
    merged = entries.select(["row", "url_key"]).take(order)
    merged = merged.append_column("position", [np.arange(len(order))])
    yield from merged.append_column("capture_no", [capture_nos]).to_batches()


def _compute_range_offsets(index: DataFrame) -> DataFrame:
    """For each range, count the captures in preceding ranges, overall and for its ``first_key``."""
    range_stats = index.groupBy("range").agg(
        count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max(struct("url_key", "capture_no")).alias("last"),
    )
    range_window = Window.partitionBy(isnull("range")).orderBy("range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    last_key_window = Window.partitionBy("last.url_key").orderBy("range")
    last_key_totals = range_stats.withColumn(
        "open", F.sum("last.capture_no").over(last_key_window)
    )
    continues_previous_key = lag("last.url_key").over(range_window) == col("first_key")
    return last_key_totals.select(
        "range",
        "first_key",
        F.sum("captures").over(preceding_window).alias("captures_before"),
        when(continues_previous_key, lag("open").over(range_window)).alias(
            "history_before"
        ),
    )
