"""Read and write folders of yearly archives: headerless text files, usually gzipped, named by year."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    try_url_decode,
    when,
)

from stationflow.operators.skew import lookup, repartition_across_cores
from stationflow.sources.filesystem import Folder, escape_glob
from stationflow.sources.gzip_check import find_corrupt_gzip_files
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import ScratchFolder
from stationflow.sources.sizes import task_count

ARCHIVE_SUFFIX = ".gz"

# Split lines on LF only, so that a rejected line is reported exactly as it was received.
LINE_END = "\n"

# Gzip is not splittable, so one task decompresses each file. Up to this size, it may also parse it.
LARGE_ARCHIVE_BYTES = 2 << 20
_SPREAD_LINES = 20_000

# Spark treats these names as hidden files or URIs and can't read them. Such files are stored under
# the prefix plus their percent-encoded name, and the original name is restored on read.
_UNREADABLE_NAME = re.compile(r"^[._]|:|\._COPYING_$")
_ENCODED_PREFIX = "encoded~"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class ArchiveSelection:
    """The archives matched by a list of file name prefixes.

    Attributes:
        prefix_of_file: Maps each selected file, in name order, to the first prefix it matches.
        unmatched_prefixes: The prefixes that no archive matches.
    """

    prefix_of_file: dict[str, str]
    unmatched_prefixes: list[str]

    @property
    def files(self) -> list[str]:
        return list(self.prefix_of_file)


class ArchiveFolder:
    """A snapshot of a download folder's file listing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path
        self._sizes = Folder(spark, path).file_sizes()
        self._stored = {
            own_name(stored_name): stored_name for stored_name in self._sizes
        }

    @property
    def names(self) -> list[str]:
        return sorted(self._stored)

    def select(self, prefixes: Sequence[str] = ("",)) -> ArchiveSelection:
        """Select the ``.gz`` files whose name starts with any prefix, e.g. ``190`` for a decade."""
        names = [name for name in self.names if name.endswith(ARCHIVE_SUFFIX)]
        prefix_by_file = {
            name: next(prefix for prefix in prefixes if name.startswith(prefix))
            for name in names
            if name.startswith(tuple(prefixes))
        }
        return ArchiveSelection(prefix_by_file, unmatched_prefixes(prefixes, names))

    def unseen(self, files: Sequence[str]) -> dict[str, str]:
        """Return the files that Spark would skip or fail to open, mapped to the reason."""
        reasons = {}
        for name in files:
            if _UNREADABLE_NAME.search(self._stored[name]):
                reasons[name] = "Spark can't open a file of this name; rename it"
            elif name.endswith(ARCHIVE_SUFFIX) and not self._size(name):
                reasons[name] = "the file has no bytes"
        return reasons

    def damaged(self, files: Sequence[str]) -> dict[str, str]:
        """Return the unreadable or corrupt files, mapped to the reason."""
        unreadable = self.unseen(files)
        gzip_files = [
            name
            for name in files
            if name.endswith(ARCHIVE_SUFFIX) and name not in unreadable
        ]
        sizes = {self._stored[name]: self._size(name) for name in gzip_files}
        corrupt = find_corrupt_gzip_files(self.spark, self._path, sizes)
        return unreadable | {
            own_name(stored_name): reason for stored_name, reason in corrupt.items()
        }

    def scan(self, files: Sequence[str]) -> DataFrame:
        """Read each file once, as ``file_name``, ``block``, ``position``, ``lines`` and ``line``.

        ``block`` and ``position`` capture line order without a shuffle or a second read;
        :func:`number_lines` converts them to line numbers. ``lines`` is the number of input lines
        a row represents. A byte-order mark at the start of a file only signals the encoding and
        is stripped.
        """
        if unreadable := self.unseen(files):
            raise OSError(
                "; ".join(f"{name}: {reason}" for name, reason in unreadable.items())
            )
        if not files:
            ddl = "file_name string, block bigint, position bigint, lines bigint, line string"
            return create_literal_df(self.spark, [], ddl)
        paths = [escape_glob(f"{self._path}/{self._stored[name]}") for name in files]
        stored_name = _percent_decoded(col("_metadata.file_name"))
        original_name = _percent_decoded(
            substr(stored_name, lit(len(_ENCODED_PREFIX) + 1))
        )
        return self.spark.read.text(paths, lineSep=LINE_END).select(
            when(stored_name.startswith(_ENCODED_PREFIX), original_name)
            .otherwise(stored_name)
            .alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            # Assigned before any shuffle, so the IDs are deterministic across task retries.
            monotonically_increasing_id().alias("position"),
            lit(1).cast("bigint").alias("lines"),
            col("value").alias("line"),
        )

    def scan_spread(self, files: Sequence[str]) -> DataFrame:
        """Like :meth:`scan`, but repartition the lines if an oversized file would cause skew."""
        lines = self.scan(files)
        sizes = [0, *map(self._size, files)]
        if max(sizes) <= max(LARGE_ARCHIVE_BYTES, 2 * sum(sizes) / task_count(lines)):
            return lines
        return repartition_across_cores(lines, floor(col("position") / _SPREAD_LINES))

    def _size(self, name: str) -> int:
        return self._sizes[self._stored[name]]


def spark_safe_name(name: str) -> str:
    """Encode a file name, if necessary, so that Spark can read the file."""
    if _UNREADABLE_NAME.search(name) or name.startswith(_ENCODED_PREFIX):
        return _ENCODED_PREFIX + re.sub(
            "[%:]|_$", lambda match: f"%{ord(match[0]):02X}", name
        )
    return name


def own_name(stored: str) -> str:
    """Decode a stored file name to the original; the inverse of :func:`spark_safe_name`."""
    if stored.startswith(_ENCODED_PREFIX):
        return unquote(stored.removeprefix(_ENCODED_PREFIX))
    return stored


def unmatched_prefixes(prefixes: Sequence[str], names: Sequence[str]) -> list[str]:
    """Return the prefixes that match no name. These are likely typos and warrant a warning."""
    unique_prefixes = dict.fromkeys(prefixes)
    return [
        prefix
        for prefix in unique_prefixes
        if not any(name.startswith(prefix) for name in names)
    ]


def is_archive(file_name: Column, prefixes: Sequence[str] = ("",)) -> Column:
    """Build a column predicate equivalent to the filter in :meth:`ArchiveFolder.select`."""
    has_prefix = reduce(
        or_, (file_name.startswith(prefix) for prefix in prefixes), lit(False)
    )
    return has_prefix & file_name.endswith(ARCHIVE_SUFFIX)


def read_archives(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Read the archives matching ``prefixes`` as ``file_name``, ``line_no`` and ``line``.

    Raises an error if any file can't be read in full.
    """
    archives = ArchiveFolder(spark, folder)
    scratch = ScratchFolder(spark)
    lines = scratch.save(archives.scan_spread(archives.select(prefixes).files))
    numbered = number_lines(lines, scratch.save(summarise_blocks(lines)))
    return numbered.select("file_name", "line_no", "line")


def fold_others(scanned: DataFrame, wanted: Column) -> DataFrame:
    """Keep rows matching ``wanted`` and collapse the rest into one per block, with a null ``line``.

    Rows are aggregated map-side, retaining enough information to number and count all lines.
    """
    detail_cols = [
        name for name in scanned.columns if name not in ("file_name", "block", "lines")
    ]
    group_keys = (when(col("_wanted"), col(name)).alias(name) for name in detail_cols)
    return (
        scanned.withColumns({"_wanted": wanted, "_first": col("position")})
        .groupBy("file_name", "block", *group_keys)
        .agg(F.min("_first").alias("_first"), F.sum("lines").alias("lines"))
        .withColumn("position", col("_first"))
        .drop("_first")
    )


def summarise_blocks(saved_scan: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the line count, line number offset and ``extra_aggs`` per block of a saved scan."""
    blocks = saved_scan.groupBy("file_name", "block").agg(
        F.min("position").alias("first"), F.sum("lines").alias("lines"), *extra_aggs
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    return blocks.withColumn(
        "shift", cumulative_lines - col("lines") + 1 - col("first")
    )


def number_lines(saved_scan: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to a saved scan using :func:`summarise_blocks` offsets."""
    with_offsets = lookup(
        saved_scan, blocks.select("file_name", "block", "shift"), ["file_name", "block"]
    )
    line_no = col("position") + col("shift")
    return with_offsets.withColumn("line_no", line_no).drop(
        "block", "position", "lines", "shift"
    )


def pack_archives(lines: DataFrame) -> ScratchFolder:
    """Write a table of ``file_name``, ``line_no`` and ``line`` back as files in a scratch folder.

    Files ending in ``.gz`` are gzipped. Each file is sorted on disk and streamed out by one task.
    File names and lines round-trip exactly through :class:`ArchiveFolder`.
    """
    spark = lines.sparkSession
    output_dir = ScratchFolder(spark).create()
    is_gzip = col("file_name").endswith(ARCHIVE_SUFFIX)
    # The reader strips one leading BOM per file, so add another if the first line starts with one.
    has_bom = (col("line_no") == 1) & col("line").startswith(_BYTE_ORDER_MARK)
    line = when(has_bom, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(col("line"))
    with ScratchFolder(spark) as temp_dir:
        for codec, condition in (("gzip", is_gzip), ("none", ~is_gzip)):
            codec_dir = temp_dir / codec
            (
                repartition_across_cores(lines.filter(condition), "file_name")
                .sortWithinPartitions("file_name", "line_no")
                .select("file_name", line.alias("line"))
                .write.partitionBy("file_name")
                .option("maxRecordsPerFile", 0)
                .option("zlib.compress.level", "BEST_SPEED")
                .text(codec_dir.path, compression=codec, lineSep=LINE_END)
            )
            for name in codec_dir.subfolders():
                partition_dir = codec_dir / name
                (part_file,) = partition_dir.part_files()
                partition_dir.move(
                    part_file,
                    output_dir,
                    spark_safe_name(unquote(name.removeprefix("file_name="))),
                )
    return output_dir


def _percent_decoded(name: Column) -> Column:
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return coalesce(when(name.contains("%"), decoded), name)
