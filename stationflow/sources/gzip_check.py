"""Detect truncated and corrupt gzip files before any of their lines are ingested.

Spark on its own either fails the whole job or keeps the readable prefix of such a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import SparkSession

from stationflow.sources.filesystem import escape_glob
from stationflow.sources.gzip_streams import map_gzip_files, decompress_members

_MIN_GZIP_BYTES = 20
_TRUNCATED_REASON = "the file is cut short"
_CORRUPT_REASON = "the file is corrupt"


def find_corrupt_gzip_files(
    spark: SparkSession, folder: str, file_sizes: Mapping[str, int]
) -> dict[str, str]:
    """Validate the files in one Spark job and map each invalid file to its failure reason."""
    if not file_sizes:
        return {}
    paths = [escape_glob(f"{folder}/{name}") for name in file_sizes]
    corrupt_df = map_gzip_files(
        spark, paths, _report_corruption, "name string, reason string"
    )
    undersized = {
        name: _TRUNCATED_REASON
        for name, size in file_sizes.items()
        if size < _MIN_GZIP_BYTES
    }
    return undersized | dict(corrupt_df.collect())


def detect_gzip_corruption(chunks: Iterable[bytes]) -> str | None:
    """Return the failure reason, or None for complete gzip members with valid checksums."""
    try:
        member_count = sum(
            end_offset is not None for _, end_offset in decompress_members(chunks)
        )
    except EOFError:
        return _TRUNCATED_REASON
    except zlib.error:
        return _CORRUPT_REASON
    return None if member_count else _TRUNCATED_REASON


def _report_corruption(name: str, chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    if reason := detect_gzip_corruption(chunks):
        yield pa.record_batch({"name": [name], "reason": [reason]})
