"""Stream the compressed bytes of gzip files, so a task can read any file size in little memory.

Spark's binary reader loads a whole file as one value, limited to 2 GB. Its text reader streams
from any Hadoop file system, so this module uses it with decompression disabled and reassembles
the resulting "lines" into the original bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from stationflow.session import add_package_to_worker_path

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS

FileReader = Callable[[str, Iterator[bytes]], Iterable[pa.RecordBatch]]

_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, as named in the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
# Every gzip member starts with this byte, and it occurs about once per 256 compressed bytes.
_SEPARATOR = b"\x1f"
_DECOMPRESS_CHUNK_BYTES = 1 << 14


def map_gzip_files(
    spark: SparkSession,
    paths: Sequence[str],
    read: FileReader,
    schema: str,
    name_glob: str = "*.gz",
) -> DataFrame:
    """Apply ``read`` to each file's name and compressed chunks, and return the resulting rows.

    Each file is read sequentially by a single task. Empty files are skipped.

    Args:
        paths: Glob patterns of files or directories.
        name_glob: A glob pattern, ending in ``.gz``, that file names must match.
    """
    add_package_to_worker_path(spark)
    reader = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS, ignoreCorruptFiles=False)
    fragments_df = reader.text(
        list(paths), lineSep=_SEPARATOR.decode(), pathGlobFilter=name_glob
    ).select(
        xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_name",
        "_metadata.file_size",
        col("value").cast("binary").alias("piece"),
    )
    return fragments_df.mapInArrow(partial(_read_files, read), schema)


def decompress_members(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Yield ``(decompressed, end_offset)`` pairs; the offset is None until a member's last chunk.

    Raises ``EOFError`` if a member is truncated, and ``zlib.error`` if one is corrupt.
    """
    decompressor, offset = None, 0
    for remaining in map(memoryview, chunks):
        while compressed := remaining[:_DECOMPRESS_CHUNK_BYTES]:
            decompressor = decompressor or zlib.decompressobj(GZIP_WINDOW_BITS)
            decompressed = decompressor.decompress(compressed)
            consumed = len(compressed) - len(decompressor.unused_data)
            remaining = remaining[consumed:]
            offset = offset + consumed
            decompressor = None if decompressor.eof else decompressor
            yield decompressed, None if decompressor else offset
    if decompressor:
        raise EOFError(f"a gzip member is unfinished at byte {offset}")


def _read_files(
    read: FileReader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, name, size), file_chunks in groupby(
        _iter_file_chunks(batches), itemgetter(0)
    ):
        yield from read(
            unquote(name), _truncate_chunks(map(itemgetter(1), file_chunks), size)
        )


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield one chunk per file in each batch, restoring the separator after every fragment."""
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["piece"]), _SEPARATOR
        )
        for start, chunk in zip(offsets, chunks):
            file_key = tuple(
                batch[name][start].as_py()
                for name in ("file", "file_name", "file_size")
            )
            yield file_key, chunk.as_py() + _SEPARATOR


def _truncate_chunks(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Truncate to the file size, the only way to tell if the final separator was in the file."""
    for chunk in chunks:
        yield chunk[:size]
        size = max(size - len(chunk), 0)
