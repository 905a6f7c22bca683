"""Tests for streaming the compressed bytes of gzip files. The corrupt files are synthetic."""

from __future__ import annotations

import codecs
import gzip
import random
import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.sources.gzip_check import find_corrupt_gzip_files
from stationflow.sources.gzip_streams import map_gzip_files, decompress_members
from tests.build import collect_sorted_rows


def test_streams_all_bytes_in_order_with_bounded_chunk_size(spark, tmp_path):
    files = {
        "large.gz": gzip.compress(random.Random(0).randbytes(12 << 20), 1),
        "ends with one %20.gz": b"\x1f\x8b\r\n\x00\xff\x1f",
        "nothing else.gz": b"\x1f\x1f\x1f",
        "none.gz": b"plain",
    }
    for name, content in {**files, "no bytes.gz": b"", "other.txt": b"text"}.items():
        (tmp_path / name).write_bytes(content)

    def summarise_chunks(name, chunks):
        checksum, max_chunk_size = 0, 0
        for chunk in chunks:
            checksum = zlib.crc32(chunk, checksum)
            max_chunk_size = max(max_chunk_size, len(chunk))
        yield pa.record_batch(
            {"name": [name], "checksum": [checksum], "largest": [max_chunk_size]}
        )

    schema_ddl = "name string, checksum bigint, largest bigint"
    summaries = collect_sorted_rows(
        map_gzip_files(spark, [str(tmp_path)], summarise_chunks, schema_ddl)
    )
    assert [row[:2] for row in summaries] == [
        (name, zlib.crc32(files[name])) for name in sorted(files)
    ]
    assert max(max_chunk_size for *_, max_chunk_size in summaries) < 4 << 20


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(max_size=60), max_size=4), st.integers(1, 90))
def test_member_boundaries_are_independent_of_chunk_size(contents, chunk_size):
    members = [gzip.compress(content) for content in contents]
    compressed = b"".join(members)
    parts = list(
        decompress_members(
            compressed[offset : offset + chunk_size]
            for offset in range(0, len(compressed), chunk_size)
        )
    )
    assert b"".join(part for part, _ in parts) == b"".join(contents)
    end_offsets = [end for _, end in parts if end is not None]
    assert [
        compressed[start:end] for start, end in zip([0, *end_offsets], end_offsets)
    ] == members


def test_detects_corrupt_header_or_trailer_in_multi_chunk_file(spark, tmp_path):
    valid_gzip = gzip.compress(random.Random(0).randbytes(6 << 20), 1)
    files = {
        "sound.gz": valid_gzip,
        "cut.gz": valid_gzip[:-1],
        "checksum.gz": valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        "header.gz": b"?" + valid_gzip,
        "marked.gz": codecs.BOM_UTF8 + valid_gzip,
        "only a mark.gz": codecs.BOM_UTF8,
    }
    sizes = {
        name: (tmp_path / name).write_bytes(content) for name, content in files.items()
    }
    assert find_corrupt_gzip_files(
        spark, str(tmp_path), sizes
    ).keys() == files.keys() - {"sound.gz"}
