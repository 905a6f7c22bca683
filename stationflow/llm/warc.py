"""Write web pages to deduplicated WARC archives and read them back.

All I/O goes through Spark's built-in writer and reader, so any Hadoop file system is supported and
task retries do not leave duplicate files.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nvl,
    octet_length,
    replace,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.llm.batches import Batches, map_batches
from stationflow.llm.frames import text_or_empty
from stationflow.llm.warc_records import (
    Record,
    format_message,
    pack_record,
    parse_head,
    unpack_records,
)
from stationflow.operators.skew import balanced_join
from stationflow.sources.filesystem import Folder, escape_glob
from stationflow.sources.gzip_streams import map_gzip_files
from stationflow.sources.scratch import ScratchFolder

CAPTURES_SCHEMA = """
    page_id bigint, url string, captured_at timestamp_ntz, record_type string, record_id string,
    refers_to bigint, payload_bytes bigint, payload_digest string, file string, offset bigint,
    length bigint, payload binary
"""
_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_MAX_BATCH_RECORDS = 512
_MAX_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    *,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits referring to it. As is standard for web archives,
    the ``.warc.gz`` files are gzipped per record so that records can be indexed by offset.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and spaces and
    control characters in urls are percent-encoded. Rows tied for the smallest id are all responses.
    A row with a null id is a revisit if it has a duplicate with an id, and a response otherwise.

    Args:
        captured_at: Capture time of each page in UTC, as a timestamp without time zone. Null is
            written as the Unix epoch.
    """
    payload = text_or_empty("html").cast("binary")
    timestamp = nvl(
        captured_at.cast("timestamp_ntz").cast("string"), lit("1970-01-01 00:00:00")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        concat(replace(timestamp, lit(" "), lit("T")), lit("Z")).alias("date"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        originals = scratch.save(
            captures.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
            .where(col("pages") > 1)
            .drop("pages")
        )
        joined = balanced_join(
            captures, originals, ["digest"], "left", salt_by=["page_id", "url"]
        )
        members = map_batches(
            joined, partial(_serialise_pages, compression_level), "member binary"
        )
        # The text writer passes bytes through unchanged; lineSep restores each member's final NUL.
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            folder, "none", lineSep="\0"
        )
    _rename_archives(Folder(pages.sparkSession, folder))


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits in a folder's ``.warc.gz`` files as :data:`CAPTURES_SCHEMA` rows.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload, even for revisits,
    whose ``payload`` is null. ``offset`` and ``length`` locate a record in its ``file``. Files are
    streamed, so they can be any size. A corrupt file or digest mismatch fails the read.

    Args:
        payloads: Whether to return the payloads. Digests are verified either way.
    """
    parse = partial(
        _parse_archive, to_arrow_schema(StructType.fromDDL(CAPTURES_SCHEMA)), payloads
    )
    return map_gzip_files(
        spark, [escape_glob(folder)], parse, CAPTURES_SCHEMA, f"*{_SUFFIX}"
    )


def _rename_archives(folder: Folder) -> None:
    """Rename Spark's ``.txt`` output to ``.warc.gz``. Like Spark's commit, costs a rename per file."""

    def rename(name: str) -> None:
        folder.move(name, folder, name.removesuffix(".txt") + _SUFFIX)

    part_files = [
        name
        for name, size in folder.file_sizes().items()
        if size and name.endswith(".txt")
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(rename, part_files))


def _serialise_pages(level: int, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_RECORDS):
            pages = batch.slice(start, _MAX_BATCH_RECORDS).to_pylist()
            members = (pack_record(*_record(**page), level) for page in pages)
            # A gzip member ends with its uncompressed size, so its last byte is NUL below 16 MB.
            # Append an empty member to larger ones so there is always a NUL to strip.
            trimmed = [
                (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": trimmed})


def _record(
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict[str, object], bytes]:
    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["Refers-To-Page-ID"] = original
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return headers, format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _parse_archive(
    schema: pa.Schema, payloads: bool, name: str, chunks: Iterable[bytes]
) -> Batches:
    rows, buffered_bytes = [], 0
    try:
        for record in unpack_records(chunks):
            if record.headers.get("warc-type") in ("response", "revisit"):
                rows.append(_build_capture_row(name, record, payloads))
                buffered_bytes += len(record.block)
            if len(rows) == _MAX_BATCH_RECORDS or buffered_bytes > _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    except ValueError as error:
        raise ValueError(f"{name}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _build_capture_row(
    file: str, record: Record, include_payload: bool
) -> dict[str, object]:
    headers = record.headers
    http_headers, body_offset = parse_head(record.block)
    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    digest = declared_digest and declared_digest[1]
    size = _number(http_headers.get("content-length"))
    payload = None
    if headers["warc-type"] == "response":
        payload = record.block[body_offset:]
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"the payload at byte {record.offset} doesn't match its digest"
            )
    return {
        "page_id": _number(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(headers["warc-date"].removesuffix("Z")),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": _number(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "file": file,
        "offset": record.offset,
        "length": record.length,
        "payload": payload if include_payload else None,
    }


def _number(header: str | None) -> int | None:
    return int(header) if header and header.removeprefix("-").isdecimal() else None
