"""Serialise and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from stationflow.sources.gzip_streams import GZIP_WINDOW_BITS, decompress_members

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record with lowercased header names and the file offset and length of its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialise a WARC or HTTP message, omitting headers whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *fields]).encode() + _BLANK_LINE + body


def parse_head(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Parse the message at ``start`` and return its headers and body offset."""
    end = data.find(_BLANK_LINE, start)
    end = len(data) if end < 0 else end
    lines = data[start:end].decode(errors="replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block
    )
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW_BITS)
    return compressor.compress(record + _BLANK_LINE) + compressor.flush()


def unpack_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Yield records from a ``.warc.gz`` stream, raising ``ValueError`` if truncated or corrupt."""
    for offset, length, data in _iter_gzip_members(chunks):
        pos = 0
        while pos < len(data):
            headers, start = parse_head(data, pos)
            end = start + int(headers.get("content-length", 0))
            if not (
                data.startswith(b"WARC/", pos) and data.startswith(_BLANK_LINE, end)
            ):
                raise ValueError(
                    f"no whole WARC record in the gzip member at byte {offset}"
                )
            yield Record(offset, length, headers, data[start:end])
            pos = end + len(_BLANK_LINE)


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    offset, parts = 0, []
    try:
        for part, end in decompress_members(chunks):
            parts.append(part)
            if end is not None:
                yield offset, end - offset, b"".join(parts)
                offset, parts = end, []
    except EOFError as error:
        raise ValueError(f"the gzip member at byte {offset} is cut short") from error
    except zlib.error as error:
        raise ValueError(f"the gzip member at byte {offset} is corrupt") from error
