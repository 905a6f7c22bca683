"""Tests for WARC archives: lossless round trips, file format and merged index ordering."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stationflow.llm import queries
from stationflow.llm.capture_index import merge_capture_index, merge_runs, url_key
from stationflow.llm.warc import read_warc, write_warc
from stationflow.llm.warc_records import pack_record, unpack_records
from stationflow.sources.literals import create_literal_df
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.llm import corpora

NOON = datetime(2012, 1, 24, 12)
PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp_ntz"
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" + "x" * 100


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcast):
    large_payload = "y" * (17 << 20)
    rows = [
        (5, "http://a.example/", EDGE_CASE_PAYLOAD, NOON),
        (
            3,
            "http://b.example/a b\r\nPage-ID: 9",
            EDGE_CASE_PAYLOAD,
            NOON + timedelta(microseconds=500),
        ),
        (None, "http://é.example/", EDGE_CASE_PAYLOAD, NOON),
        (6, None, None, None),
        *[(7, "", "z" * 100, NOON)] * 2,
        *[(page_id, "http://c.example/", "z" * 99, NOON) for page_id in (8, 9)],
        (-1, "http://d.example/", large_payload, NOON),
    ]
    pages_df = corpora.with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    )
    write_warc(pages_df, f"{tmp_path}/out", col("fetched"), records_per_file=2)
    captures_df = read_warc(spark, f"{tmp_path}/out")
    payload_size = len(EDGE_CASE_PAYLOAD.encode())
    assert collect_sorted_rows(
        captures_df, "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    ) == [
        (None, "revisit", 3, payload_size, None),
        (-1, "response", None, len(large_payload), large_payload.encode()),
        (3, "response", None, payload_size, EDGE_CASE_PAYLOAD.encode()),
        (5, "revisit", 3, payload_size, None),
        (6, "response", None, 0, b""),
        *[(7, "response", None, 100, b"z" * 100)] * 2,
        *[(page_id, "response", None, 99, b"z" * 99) for page_id in (8, 9)],
    ]
    assert collect_sorted_rows(
        captures_df.filter("page_id IN (3, 6)"), "url", "captured_at"
    ) == [
        ("about:blank", datetime(1970, 1, 1)),
        ("http://b.example/a%20b%0D%0APage-ID:%209", rows[1][3]),
    ]
    locations = collect_sorted_rows(
        captures_df, "file", "offset", "length", "record_id"
    )
    for file, offset, length, record_id in locations:
        record = gzip.decompress(
            Path(tmp_path, "out", file).read_bytes()[offset : offset + length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {record_id}\r\n".encode() in record


def test_reads_multi_chunk_archive_from_external_writer(spark, tmp_path):
    rng = random.Random(0)
    payloads = [rng.randbytes(rng.randrange(1 << 19)) for _ in range(50)]
    members = [pack_record({"WARC-Type": "warcinfo"}, b"software: another", 1)]
    for page_id, payload in enumerate(payloads):
        headers = {
            "WARC-Type": "response",
            "WARC-Date": "2012-01-24T12:00:00Z",
            "Page-ID": page_id,
        }
        members.append(pack_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + payload, 1))
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(members))
    captures_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(captures_df, "file", "offset", "length", "payload") == [
        ("a crawl.warc.gz", offset, len(member), payload)
        for offset, member, payload in zip(
            accumulate(map(len, members)), members[1:], payloads
        )
    ]


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(
        create_literal_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/out", col("fetched")
    )
    assert merge_capture_index(read_warc(spark, f"{tmp_path}/out")).isEmpty()


def test_rejects_corrupt_gzip_members():
    # Simulate corruption by modifying a valid record.
    member = pack_record({"WARC-Type": "resource"}, b"body", 1)
    truncated_block = gzip.compress(gzip.decompress(member)[:-6])
    for corrupted in (
        member[:-3],
        member[:-8] + bytes(8),
        member + b"junk",
        truncated_block,
    ):
        with pytest.raises(ValueError, match="gzip member"):
            list(unpack_records([corrupted]))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 9), max_size=8).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_share_a_canonical_key(spark):
    expected_keys = {
        "https://jo@www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org/a?x=1&y=2": "org,example)/a?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
    }
    assert list(
        spark.range(1).select(*map(url_key, map(lit, expected_keys))).first()
    ) == [*expected_keys.values()]


def test_index_is_globally_sorted_when_a_url_spans_ranges(spark):
    rng = random.Random(3)
    urls = (
        [f"http://{host}.example/" for host in "ab\uffff😀mz"]
        + ["http://m.example"] * 6
        + [None]
    )
    rows = [
        (
            rng.choice(urls),
            NOON + timedelta(seconds=rng.randrange(90) / 4),
            page_id,
            "f",
            0,
        )
        for page_id in range(600)
    ]
    schema = "url string, captured_at timestamp_ntz, page_id bigint, file string, offset bigint"
    captures_df = create_literal_df(
        spark, [*rows, *rows[:5], (None,) * 5], schema
    ).repartition(7)
    index_df = merge_capture_index(
        corpora.with_conflicting_columns(captures_df), range_size=40
    )
    actual = collect_sorted_rows(
        index_df, "position", "url_key", "captured_at", "page_id", "capture_no"
    )
    assert [row[0] for row in actual] == list(range(606))
    assert [row[1:4] for row in actual] == collect_sorted_rows(
        index_df, "url_key", "captured_at", "page_id"
    )
    capture_counts = Counter(row[1] for row in actual).values()
    assert [row[4] for row in actual] == [
        i + 1 for count in capture_counts for i in range(count)
    ]
    corpora.assert_conflicting_columns_preserved(index_df)


def test_query_matches_sql(spark, medium_dir):
    captures_df = queries.archived_captures(spark, medium_dir)
    records_df = captures_df.select(captures_df.columns[:5])
    assert_matches_sql(records_df, queries.ARCHIVED_RECORDS_SQL, medium_dir)
