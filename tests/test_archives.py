"""Tests for selecting, reading and parsing archive files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest

from stationflow.operators.lines import validate_lines, parse_lines
from stationflow.sources import archives
from stationflow.sources.literals import create_station_ids_df
from stationflow.sources.scratch import materialize
from stationflow.tables import ARCHIVE_LINES, READING_COLUMNS
from tests import build
from tests.build import collect_sorted_rows, write_archive


def make_archive_lines_df(spark, lines):
    rows = (
        {"file_name": "f.gz", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    )
    return build.make_df(spark, ARCHIVE_LINES, rows)


def collect_in_line_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "line_no", *columns)]


def test_fields_are_trimmed_and_cast(spark):
    lines = [
        ' A\t,2000-02-29 ,TMAX,+007, ,I,a,2400,"x,y"',
        "A,19000101,PRCP,-12.5,,,,\r",
    ]
    parsed_df = parse_lines(make_archive_lines_df(spark, lines))
    assert collect_in_line_order(parsed_df, *READING_COLUMNS, "reason") == [
        ("A", date(2000, 2, 29), "TMAX", 7, None, "I", "a", 1440, None),
        ("A", date(1900, 1, 1), "PRCP", -13, None, None, None, None, None),
    ]


def test_validation_reports_first_error_and_skips_unselected_lines(spark):
    expected_by_line = {
        "A,20100124,TMAX,99999.4,,,,0000": (True, None),
        "": (False, "short_line"),
        "OTHER,20100124": (False, "short_line"),
        "OTHER,20100124,TMAX": (False, None),
        "a,never,TMAX,oops,,,,": (False, None),
        "A,never,SNWD,oops,,,,": (False, None),
        "A,20100124,TMAX,1,,,": (False, "missing_fields"),
        "A,20100230,TMAX,oops,,,,": (False, "bad_date"),
        "A,,TMAX,1,,,,": (False, "bad_date"),
        "A,2010-0124,TMAX,1,,,,": (False, "bad_date"),
        "A,20100124,TMAX,,,,,": (False, "bad_value"),
        "A,20100124,TMAX,-99999.5,XX,,,": (False, "bad_value"),
        f"A,20100124,TMAX,{'9' * 60},,,,": (False, "bad_value"),
        "A,20100124,TMAX,1,,,XX,dawn": (False, "long_flag"),
        "GHOST,20100124,TMAX,1,,,,2401": (False, "bad_time"),
        "GHOST,20100124,TMAX,1,,,,": (False, "unknown_station"),
    }
    station_ids_df = create_station_ids_df(spark, ["A", "A", "GHOST"])
    stations_df = build.stations(spark, "A", "OTHER")
    validated_df = validate_lines(
        make_archive_lines_df(spark, expected_by_line), station_ids_df, stations_df
    )
    expected = [
        (line_no, *result)
        for line_no, result in enumerate(expected_by_line.values(), 1)
        if any(result)
    ]
    assert (
        collect_sorted_rows(validated_df, "line_no", "accepted", "reason") == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_unselected_lines_are_collapsed_before_any_shuffle(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    unselected_lines = ["B,20100124,TMAX,1,,,,", "A,20100124,SNWD,1,,,,"] * 50
    for name in ("a.gz", "b.gz"):
        write_archive(
            tmp_path,
            name,
            [*unselected_lines, "A,20100124,TMAX,1,,,,", "short", *unselected_lines],
        )
    scanned_df = archives.ArchiveFolder(spark, str(tmp_path)).scan(["a.gz", "b.gz"])
    validated_df = validate_lines(
        scanned_df, create_station_ids_df(spark, ["A"]), keep=archives.fold_others
    )

    plan_above_scan, _ = (
        validated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FileScan text")
    )
    assert "TMAX,TMIN" in plan_above_scan.rpartition("Exchange")[2]
    materialized_df = materialize(validated_df)
    blocks_df = archives.summarise_blocks(materialized_df)
    assert collect_sorted_rows(blocks_df, "lines") == [(202,), (202,)]
    numbered_rows = collect_sorted_rows(
        archives.number_lines(materialized_df, blocks_df),
        "line_no",
        "accepted",
        "reason",
    )
    assert numbered_rows == sorted(
        [(1, False, None), (101, True, None), (102, False, "short_line")] * 2
    )


def test_overlapping_prefixes_select_each_file_once(spark, tmp_path):
    for name in (
        "2010.csv.gz",
        "2011.csv.gz",
        "2010.csv",
        "2010.csv.GZ",
        "1999.csv.gz",
    ):
        write_archive(tmp_path, name, [])
    (tmp_path / "2012.gz").mkdir()
    selection = archives.ArchiveFolder(spark, str(tmp_path)).select(
        ["201", "2010", "1850"]
    )
    assert selection.prefix_of_file == {"2010.csv.gz": "201", "2011.csv.gz": "201"}
    assert selection.unmatched_prefixes == ["1850"]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        archives.ArchiveFolder(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("large_from", [0, archives.LARGE_ARCHIVE_BYTES])
def test_line_numbers_are_stable_across_file_splits_and_repartitioning(
    spark, tmp_path, configure, monkeypatch, capsys, large_from
):
    monkeypatch.setattr(archives, "LARGE_ARCHIVE_BYTES", large_from)
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.files.maxPartitionBytes", "8000")
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.files.openCostInBytes", "1")
    file_names = ["a.gz", "b {1}*?.gz", "c%20+.gz", "plain.csv"]
    for name in file_names:
        write_archive(
            tmp_path, name, [f"{name} {line_no}\r" for line_no in range(1, 1001)]
        )

    scanned_df = archives.ArchiveFolder(spark, str(tmp_path)).scan_spread(file_names)
    scanned_df.explain()
    assert ("Exchange" in capsys.readouterr().out) is (large_from == 0)
    materialized_df = materialize(scanned_df)
    numbered_df = archives.number_lines(
        materialized_df, archives.summarise_blocks(materialized_df)
    )
    expected = [
        (name, line_no, f"{name} {line_no}\r")
        for name in file_names
        for line_no in range(1, 1001)
    ]
    assert collect_sorted_rows(numbered_df, "file_name", "line_no", "line") == expected


def test_pack_archives_writes_lines_in_order(spark):
    rows = [
        {"file_name": name, "line_no": line_no, "line": "é" * (line_no % 3)}
        for line_no in range(500, 0, -1)
        for name in ("2010.csv.gz", "notes.txt")
    ]
    expected = "".join("é" * (line_no % 3) + "\n" for line_no in range(1, 501)).encode()
    with archives.pack_archives(
        build.make_df(spark, ARCHIVE_LINES, rows)
    ) as archive_dir:
        local_dir = Path(archive_dir.path.removeprefix("file:"))
        assert gzip.decompress((local_dir / "2010.csv.gz").read_bytes()) == expected
        assert (local_dir / "notes.txt").read_bytes() == expected


def test_special_file_names_and_leading_bom_round_trip(spark):
    file_names = ["_x.gz", ".x.gz", "12:00 100%25+.gz", "encoded~_x.gz", "x.gz"]
    rows = [
        {"file_name": name, "line_no": line_no, "line": f"\ufeff{name}"}
        for name in file_names
        for line_no in (1, 2)
    ]
    lines_df = build.make_df(spark, ARCHIVE_LINES, rows)
    with archives.pack_archives(lines_df) as archive_dir:
        assert archives.ArchiveFolder(spark, archive_dir.path).damaged(file_names) == {}
        assert collect_sorted_rows(
            archives.read_archives(spark, archive_dir.path)
        ) == collect_sorted_rows(lines_df)


def test_read_archives_raises_instead_of_skipping_hidden_file(spark, tmp_path):
    write_archive(tmp_path, "_2010.gz", ["a line"])
    with pytest.raises(OSError, match="_2010.gz"):
        archives.read_archives(spark, str(tmp_path))


def test_detects_corrupt_archives_from_content(spark, tmp_path):
    expected = build.write_corrupt_archives(tmp_path, [str(i) for i in range(500)])
    write_archive(tmp_path, "no lines.gz", [])
    (tmp_path / "two members.gz").write_bytes(gzip.compress(b"a\n") * 2)
    folder = archives.ArchiveFolder(spark, str(tmp_path))
    errors_by_file = folder.damaged(folder.names)
    assert errors_by_file.keys() == expected.keys()
    assert all(keyword in errors_by_file[name] for name, keyword in expected.items())
