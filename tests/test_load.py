"""End-to-end tests for loading, staging and converting archive files into stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from stationflow.operators.reports import same_day_history
from stationflow.plans import load
from stationflow.plans.load import LoadOptions, ErrorPolicy
from stationflow.plans.merge import merge_staged, release_held
from stationflow.queries import loading
from stationflow.sources.archives import ArchiveFolder, read_archives
from stationflow.sources.literals import create_station_ids_df
from stationflow.tables import (
    ARCHIVED_READINGS,
    CELL_ORIGINS,
    DAILY_WEATHER,
    INDEX_PAGES,
    DAILY_KEY,
    LOAD_LEDGER,
    MEASURES,
    MISSING_ARCHIVES,
    REJECTED_LINES,
    STAGED_READINGS,
    STATIONS,
    UNCONVERTED_LINES,
)
from tests import build, golden
from tests.build import EARLIER, LATER, append_rows, collect_sorted_rows, write_archive
from tests.compare import assert_matches_sql, run_sql

EXPECTED_REJECTED_LINE = ("2010_1.csv.gz", 2, "bad_date", golden.LINES_WITH_BAD_DATE[1])


@pytest.fixture
def folder(tmp_path: Path) -> str:
    write_archive(tmp_path / "in", "2010.csv.gz", golden.LINES_2010)
    write_archive(tmp_path / "in", "2010_1.csv.gz", golden.LINES_WITH_BAD_DATE)
    write_archive(tmp_path / "in", "2011.csv.gz", golden.LINES_2011)
    write_archive(tmp_path / "in", "2012.csv.gz", [])
    return str(tmp_path / "in")


@pytest.fixture
def wanted(spark, store):
    append_rows(store, STATIONS, build.stations(spark, golden.FIRST, golden.SECOND))
    return create_station_ids_df(spark, [golden.FIRST, golden.SECOND])


def measures(store):
    return collect_sorted_rows(store.read(DAILY_WEATHER), *DAILY_KEY, *MEASURES)


def test_incremental_loads_match_golden_table_and_report(store, folder, wanted):
    load.load_archives(folder, ["2010."], wanted, store, LoadOptions(run_time=EARLIER))
    load.load_archives(folder, ["2011"], wanted, store, LoadOptions(run_time=LATER))
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER).drop("daily_id"))
        == golden.EXPECTED_DAILY_ROWS
    )

    history_df = same_day_history(
        store.read(DAILY_WEATHER), store.read(STATIONS), "CO", 1, 24
    )
    assert [row[-3:] for row in history_df.collect()] == [
        (42.98, 19.04, 31.01),
        (32.0, -40.0, -4.0),
        (51.98, 31.1, 41.54),
    ]


def test_file_with_invalid_line_is_skipped_and_reported(store, folder, wanted):
    report = load.load_archives(folder, ["201", "2010", "1850"], wanted, store)
    assert measures(store) == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    assert collect_sorted_rows(store.read(REJECTED_LINES)) == [EXPECTED_REJECTED_LINE]
    assert report == load.LoadReport(
        rows_collected=12,
        lines_rejected=1,
        loaded_files=["2010.csv.gz", "2011.csv.gz"],
        failed_files=["2010_1.csv.gz"],
        unmatched_prefixes=["1850"],
    )


def test_reload_with_same_run_time_is_idempotent(store, folder, wanted):
    load.load_archives(folder, ["20"], wanted, store, LoadOptions(run_time=LATER))
    tables = (DAILY_WEATHER, REJECTED_LINES, LOAD_LEDGER)
    rows_before = [collect_sorted_rows(store.read(table)) for table in tables]
    load.load_archives(folder, ["20"], wanted, store, LoadOptions(run_time=LATER))
    assert [collect_sorted_rows(store.read(table)) for table in tables] == rows_before


def test_skip_line_policy_loads_remaining_valid_lines(store, folder, wanted):
    report = load.load_archives(
        folder, ["2010_"], wanted, store, LoadOptions(ErrorPolicy.SKIP_LINE)
    )
    assert (report.rows_collected, report.lines_rejected, report.failed_files) == (
        1,
        1,
        [],
    )
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax", "tmin") == [
        (None, -1)
    ]
    assert collect_sorted_rows(store.read(REJECTED_LINES)) == [EXPECTED_REJECTED_LINE]


def test_load_with_no_matching_rows_does_not_create_daily_table(spark, store, folder):
    report = load.load_archives(
        folder, ["20"], create_station_ids_df(spark, ["NOBODY"]), store
    )
    assert report == load.LoadReport()
    assert not (store.root / DAILY_WEATHER.name).exists()


def test_resume_skips_committed_files(store, folder, wanted):
    fail_fast_options = LoadOptions(ErrorPolicy.STOP, run_time=EARLIER)
    first_report = load.load_archives(folder, ["20"], wanted, store, fail_fast_options)
    assert (first_report.loaded_files, first_report.stopped_at) == (
        ["2010.csv.gz"],
        "2010_1.csv.gz",
    )
    Path(folder, "2010.csv.gz").write_bytes(b"no longer readable")

    load.load_archives(
        folder, ["20"], wanted, store, LoadOptions(resume=True, run_time=LATER)
    )
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER).drop("daily_id"))
        == golden.EXPECTED_DAILY_ROWS
    )
    assert collect_sorted_rows(store.read(REJECTED_LINES)) == [EXPECTED_REJECTED_LINE]
    assert collect_sorted_rows(store.read(LOAD_LEDGER)) == [
        ("2010.csv.gz", 1, "loaded", 9, 7, None),
        ("2010_1.csv.gz", 2, "failed", 2, 0, "bad_date"),
        ("2011.csv.gz", 2, "loaded", 5, 5, None),
        ("2012.csv.gz", 2, "empty", 0, 0, None),
    ]


def test_skips_corrupt_files_and_loads_valid_files(store, folder, wanted):
    corrupt_files = build.write_corrupt_archives(
        Path(folder), golden.LINES_WITH_BAD_DATE[:1] * 50
    )
    report = load.load_archives(folder, [""], wanted, store)
    assert measures(store) == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    assert report.failed_files == sorted([*corrupt_files, "2010_1.csv.gz"])
    corrupt_entries_df = store.read(LOAD_LEDGER).filter(
        "status = 'damaged' AND line_count IS NULL"
    )
    reasons = dict(collect_sorted_rows(corrupt_entries_df, "file_name", "reason"))
    assert all(keyword in reasons[name] for name, keyword in corrupt_files.items())


def test_resume_loads_redownloaded_file(store, folder, wanted):
    # Simulate a corrupt download.
    Path(folder, "2011.csv.gz").write_bytes(b"half a download")
    load.load_archives(folder, ["20"], wanted, store)
    write_archive(Path(folder), "2011.csv.gz", golden.LINES_2011)
    report = load.load_archives(folder, ["20"], wanted, store, LoadOptions(resume=True))
    assert (report.loaded_files, measures(store)) == (
        ["2011.csv.gz"],
        golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS,
    )


def test_batched_load_preserves_committed_batches_after_crash(
    store, folder, wanted, monkeypatch
):
    def fail_on_2011_archive(_, files) -> dict:
        if files == ["2011.csv.gz"]:
            raise ConnectionError("simulated crash")
        return {}

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ArchiveFolder, "damaged", fail_on_2011_archive)
        batched_options = LoadOptions(files_per_commit=1, run_time=EARLIER)
        load.load_archives(folder, ["20"], wanted, store, batched_options)
    assert collect_sorted_rows(store.read(LOAD_LEDGER), "run_no", "status") == [
        (1, "failed"),
        (1, "loaded"),
    ]

    load.load_archives(
        folder, ["20"], wanted, store, LoadOptions(resume=True, run_time=LATER)
    )
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER).drop("daily_id"))
        == golden.EXPECTED_DAILY_ROWS
    )


def test_load_from_index_follows_prefix_order(spark, store, folder, wanted):
    file_names = ("2010.csv.gz", "2011.csv.gz", "2011_9.csv.gz", "2010.csv.gz")
    html = "<table><tr>" + "".join(
        f'<td><a href="{name}">get</a></td>' for name in file_names
    )
    pages_df = build.make_df(
        spark, INDEX_PAGES, [{"url": "https://mirror.example", "html": html}]
    )

    report = load.load_from_index(
        pages_df, folder, ["2011", "2010", "2012"], wanted, store
    )
    assert report.loaded_files == ["2011.csv.gz", "2010.csv.gz"]
    assert (report.missing_links, report.unmatched_prefixes) == (1, ["2012"])
    assert collect_sorted_rows(store.read(MISSING_ARCHIVES)) == [("2011_9.csv.gz",)]
    load.load_from_index(
        pages_df, folder, ["2011", "2010"], wanted, store, LoadOptions(resume=True)
    )
    revised_row_filter = f"station_id = '{golden.SECOND}' AND obs_date = '2010-01-24'"
    assert collect_sorted_rows(
        store.read(DAILY_WEATHER).filter(revised_row_filter), "tmax", "snow"
    ) == [(100, 20)]
    assert collect_sorted_rows(
        store.read(CELL_ORIGINS).filter(revised_row_filter),
        "element",
        "value",
        "file_name",
    ) == [
        ("SNOW", 20, "2011.csv.gz"),
        ("TMAX", 100, "2010.csv.gz"),
        ("TMIN", -5, "2010.csv.gz"),
    ]


def test_load_from_index_matches_sql_on_edge_case_files(spark, awkward_dir):
    files = ["2009.csv.gz", "2010.csv", "2010.csv.gz", "1900.csv.gz"]
    cells_df = loading.load_from_index(spark, awkward_dir)
    assert (
        assert_matches_sql(
            cells_df, loading.LAST_LOADED_CELLS_SQL, awkward_dir, files=files
        )
        > 0
    )


def test_releasing_held_readings_does_not_overwrite_newer_values(spark, store, folder):
    held_readings = [
        {"station_id": golden.SECOND, "element": element, "value": 1}
        for element in ("TMAX", "PRCP")
    ]
    append_rows(store, STAGED_READINGS, build.readings(spark, *held_readings))
    merge_staged(store)
    append_rows(store, STATIONS, build.stations(spark, golden.SECOND))
    load.load_archives(
        folder, ["2011"], create_station_ids_df(spark, [golden.SECOND]), store
    )
    assert collect_sorted_rows(release_held(store), "seq", "outcome") == [
        (1, "superseded"),
        (2, "merged"),
    ]
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax", "prcp") == [(111, 1)]


def test_stage_then_merge_matches_direct_load(spark, store, folder, wanted):
    last_seq = 0
    for prefix, run_time in (("2010.", EARLIER), ("2011", LATER)):
        staged_df = load.stage_lines(
            read_archives(spark, folder, [prefix]), wanted, store, run_time
        )
        seq_rows = collect_sorted_rows(staged_df, "seq")
        assert collect_sorted_rows(
            store.read(STAGED_READINGS), "seq", "created_at"
        ) == [(*row, run_time) for row in seq_rows]
        assert seq_rows[0][0] > last_seq
        last_seq = seq_rows[-1][0]
        merge_staged(store, run_time)
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER).drop("daily_id"))
        == golden.EXPECTED_DAILY_ROWS
    )


def test_staging_preserves_existing_rows_and_quarantines_invalid_lines(
    spark, store, folder, wanted
):
    append_rows(store, STAGED_READINGS, build.readings(spark, {"seq": 500, "value": 9}))
    load.stage_lines(read_archives(spark, folder, ["2010_"]), wanted, store)
    assert collect_sorted_rows(store.read(STAGED_READINGS), "seq", "value") == [
        (500, 9),
        (501, -1),
    ]
    assert collect_sorted_rows(store.read(REJECTED_LINES)) == [EXPECTED_REJECTED_LINE]


def test_staging_empty_batch_writes_nothing(spark, store, folder):
    load.stage_lines(
        read_archives(spark, folder), create_station_ids_df(spark, []), store
    )
    assert not store.root.exists()


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_staged_readings_match_sql_and_have_increasing_seq(spark, request, data):
    data_dir = request.getfixturevalue(data)
    staged_df = loading.stage_archives(spark, data_dir)
    assert_matches_sql(staged_df.drop("seq"), loading.APPENDED_READINGS_SQL, data_dir)
    (max_seq_row,) = run_sql(
        "SELECT max(seq) AS seq FROM staged_readings", data_dir
    ).to_pylist()
    seq_values = [max_seq_row["seq"]] + [
        row[-1] for row in collect_sorted_rows(staged_df, "file_name", "line_no", "seq")
    ]
    assert seq_values == sorted(set(seq_values))


def test_convert_archives_is_idempotent(store, folder):
    for _ in range(2):
        load.convert_archives(folder, store)
    assert store.read(ARCHIVED_READINGS).count() == 14
    assert store.read(ARCHIVED_READINGS, [2011]).count() == 2
    unconverted_rows = collect_sorted_rows(store.read(UNCONVERTED_LINES))
    assert unconverted_rows == [
        ("2010.csv.gz", 9, "bad_value", golden.LINES_2010[-1]),
        EXPECTED_REJECTED_LINE,
    ]
