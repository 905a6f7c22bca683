"""End-to-end CLI tests, from store initialisation to reporting."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stationflow.cli import EXIT_FAILURE, EXIT_FILES_SKIPPED, main
from stationflow.queries import all_queries
from stationflow.tables import (
    DAILY_WEATHER,
    DAILY_KEY,
    MEASURES,
    STATION_FEED,
    STATIONS,
)
from tests import build, golden
from tests.build import collect_sorted_rows, write_archive


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture
def root(store, tmp_path) -> str:
    """Create a store with two stations, write their archives to ``in`` and return the store path."""
    records = (
        {"station_id": station_id, "state": "CO"}
        for station_id in (golden.FIRST, golden.SECOND)
    )
    pq.write_table(
        build.make_arrow_table(STATION_FEED, records), tmp_path / "feed.parquet"
    )
    write_archive(tmp_path / "in", "2010.csv.gz", golden.LINES_2010)
    write_archive(tmp_path / "in", "2010_1.csv.gz", golden.LINES_WITH_BAD_DATE)
    write_archive(tmp_path / "in", "2011.csv.gz", golden.LINES_2011)
    assert run(f"init {store.root.path}") == 0
    assert run(f"catalogue {store.root.path} {tmp_path}/feed.parquet") == 0
    return store.root.path


def test_load_and_report(spark, store, root, tmp_path, capsys):
    input_args = f"--folder {tmp_path}/in --stations {golden.FIRST},{golden.SECOND}"
    assert run(f"load {root} {input_args} --years 2010,") == EXIT_FILES_SKIPPED
    assert run(f"stage {root} {input_args} --years 2011") == 0
    assert run(f"merge {root}") == 0
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER), *DAILY_KEY, *MEASURES)
        == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    )

    query_args = f"compare_with_today {root} --month 1 --day 24 --high-f 45 --anchor {golden.SECOND}"
    assert run(f"query {query_args} --output {tmp_path}/chart") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/chart"), "series", "tmax_f"
    ) == [
        ("station", 32.0),
        ("station", 42.98),
        ("station", 51.98),
        ("today", 45.0),
    ]
    assert (
        main(["sql", root, "SELECT description FROM qflag_codes WHERE flag = 'G'"]) == 0
    )
    assert "failed gap check" in capsys.readouterr().out


def test_watch_and_enable_accept_station_file(store, root, tmp_path):
    (tmp_path / "ids.txt").write_text(f"{golden.FIRST}\n {golden.SECOND}\n")
    station_args = f"--station-file {tmp_path}/ids.txt"
    stream_args = f"--folder {tmp_path}/in --checkpoint {tmp_path}/progress"
    assert run(f"watch {root} {station_args} {stream_args}") == 0
    assert run(f"enable {root} {station_args}") == 0
    assert (
        collect_sorted_rows(store.read(DAILY_WEATHER), *DAILY_KEY, *MEASURES)
        == golden.EXPECTED_ROWS_WITHOUT_TIMESTAMPS
    )
    assert collect_sorted_rows(store.read(STATIONS), "enabled") == [(True,), (True,)]


def test_discard_release_and_compact_into_buckets(spark, store, root, tmp_path, capsys):
    write_archive(tmp_path / "in", "2012.csv.gz", ["NEWCOMER,20120101,TMAX,5,,,,"])
    stage_command = (
        f"stage {root} --folder {tmp_path}/in --stations NEWCOMER --years 2012"
    )
    assert [
        run(stage_command),
        run(f"discard {root}"),
        run(stage_command),
        run(f"merge {root}"),
    ] == [0] * 4
    assert "NEWCOMER" in capsys.readouterr().out and store.read(DAILY_WEATHER).isEmpty()
    build.append_rows(store, STATIONS, build.stations(spark, "NEWCOMER"))
    assert [run(f"release {root}"), run(f"compact {root} --station-buckets 3")] == [
        0,
        0,
    ]
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax") == [(5,)]
    assert store.current().layout.station_buckets == 3


def test_invalid_commands_fail_without_side_effects(store, root, tmp_path):
    assert run(f"init {root}") == EXIT_FAILURE
    assert run(f"merge {tmp_path}/typo") == EXIT_FAILURE
    assert run(f"query same_day_history {root} --month 2 --day 30") == EXIT_FAILURE
    assert store.read(STATIONS).count() == 2
    assert not (tmp_path / "typo").exists()


def test_every_query_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ for name, query in all_queries().items()
    )
