"""Tests for store transactions, partitioning, schema migrations and the scratch folder."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stationflow import codes
from stationflow.plans.merge import discard_staged
from stationflow.plans.schema import (
    add_column,
    compact_tables,
    create_store,
    drop_column,
)
from stationflow.queries.coverage import STATION_YEAR_SQL, station_year
from stationflow.sources.dataset import Dataset
from stationflow.sources.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    shared_folder,
)
from stationflow.sources.store import ConcurrentModificationError, Store
from stationflow.tables import (
    CORE_TABLES,
    DAILY_WEATHER,
    HELD_READINGS,
    STAGED_READINGS,
    STATIONS,
)
from tests import build
from tests.build import append_rows, collect_sorted_rows
from tests.compare import assert_matches_sql


def test_failed_transaction_commits_nothing(spark, store):
    append_rows(store, STAGED_READINGS, build.readings(spark, {"value": 1}))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(DAILY_WEATHER, build.make_daily_df(spark, {"tmax": 1}))
        txn.clear(STAGED_READINGS)
        raise ZeroDivisionError
    assert (store.read(STAGED_READINGS).count(), store.read(DAILY_WEATHER).count()) == (
        1,
        0,
    )


def test_concurrent_write_fails_second_commit(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as stale_txn:
        append_rows(
            Store(spark, store.root.path), STATIONS, build.stations(spark, "FAST")
        )
        stale_txn.append(STATIONS, build.stations(spark, "SLOW"))
    assert collect_sorted_rows(store.read(STATIONS), "station_id") == [("FAST",)]


def test_reads_use_snapshot_isolation(spark, store):
    append_rows(store, STAGED_READINGS, build.readings(spark, {"value": 1}))
    snapshot_df = store.read(STAGED_READINGS)
    discard_staged(store)
    assert (snapshot_df.count(), store.read(STAGED_READINGS).count()) == (1, 0)


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, store):
    append_rows(
        store,
        DAILY_WEATHER,
        build.make_daily_df(spark, {"obs_date": date(1900, 1, 1)}, {"tmax": 1}),
    )
    old_files = store.read(DAILY_WEATHER, [1900]).inputFiles()
    with store.transaction() as txn:
        txn.replace(
            DAILY_WEATHER, build.make_daily_df(spark, {"tmax": 2}), parts=["2010_1"]
        )
    assert store.read(DAILY_WEATHER, [1900]).inputFiles() == old_files
    assert len(old_files) == 1
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "obs_date", "tmax") == [
        (date(1900, 1, 1), None),
        (build.DEFAULT_DATE, 2),
    ]


def test_unused_folders_lists_only_replaced_data(spark, store):
    def get_input_folders(df) -> set[str]:
        return {
            str(Path(file.removeprefix("file://")).parent) for file in df.inputFiles()
        }

    append_rows(
        store,
        DAILY_WEATHER,
        build.make_daily_df(spark, {"obs_date": date(1900, 1, 1)}, {}),
    )
    append_rows(store, STAGED_READINGS, build.readings(spark, {}))
    append_rows(store, STATIONS, build.stations(spark, "A"))
    (store.root / "progress" / "offsets").create()
    assert store.unused_folders() == []

    replaced_folders = get_input_folders(
        store.read(DAILY_WEATHER, [2010])
    ) | get_input_folders(store.read(STAGED_READINGS))
    with store.transaction() as txn:
        txn.replace(DAILY_WEATHER, build.make_daily_df(spark, {}), parts=["2010_1"])
        txn.clear(STAGED_READINGS)
    assert set(store.unused_folders()) == replaced_folders


def test_working_copy_writes_do_not_affect_source(spark, store):
    append_rows(
        store,
        DAILY_WEATHER,
        build.make_daily_df(
            spark, {"obs_date": date(1900, 1, 1), "tmax": 1}, {"tmax": 2}
        ),
    )
    working_copy = Dataset(spark, store.root.path).working_copy(
        DAILY_WEATHER, STAGED_READINGS
    )
    with working_copy.transaction() as txn:
        txn.replace(
            DAILY_WEATHER, build.make_daily_df(spark, {"tmax": 3}), parts=["2010_1"]
        )
    nested_copy = Dataset(spark, working_copy.root.path).working_copy(DAILY_WEATHER)

    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax") == [(1,), (2,)]
    for store_copy in (working_copy, nested_copy):
        assert collect_sorted_rows(store_copy.read(DAILY_WEATHER), "tmax") == [
            (1,),
            (3,),
        ]
        assert collect_sorted_rows(store_copy.read(DAILY_WEATHER, [1900]), "tmax") == [
            (1,)
        ]


def test_compaction_merges_small_files_and_preserves_rows(spark, store):
    for station_id in "ABC":
        append_rows(store, STATIONS, build.stations(spark, station_id))
    compact_tables(store, most_folders=2)
    assert len(store.read(STATIONS).inputFiles()) == 1
    assert collect_sorted_rows(store.read(STATIONS), "station_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_current_returns_latest_version(store):
    for run_number in range(1, 13):
        with store.transaction() as txn:
            txn.counters["run"] = run_number
    assert (store.current().number, store.current().counters) == (12, {"run": 12})


def test_create_store_resets_tables_and_seeds_lookup_tables(spark, store):
    append_rows(store, DAILY_WEATHER, build.make_daily_df(spark, {"tmax": 1}))
    with store.transaction() as txn:
        txn.define(HELD_READINGS)
    for _ in range(2):
        create_store(store, codes.element_codes(spark), codes.flag_codes(spark))
    assert store.current().tables() == list(CORE_TABLES)
    assert [store.read(table).count() for table in CORE_TABLES] == [
        0,
        0,
        0,
        5,
        9,
        14,
        30,
    ]
    assert all(dict(store.read(table).dtypes) == table.columns for table in CORE_TABLES)


def test_add_column_applies_default_to_existing_and_new_rows(spark, store):
    old_schema_df = build.stations(spark, "OLD").drop("enabled")
    append_rows(
        store,
        replace(STATIONS, columns=dict(old_schema_df.dtypes), defaults={}),
        old_schema_df,
    )
    assert "enabled" not in store.read(STATIONS).columns

    add_column(store, STATIONS, "enabled", "boolean", default=False)
    append_rows(store, STATIONS, build.stations(spark, "NEW").drop("enabled"))
    append_rows(
        store,
        STATIONS,
        build.make_df(spark, STATIONS, [{"station_id": "ON", "enabled": True}]),
    )
    version = store.current().number
    add_column(store, STATIONS, "enabled", "boolean", default=False)

    assert store.current().number == version
    enabled_flags = collect_sorted_rows(store.read(STATIONS), "station_id", "enabled")
    assert enabled_flags == [("NEW", False), ("OLD", False), ("ON", True)]


@pytest.mark.parametrize("rewrite", [False, True])
def test_re_adding_dropped_column_does_not_restore_values(spark, store, rewrite):
    append_rows(store, DAILY_WEATHER, build.make_daily_df(spark, {"tmax": 1}))
    add_column(store, DAILY_WEATHER, "tavg", "int", default=5)
    drop_column(store, DAILY_WEATHER, "tavg", rewrite=rewrite)

    assert store.read(DAILY_WEATHER).columns == list(DAILY_WEATHER.columns)
    (file,) = store.read(DAILY_WEATHER).inputFiles()
    assert ("tavg" in pq.read_schema(file).names) is not rewrite
    add_column(store, DAILY_WEATHER, "tavg", "int", default=None)
    assert collect_sorted_rows(store.read(DAILY_WEATHER), "tmax", "tavg") == [(1, None)]


def test_drop_column_rejects_partition_source_column(spark, store):
    append_rows(store, DAILY_WEATHER, build.make_daily_df(spark, {}))
    with pytest.raises(ValueError, match="obs_date"):
        drop_column(store, DAILY_WEATHER, "obs_date")


def test_store_query_matches_snapshot_and_prunes_partitions(spark, store, small_dir):
    Dataset(spark, small_dir).copy_to(store, DAILY_WEATHER)
    result_df = station_year(spark, store.root.path)
    assert assert_matches_sql(result_df, STATION_YEAR_SQL, small_dir) > 0
    assert all("part=2000_" in file for file in result_df.inputFiles())


def test_scratch_cleanup_preserves_other_scratch_folders(spark):
    other_scratch = ScratchFolder(spark).create()
    with ScratchFolder(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(shared_folder(spark))
    assert (scratch.exists(), other_scratch.exists()) == (False, True)


def test_shared_folder_setting_is_required_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        shared_folder(make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///s"}))
        == "hdfs:///s"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_cluster_session({}))
