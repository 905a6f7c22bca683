"""Tests for the merge: explicit cases and comparison with a row-by-row reference."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.operators.merge import (
    apply_changes,
    latest_observations,
    pivot_elements,
    with_stored_value,
)
from stationflow.plans.merge import discard_staged, merge_staged, release_held
from stationflow.plans.repair import repair_duplicate_keys
from stationflow.plans.schema import add_column
from stationflow.sources.scratch import materialize
from stationflow.sources.store import Store, Version
from stationflow.tables import (
    DAILY_WEATHER,
    HELD_READINGS,
    DAILY_KEY,
    ELEMENT_TO_MEASURE,
    MEASURES,
    REMOVED_DAILY_ROWS,
    STAGED_READINGS,
    STATIONS,
)
from tests import build
from tests.build import DEFAULT_DATE, EARLIER, LATER, append_rows, collect_sorted_rows
from tests.costs import count_shuffled_rows

STORED_ROW = {"tmax": 10, "tmin": -10, "created_at": EARLIER, "modified_at": EARLIER}
RESULT_COLUMNS = ("obs_minute", "tmax", "tmin", "created_at", "modified_at")


@pytest.mark.parametrize(
    ("staged", "expected"),
    [
        pytest.param(
            [{"value": 20}],
            [(None, 20, -10, EARLIER, LATER)],
            id="absent element stays",
        ),
        pytest.param(
            [{"value": None}], [(None, None, -10, EARLIER, LATER)], id="null erases"
        ),
        pytest.param(
            [{"value": 10}], [(None, 10, -10, EARLIER, LATER)], id="same value stamps"
        ),
        pytest.param(
            [{"seq": 9, "value": 30, "qflag": "X"}, {"seq": 2, "value": 20}],
            [(None, 30, -10, EARLIER, LATER)],
            id="last arrival wins although flagged",
        ),
        pytest.param(
            [{"element": "SNWD", "value": 5}, {"element": "tmin", "value": 5}],
            [(None, 10, -10, EARLIER, EARLIER)],
            id="other elements leave a stored row",
        ),
        pytest.param(
            [
                {"element": "SNWD", "value": 5, "obs_minute": 0},
                {"value": 7, "obs_minute": 1440},
            ],
            [
                (None, 10, -10, EARLIER, EARLIER),
                (0, None, None, LATER, LATER),
                (1440, 7, None, LATER, LATER),
            ],
            id="each time is a key, whatever its element",
        ),
    ],
)
def test_apply_changes(spark, staged, expected):
    changes = pivot_elements(build.readings(spark, *staged))
    merged = apply_changes(
        build.make_daily_df(spark, STORED_ROW).drop("daily_id"), changes, LATER
    )
    assert collect_sorted_rows(merged, *RESULT_COLUMNS) == expected


keys = {
    "station_id": st.sampled_from(["A", "a"]),
    "obs_date": st.sampled_from([DEFAULT_DATE, date(1900, 1, 1)]),
    "obs_minute": st.sampled_from([None, 0]),
}
values = st.none() | st.integers(-3, 3)
stored_row_strategy = st.fixed_dictionaries({**keys, **dict.fromkeys(MEASURES, values)})
staged_rows = st.fixed_dictionaries(
    {**keys, "element": st.sampled_from([*ELEMENT_TO_MEASURE, "SNWD"]), "value": values}
)


def merge_row_by_row(stored: list[dict], staged: list[dict]) -> Counter:
    table = [dict(row) for row in stored]
    for reading in staged:
        key = {name: reading[name] for name in DAILY_KEY}
        if not any(key.items() <= row.items() for row in table):
            table.append({**key, **dict.fromkeys(MEASURES)})
        for row in table:
            if key.items() <= row.items() and reading["element"] in ELEMENT_TO_MEASURE:
                row[ELEMENT_TO_MEASURE[reading["element"]]] = reading["value"]
    return Counter(
        tuple(row[name] for name in (*DAILY_KEY, *MEASURES)) for row in table
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(stored_row_strategy, max_size=8),
    st.lists(staged_rows, max_size=30),
    st.integers(0, 30),
)
def test_batched_merge_matches_row_by_row_reference(spark, stored, staged, split_index):
    table = build.make_daily_df(spark, *stored).drop("daily_id")
    for batch in (staged[:split_index], staged[split_index:], staged[split_index:]):
        table = apply_changes(
            table, pivot_elements(build.readings(spark, *batch)), LATER
        )
    assert Counter(
        collect_sorted_rows(table, *DAILY_KEY, *MEASURES)
    ) == merge_row_by_row(stored, staged)


def test_deduplication_is_idempotent(spark):
    readings = build.readings(spark, {"qflag": "I"}, {"value": 2}, {"obs_minute": 0})
    deduplicated = latest_observations(readings)
    assert collect_sorted_rows(deduplicated, "seq", "value", "qflag") == [
        (2, 2, None),
        (3, None, None),
    ]
    assert collect_sorted_rows(
        latest_observations(deduplicated)
    ) == collect_sorted_rows(deduplicated)


def test_stored_value_lookup_does_not_shuffle_unrelated_months(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    daily = build.make_daily_history_df(spark, 9000).union(
        build.make_daily_df(spark, {"daily_id": 9999, "tmax": 7})
    )
    lookup_rows = [
        {},
        {"element": "TMIN"},
        {"element": "tmax"},
        {"obs_minute": 0},
        {"station_id": "B"},
    ]
    readings = build.readings(
        spark, *lookup_rows, {"obs_date": date(2010, 1, 21), "element": "TMIN"}
    )
    result = with_stored_value(readings, daily)
    assert count_shuffled_rows(result) < 100
    assert [
        value for _, value in collect_sorted_rows(result, "seq", "stored_value")
    ] == [7, *[None] * 4, -3]


def test_large_batch_joins_only_affected_months(spark, configure):
    daily = build.make_daily_history_df(spark, 30_000).union(
        build.make_daily_df(spark, {"station_id": "B"})
    )
    minute_rows = (
        {"obs_minute": minute, "value": minute} for minute in (None, *range(1440))
    )
    changes = materialize(pivot_elements(build.readings(spark, *minute_rows)))
    expected = collect_sorted_rows(
        apply_changes(daily.drop("daily_id"), changes, LATER)
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    merged = apply_changes(daily.drop("daily_id"), changes, LATER)
    assert count_shuffled_rows(merged) < 4000
    assert collect_sorted_rows(merged) == expected and len(expected) == 30_001 + 1440


@pytest.fixture
def filled(spark, store: Store) -> Store:
    append_rows(store, STATIONS, build.stations(spark, "A"))
    append_rows(
        store,
        DAILY_WEATHER,
        build.make_daily_df(
            spark, STORED_ROW, {"obs_date": date(1999, 1, 1), "daily_id": 70}
        ),
    )
    staged = [
        {"value": 20},
        {"value": 99, "qflag": "X"},
        {"station_id": "B"},
        {"obs_minute": 0},
    ]
    append_rows(store, STAGED_READINGS, build.readings(spark, *staged))
    return store


def test_merge_upserts_holds_unknown_stations_and_clears_staging(filled):
    original_files = filled.read(DAILY_WEATHER, [1999]).inputFiles()
    merge_staged(filled, LATER)
    assert collect_sorted_rows(
        filled.read(DAILY_WEATHER, [2010]), "obs_minute", "tmax"
    ) == [(None, 99), (0, None)]
    assert collect_sorted_rows(filled.read(HELD_READINGS), "seq", "reason") == [
        (3, "unknown_station")
    ]
    assert filled.read(STAGED_READINGS).isEmpty()
    assert filled.read(DAILY_WEATHER, [1999]).inputFiles() == original_files


def test_screening_falls_back_to_earlier_unflagged_reading(filled):
    merge_staged(filled, LATER, screen=True)
    assert collect_sorted_rows(
        filled.read(DAILY_WEATHER, [2010]), "obs_minute", "tmax"
    ) == [(None, 20), (0, None)]
    held = collect_sorted_rows(filled.read(HELD_READINGS), "seq", "reason")
    assert held == [(2, "failed_quality_check"), (3, "unknown_station")]


def test_discard_staged_is_idempotent_and_preserves_daily_table(spark, filled):
    daily = collect_sorted_rows(filled.read(DAILY_WEATHER))
    assert collect_sorted_rows(discard_staged(filled)) == [
        ("A", 3, DEFAULT_DATE, DEFAULT_DATE),
        ("B", 1, DEFAULT_DATE, DEFAULT_DATE),
    ]
    assert (
        discard_staged(filled).isEmpty()
        and collect_sorted_rows(filled.read(DAILY_WEATHER)) == daily
    )
    append_rows(filled, STAGED_READINGS, build.readings(spark, {"value": 5}))
    assert collect_sorted_rows(filled.read(STAGED_READINGS), "value") == [(5,)]


@pytest.mark.parametrize("screen", [False, True])
def test_release_held_does_not_overwrite_newer_readings(spark, store, screen):
    def stage_and_merge(*rows: tuple) -> None:
        columns = ("seq", "element", "station_id", "qflag")
        staged = ({**dict(zip(columns, row)), "value": row[0]} for row in rows)
        append_rows(store, STAGED_READINGS, build.readings(spark, *staged))
        merge_staged(store, EARLIER, screen=screen)

    stage_and_merge(
        (10, "TMAX"),
        (20, "TMIN"),
        (30, "PRCP"),
        (31, "PRCP", "A", "X"),
        (40, "TMAX", "B"),
    )
    append_rows(store, STATIONS, build.stations(spark, "A"))
    stage_and_merge((11, "TMAX"), (19, "TMIN"))

    outcomes = collect_sorted_rows(
        release_held(store, LATER, screen=screen), "seq", "outcome"
    )
    prcp_outcomes = ["merged", "held"] if screen else ["superseded", "merged"]
    assert [outcome for _, outcome in outcomes] == [
        "superseded",
        "merged",
        *prcp_outcomes,
        "held",
    ]
    stored = collect_sorted_rows(
        store.read(DAILY_WEATHER), "tmax", "tmin", "prcp", "created_at", "modified_at"
    )
    assert stored == [(11, 20, 30 if screen else 31, EARLIER, LATER)]
    expected_held = [(31, "failed_quality_check")] * screen + [(40, "unknown_station")]
    assert (
        collect_sorted_rows(store.read(HELD_READINGS), "seq", "reason") == expected_held
    )

    version = store.current().number
    release_held(store, LATER)
    assert store.current().number == version


def test_retry_after_failure_merges_exactly_once(filled, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Version, "clear", lambda *_: 1 / 0)
        merge_staged(filled, EARLIER)
    assert filled.read(STAGED_READINGS).count() == 4

    merge_staged(filled, LATER)
    version = filled.current().number
    merge_staged(filled, LATER)
    assert filled.current().number == version
    assert filled.read(HELD_READINGS).count() == 1
    assert collect_sorted_rows(filled.read(DAILY_WEATHER, [2010]), "created_at") == [
        (EARLIER,),
        (LATER,),
    ]


def test_inserted_rows_get_unique_ids_above_existing_ids(spark, filled, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    existing_ids = {1, 70}
    for year in (2011, 2012):
        minute_rows = (
            {"obs_date": date(year, 1, 1), "obs_minute": minute}
            for minute in range(100)
        )
        append_rows(filled, STAGED_READINGS, build.readings(spark, *minute_rows))
        merge_staged(filled, LATER)
        ids = [
            daily_id
            for (daily_id,) in collect_sorted_rows(
                filled.read(DAILY_WEATHER), "daily_id"
            )
        ]
        assert len(set(ids)) == len(ids) >= len(existing_ids) + 100
        assert set(ids[: len(existing_ids)]) == existing_ids
        existing_ids = set(ids)


def test_merge_preserves_added_column(filled):
    add_column(filled, DAILY_WEATHER, "checked", "boolean", default=False)
    merge_staged(filled, LATER)
    assert collect_sorted_rows(filled.read(DAILY_WEATHER), "checked") == [(False,)] * 3


def test_repair_keeps_latest_row_intact_and_archives_duplicates(spark, store):
    rows = [
        {"tmax": 1, "tmin": 1},
        {"tmax": 2},
        {"obs_minute": 0},
        {"obs_date": date(1999, 1, 1)},
    ]
    append_rows(store, DAILY_WEATHER, build.make_daily_df(spark, *rows))
    original_files = store.read(DAILY_WEATHER, [1999]).inputFiles()

    assert collect_sorted_rows(repair_duplicate_keys(store)) == [
        ("A", DEFAULT_DATE, None, 1)
    ]
    assert repair_duplicate_keys(store).isEmpty()
    remaining_rows = collect_sorted_rows(
        store.read(DAILY_WEATHER), "daily_id", "tmax", "tmin"
    )
    assert remaining_rows == [(2, 2, None), (3, None, None), (4, None, None)]
    assert collect_sorted_rows(store.read(REMOVED_DAILY_ROWS), "daily_id", "tmin") == [
        (1, 1)
    ]
    assert store.read(DAILY_WEATHER, [1999]).inputFiles() == original_files
