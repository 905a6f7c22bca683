"""Tests for the physical plan properties that the queries rely on at scale."""

from __future__ import annotations

import re

import pytest

from stationflow.queries import (
    all_queries,
    climate,
    coverage,
    reports,
    spatial,
    staging,
)

READ_ONLY_MODULES = [
    module.__name__ for module in (climate, coverage, reports, spatial, staging)
]
READ_ONLY_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ in READ_ONLY_MODULES
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_python_udf_or_forced_broadcast(plan_of, no_broadcast, name):
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan_of(name))


def test_pivot_uses_single_hash_aggregation_and_prunes_columns(plan_of):
    plan = plan_of("pivot_elements")
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "HashAggregate"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 2, 0)
    assert "flag" not in plan


def test_deduplication_applies_window_group_limit_before_single_shuffle(plan_of):
    plan = plan_of("latest_observations")
    counts = [
        count_plan_operators(plan, name)
        for name in ("Exchange", "WindowGroupLimit", "SortAggregate")
    ]
    assert counts == [1, 2, 0]


@pytest.mark.parametrize(
    "name", ["heat_waves", "wettest_five_days", "calendar_day_records"]
)
def test_no_shuffle_after_exploding_days(plan_of, name):
    plan_after_explode, _ = plan_of(name).split("Generate", maxsplit=1)
    assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "station_year",
            ["EqualTo(station_id,USC90000001)", "LessThanOrEqual(obs_date,2000-12"],
        ),
        ("station_day_detail", ["EqualTo(obs_date,2010-01-24)"]),
        ("same_day_history", ["EqualTo(state,CO)", "IsNotNull(tmax)"]),
        ("heat_waves", ["GreaterThanOrEqual(tmax,322)"]),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    filters = " ".join(re.findall("PushedFilters: .*", plan_of(name)))
    assert all(condition in filters for condition in pushed)


@pytest.mark.parametrize("name", ["extract_index_links", "plan_downloads"])
def test_page_parsing_udf_is_evaluated_once(plan_of, name):
    assert count_plan_operators(plan_of(name), "ArrowEvalPython") == 1
