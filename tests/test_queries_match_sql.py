"""Compare queries that have reference SQL against DuckDB on sample, edge-case and empty data."""

from __future__ import annotations

import sys

import pytest

from stationflow.queries import all_queries
from tests.compare import assert_matches_sql

WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
]

parametrize_queries = pytest.mark.parametrize(("query", "sql"), WITH_SQL)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_dir, no_broadcast, query, sql
):
    assert assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir) > 0


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
