"""Tests that reconciling archives with the daily table compares cells but shuffles whole rows."""

from __future__ import annotations

from stationflow.operators.audit import reconcile
from stationflow.sources.literals import create_station_ids_df
from stationflow.tables import ARCHIVE_LINES
from tests import build
from tests.build import collect_sorted_rows
from tests.costs import count_shuffled_rows

NUM_DAYS = 9000


def test_each_stored_row_is_shuffled_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    daily_df = build.make_daily_history_df(spark, NUM_DAYS).union(
        build.make_daily_df(spark, {"daily_id": 9999, "tmax": 7})
    )
    readings = [
        "20100124,TMAX,1",
        "20100124,TMAX,7",
        "20100124,TMIN,0",
        "20100123,TMAX,5",
    ]
    lines = (
        {"file_name": "2010.csv.gz", "line_no": line_no, "line": f"A,{reading},,,,"}
        for line_no, reading in enumerate(readings, start=1)
    )
    report_df = reconcile(
        build.make_df(spark, ARCHIVE_LINES, lines),
        daily_df,
        create_station_ids_df(spark, ["A"]),
    )
    assert count_shuffled_rows(report_df) < 1.2 * NUM_DAYS
    assert collect_sorted_rows(report_df.filter("obs_year = 2010")) == [
        ("A", 2010, "TMAX", 1, 1, 0, 22, 4),
        ("A", 2010, "TMIN", 0, 0, 1, 23, None),
    ]
