"""Checks for not-null, length, overflow and key constraints, which Parquet does not enforce."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from stationflow.operators.skew import lookup
from stationflow.sources.scratch import materialize
from stationflow.sources.sizes import fits_broadcast


@dataclass(frozen=True)
class Constraints:
    """Constraints that a table's rows must satisfy.

    Attributes:
        key: The column whose values must be unique.
        not_null: The columns that must not be null.
        max_length: The maximum length of each string column in code points, including whitespace.
        whole_digits: The maximum number of digits before the decimal point for each numeric column.
    """

    key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    whole_digits: dict[str, int] = field(default_factory=dict)

    def broken_rules(self) -> Column:
        """Return row-level violations as an array of (``column_name``, ``rule``) structs."""
        checks = [(name, "not_null", col(name).isNull()) for name in self.not_null]
        for name, limit in self.max_length.items():
            checks.append((name, "too_long", length(name) > limit))
        for name, digits in self.whole_digits.items():
            overflows = (col(name) >= 10**digits) | (col(name) <= -(10**digits))
            checks.append((name, "overflow", overflows))
        violations = (
            when(is_violated, _violation(name, rule))
            for name, rule, is_violated in checks
        )
        return array_compact(array(*violations))


STATION_CONSTRAINTS = Constraints(
    key="station_id",
    not_null=("station_id",),
    max_length={
        "station_id": 11,
        "state": 2,
        "name": 30,
        "gsn_flag": 3,
        "hcn_crn_flag": 3,
        "wmo_id": 5,
    },
    whole_digits={"latitude": 3, "longitude": 3, "elevation": 4},
)

READING_CONSTRAINTS = Constraints(
    key="seq",
    not_null=("seq", "station_id", "obs_date", "element"),
    max_length={"station_id": 11, "element": 4, "mflag": 1, "qflag": 1, "sflag": 1},
    whole_digits={"value": 5},
)


def find_violations(df: DataFrame, constraints: Constraints, row_id: str) -> DataFrame:
    """Return one row per ``row_id``, column and violated rule. All rows sharing a key are reported."""
    key = constraints.key
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    duplicate_rows = lookup(
        df.select(*dict.fromkeys((row_id, key))), duplicate_keys, [key], "left_semi"
    )
    key_violations = duplicate_rows.select(
        row_id, inline(array(_violation(key, "duplicate_key")))
    )
    return df.select(row_id, inline(constraints.broken_rules())).unionByName(
        key_violations
    )


def mark_orphans(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add an ``orphan`` flag for foreign key violations: rows whose station is not in the catalogue.

    If the catalogue is too large to broadcast, only the distinct ids are anti-joined against it.
    There are usually few unknown ids, so looking them up avoids shuffling ``df``.
    """
    station_ids = stations.select("station_id")
    marker = lit(True)
    if fits_broadcast(station_ids):
        joined = lookup(
            df, station_ids.withColumn("_mark", marker), ["station_id"], "left"
        )
        return joined.withColumn("orphan", col("_mark").isNull()).drop("_mark")
    unknown_ids = materialize(
        df.select("station_id").distinct().join(station_ids, "station_id", "left_anti")
    )
    joined = lookup(df, unknown_ids.withColumn("_mark", marker), ["station_id"], "left")
    return joined.withColumn("orphan", col("_mark").isNotNull()).drop("_mark")


def filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    return mark_orphans(df, stations).filter(~col("orphan")).drop("orphan")


def filter_unknown_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    return mark_orphans(df, stations).filter("orphan").drop("orphan")


def _violation(column_name: str, rule: str) -> Column:
    return struct(lit(column_name).alias("column_name"), lit(rule).alias("rule"))
