"""Parse archive lines into typed readings, with a rejection reason for each invalid line."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    length,
    lit,
    min_by,
    size,
    when,
)

from stationflow.functions.fields import (
    FIELD_NAMES,
    blank_to_null,
    get_field,
    has_field,
    parse_date,
    parse_minute,
    parse_value,
    extract_field,
    split_fields,
)
from stationflow.operators.constraints import READING_CONSTRAINTS
from stationflow.operators.skew import lookup, materialise_if_large
from stationflow.sources.literals import create_literal_df
from stationflow.sources.sizes import fits_broadcast
from stationflow.tables import ELEMENTS, FLAG_COLUMNS

# Station, date and element are all required to decide whether a line is in scope.
_IDENTIFYING_FIELDS = 3


@dataclass(frozen=True)
class FileStats:
    """Validation results for one file. No lines are counted if ``damage`` is set."""

    file_name: str
    line_count: int | None = 0
    accepted: int = 0
    rejected: int = 0
    first_reason: str | None = None
    damage: str | None = None


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line without filtering by station or element.

    Adds the eight typed fields, each null if it can't be parsed, and ``reason``, which is null for
    a well-formed line whose station and element are within their length limits.
    """
    parsed = _parse_fields(lines.withColumn("_fields", split_fields(col("line"))))
    limits = READING_CONSTRAINTS.max_length
    bad_station = when(
        ~length("station_id").between(1, limits["station_id"]), "bad_station"
    )
    bad_element = when(~length("element").between(1, limits["element"]), "bad_element")
    return parsed.withColumn("reason", coalesce("reason", bad_station, bad_element))


def validate_lines(
    lines: DataFrame,
    requested_stations: DataFrame,
    catalogue: DataFrame | None = None,
    elements: Sequence[str] = ELEMENTS,
    keep: Callable[[DataFrame, Column], DataFrame] = lambda df, condition: df.filter(
        condition
    ),
) -> DataFrame:
    """Mark in-scope lines as accepted or rejected, and drop the rest before any shuffle.

    A line is in scope if its station is in ``requested_stations`` and its element in ``elements``.
    Only those lines are parsed, so errors in other lines are not detected, except that a line too
    short to identify is always rejected. If ``catalogue`` is given, the station must also be in it.
    If the station list is too large to broadcast, lines are filtered by element and then shuffled
    for the join.

    Adds the eight typed fields, ``accepted`` and ``reason``. ``line`` is kept only for rejected
    rows, so that the result is small enough to persist.

    Args:
        keep: Function that filters a DataFrame by a condition.
    """
    stations = materialise_if_large(
        _mark_known(
            requested_stations, requested_stations if catalogue is None else catalogue
        )
    )
    line = col("line")
    too_short = ~has_field(line, "element")
    element_matches = extract_field(line, "element").isin(*elements)
    if not fits_broadcast(stations):
        lines = keep(lines, too_short | element_matches)
    keyed = lines.withColumn("station_id", extract_field(line, "station_id"))
    joined = lookup(keyed, stations, ["station_id"], "left").drop("station_id")
    relevant = keep(joined, (col("_known").isNotNull() & element_matches) | too_short)
    parsed = _parse_fields(relevant.withColumn("_fields", split_fields(line)))

    was_parsed = col("station_id").isNotNull()
    unknown_station = when(was_parsed & ~col("_known"), "unknown_station")
    with_reason = parsed.withColumn("reason", coalesce("reason", unknown_station)).drop(
        "_known"
    )
    is_rejected = col("reason").isNotNull()
    return with_reason.withColumns(
        {"accepted": was_parsed & ~is_rejected, "line": when(is_rejected, line)}
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the file name, line number, reason and raw text of each rejected line."""
    # A filter would be pushed down below the parsing, repeating it for each check in the reason.
    reason = explode(when(col("reason").isNotNull(), array("reason"))).alias("reason")
    return validated.select("file_name", "line_no", reason, "line")


def outcome_counts() -> list[Column]:
    """Return the per-block validation aggregates that :func:`collect_file_stats` rolls up."""
    rejected_position = when(col("reason").isNotNull(), col("position"))
    return [
        count_if("accepted").alias("accepted"),
        count("reason").alias("rejected"),
        min_by("reason", rejected_position).alias("reason"),
    ]


def collect_file_stats(blocks: DataFrame) -> dict[str, FileStats]:
    """Collect line counts by outcome, one row per file, to decide which files to load."""
    first_reason = min_by("reason", when(col("rejected") > 0, col("block")))
    sums = (F.sum(name) for name in ("lines", "accepted", "rejected"))
    file_stats = blocks.groupBy("file_name").agg(*sums, first_reason)
    return {row.file_name: FileStats(*row) for row in file_stats.collect()}


def with_arrival_seq(validated: DataFrame, files: Sequence[FileStats]) -> DataFrame:
    """Keep the lines from ``files`` and add ``seq``, increasing by file and then by line.

    Each file gets its own sequence range, which avoids a global sort.
    """
    offsets = accumulate((file.line_count for file in files), initial=0)
    ranges = zip((file.file_name for file in files), offsets)
    ddl = "file_name string, shift bigint"
    return with_seq(validated, create_literal_df(validated.sparkSession, ranges, ddl))


def seq_ranges(lines: DataFrame, after: int) -> DataFrame:
    """Assign consecutive sequence ranges to files in name order, starting at ``after`` + 1.

    ``shift`` is the offset to add to a file's line numbers, and ``last_seq`` ends its range.
    """
    files = lines.groupBy("file_name").agg(
        F.max("line_no").alias("last"),
        (F.max("line_no") - F.min("line_no") + 1).alias("span"),
    )
    window = Window.partitionBy(isnull("file_name")).orderBy("file_name")
    ranges = files.withColumn("last_seq", F.sum("span").over(window) + after)
    return ranges.withColumn("shift", col("last_seq") - col("last"))


def with_seq(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    joined = lookup(lines, ranges.select("file_name", "shift"), ["file_name"])
    return joined.withColumn("seq", col("line_no") + col("shift")).drop("shift")


def _mark_known(requested_stations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate the requested stations and flag those in the catalogue as ``_known``.

    Uses a union because, unlike a join, its estimated size is bounded.
    """
    requested = requested_stations.select("station_id", lit(True).alias("listed"))
    known = catalogue.select("station_id", lit(False).alias("listed"))
    return (
        requested.unionByName(known)
        .groupBy("station_id")
        .agg(bool_or("listed").alias("wanted"), bool_or(~col("listed")).alias("_known"))
        .filter("wanted")
        .drop("wanted")
    )


def _parse_fields(df: DataFrame) -> DataFrame:
    """Replace the ``_fields`` array with typed columns and the first parse error, if any."""
    fields = col("_fields")
    raw_columns = {f"_{name}": get_field(fields, name) for name in FIELD_NAMES}
    typed_columns = {
        "station_id": col("_station_id"),
        "obs_date": parse_date(col("_obs_date")),
        "element": col("_element"),
        "value": parse_value(col("_value")),
        **{flag: blank_to_null(col(f"_{flag}")) for flag in FLAG_COLUMNS},
        "obs_minute": parse_minute(col("_obs_minute")),
    }
    parsed = df.withColumns(raw_columns).withColumns(typed_columns)
    return parsed.withColumn("reason", _first_parse_error(fields)).drop(
        "_fields", *raw_columns
    )


def _first_parse_error(fields: Column) -> Column:
    max_flag_length = greatest(*(length(flag) for flag in FLAG_COLUMNS))
    return (
        when(fields.isNull(), None)
        .when(size(fields) < _IDENTIFYING_FIELDS, "short_line")
        .when(size(fields) < len(FIELD_NAMES), "missing_fields")
        .when(col("obs_date").isNull(), "bad_date")
        .when(col("value").isNull(), "bad_value")
        .when(max_flag_length > 1, "long_flag")
        .when((col("_obs_minute") != "") & col("obs_minute").isNull(), "bad_time")
    )
