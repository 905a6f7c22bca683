"""Reconciliation of the daily table against its source archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    when,
    year,
)

from stationflow.operators.lines import validate_lines
from stationflow.operators.merge import (
    last_row_aggregates,
    stored_measures,
    with_stored_value,
)
from stationflow.operators.skew import (
    bounded_aggregate,
    keep_latest_per_key,
    lookup,
    materialise_if_large,
)
from stationflow.sources.scratch import materialize
from stationflow.tables import CELL_KEY, DAILY_KEY, ELEMENT_TO_MEASURE, MEASURES


def reconcile(
    lines: DataFrame, daily: DataFrame, requested_stations: DataFrame
) -> DataFrame:
    """Count matching, mismatched and missing cells per requested station, year and element.

    A cell's archived value comes from its last well-formed line, by file name and line number.
    Malformed lines do not fail a file here. Years with mismatched or missing cells need reloading.
    """
    readings = validate_lines(lines, requested_stations).filter("accepted")
    latest_cells = materialize(
        keep_latest_per_key(readings, CELL_KEY, "file_name", "line_no").select(
            *CELL_KEY, "value"
        )
    )
    station_ids = materialise_if_large(
        requested_stations.select("station_id").distinct()
    )
    stored_rows = lookup(daily, station_ids, ["station_id"], "left_semi")
    archived_value = col("archived")
    stored_value = col("in_store")
    return (
        _pair_archived_and_stored_cells(latest_cells, stored_rows)
        .groupBy("station_id", year("obs_date").alias("obs_year"), "element")
        .agg(
            count_if(archived_value == stored_value).alias("equal_count"),
            count_if(archived_value != stored_value).alias("different_count"),
            count_if(stored_value.isNull()).alias("archive_only_count"),
            count_if(archived_value.isNull()).alias("store_only_count"),
            F.max(F.abs(archived_value.cast("bigint") - stored_value)).alias(
                "largest_difference"
            ),
        )
    )


def summarise_file_contributions(
    ledger: DataFrame, origins: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return each file's latest ledger entry, with the count and stored sum of cells sourced from it."""
    contributions = (
        with_stored_value(origins, daily)
        .groupBy("file_name")
        .agg(count("*").alias("cells_won"), F.sum("stored_value").alias("value_sum"))
    )
    latest_entries = keep_latest_per_key(ledger, ["file_name"], "run_no").select(
        "file_name", "status", "line_count"
    )
    return latest_entries.join(contributions, "file_name", "left").fillna(
        0, ["cells_won", "value_sum"]
    )


def _pair_archived_and_stored_cells(cells: DataFrame, daily: DataFrame) -> DataFrame:
    """Pair each cell's ``archived`` value with the ``in_store`` value from its key's latest row.

    Both sides are aggregated into one wide row per key, then unpivoted; cells that are null on both
    sides are dropped. Each station-month stays in one partition, so that its cells can be counted
    in the task that unpivots them.
    """
    archived_names = {
        element: f"archived_{measure}"
        for element, measure in ELEMENT_TO_MEASURE.items()
    }
    archived_columns = (
        when(col("element") == element, col("value")).alias(archived_names[element])
        for element in archived_names
    )
    combined = (
        cells.select(*DAILY_KEY, *archived_columns)
        .unionByName(stored_measures(daily), allowMissingColumns=True)
        .withColumn("month", trunc("obs_date", "month"))
    )
    aggregates = [
        *(F.max(name).alias(name) for name in archived_names.values()),
        *last_row_aggregates(),
    ]
    wide_rows = bounded_aggregate(
        combined, [*DAILY_KEY, "month"], aggregates, together=["station_id", "month"]
    )
    pairs = (
        struct(
            lit(element).alias("element"),
            col(archived_names[element]).alias("archived"),
            col(measure).alias("in_store"),
        )
        for element, measure in ELEMENT_TO_MEASURE.items()
    )
    unpivoted = wide_rows.select(*DAILY_KEY, inline(array(*pairs)))
    return unpivoted.dropna("all", subset=["archived", "in_store"])
