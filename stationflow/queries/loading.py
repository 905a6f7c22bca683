"""Queries to find, validate and load archives. ``archive_lines`` simulates the download folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stationflow.operators import audit, lines, links
from stationflow.operators.merge import with_stored_value
from stationflow.operators.skew import repartition_if_small
from stationflow.operators.staging import summarise_by_year
from stationflow.plans import load
from stationflow.plans.load import LoadOptions, ErrorPolicy
from stationflow.queries.common import (
    CHECKED_LINES_SQL,
    LINE_CHECK_STEPS_SQL,
    MERGE_STEPS_SQL,
)
from stationflow.queries.defaults import COLLECT_LIST, RUN_TIME, YEAR_PREFIXES
from stationflow.sources import archives
from stationflow.sources.dataset import Dataset
from stationflow.sources.literals import create_literal_df
from stationflow.sources.store import Store
from stationflow.tables import (
    ARCHIVE_LINES,
    ARCHIVED_READINGS,
    CELL_KEY,
    CELL_ORIGINS,
    DAILY_WEATHER,
    INDEX_PAGES,
    LOAD_LEDGER,
    READING_COLUMNS,
    REJECTED_LINES,
    STAGED_READINGS,
    STATIONS,
)

_OF_WANTED_YEARS_SQL = "(file_name LIKE '190%' OR file_name LIKE '20%')"


def select_year_files(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("190", "2010", "20", "1850"),
) -> DataFrame:
    """List archives matching the year prefixes, with line counts, plus any unmatched prefixes."""
    archive_dir = archives.pack_archives(Dataset(spark, data_dir).read(ARCHIVE_LINES))
    folder = archives.ArchiveFolder(spark, archive_dir.path)
    selection = folder.select(prefixes)
    prefix_file_pairs = [
        (prefix, name) for name, prefix in selection.prefix_of_file.items()
    ]
    prefix_file_pairs += [(prefix, None) for prefix in selection.unmatched_prefixes]
    line_counts = folder.scan(selection.files).groupBy("file_name").count()
    return (
        create_literal_df(spark, prefix_file_pairs, "prefix string, file_name string")
        .join(line_counts, "file_name", "left")
        .select("prefix", "file_name", coalesce("count", lit(0)).alias("line_count"))
    )


SELECT_YEAR_FILES_SQL = """
    WITH prefixes (place, prefix) AS (VALUES (1, '190'), (2, '2010'), (3, '20'), (4, '1850')),
    files AS (
        SELECT file_name, count(*) AS line_count
        FROM archive_lines WHERE file_name LIKE '%.gz' GROUP BY ALL
    )
    SELECT prefix, file_name, coalesce(line_count, 0) AS line_count
    FROM prefixes LEFT JOIN files ON starts_with(file_name, prefix)
    QUALIFY file_name IS NULL OR place = min(place) OVER (PARTITION BY file_name)
"""


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all gzip archives and return their lines with line numbers."""
    with archives.pack_archives(
        Dataset(spark, data_dir).read(ARCHIVE_LINES)
    ) as archive_dir:
        return archives.read_archives(spark, archive_dir.path)


SCAN_ARCHIVES_SQL = "SELECT * FROM archive_lines WHERE file_name LIKE '%.gz'"


def extract_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract file links from the table cells of each mirror's directory listing."""
    return links.extract_links(Dataset(spark, data_dir).read(INDEX_PAGES))


def plan_downloads(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("190", "201", "2010", "1850"),
) -> DataFrame:
    """Return the URLs to download from each directory listing for the given year prefixes."""
    return links.plan_downloads(Dataset(spark, data_dir).read(INDEX_PAGES), prefixes)


def parse_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archive line into typed fields, with a rejection reason for invalid lines."""
    parsed_lines = lines.parse_lines(_select_archive_lines(Dataset(spark, data_dir)))
    return parsed_lines.select("file_name", "line_no", *READING_COLUMNS, "reason")


PARSE_ARCHIVE_LINES_SQL = f"""
    WITH {CHECKED_LINES_SQL}
    SELECT * EXCLUDE (line, fault),
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN length(station_id) NOT BETWEEN 1 AND 11 THEN 'bad_station'
            WHEN length(element) NOT BETWEEN 1 AND 4 THEN 'bad_element' END AS reason
    FROM parsed
"""


def archive_rejects(
    spark: SparkSession, data_dir: str, collect: str = COLLECT_LIST
) -> DataFrame:
    """Quarantine archive lines that would fail a load and return them with rejection reasons."""
    dataset = Dataset(spark, data_dir)
    allowlist = dataset.station_list(collect)
    validated_lines = lines.validate_lines(
        _select_archive_lines(dataset), allowlist, dataset.read(STATIONS)
    )
    store = dataset.working_copy()
    with store.transaction() as txn:
        txn.append(REJECTED_LINES, lines.rejected_lines(validated_lines))
    return store.read(REJECTED_LINES)


ARCHIVE_REJECTS_SQL = f"""
    WITH {CHECKED_LINES_SQL}
    SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""


def stage_archives(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = YEAR_PREFIXES,
    collect: str = COLLECT_LIST,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the selected archive lines to the staging table and return the appended readings."""
    dataset = Dataset(spark, data_dir)
    selected_lines = _select_archive_lines(dataset, prefixes)
    return load.stage_lines(
        selected_lines,
        dataset.station_list(collect),
        dataset.working_copy(STAGED_READINGS),
        run_time,
    )


# The appended readings. Excludes `seq` because only its ordering is deterministic, not its values.
APPENDED_READINGS_SQL = f"""
    WITH {CHECKED_LINES_SQL}
    SELECT * EXCLUDE (line, fault, seq, collected, known, reason) FROM checked
    WHERE collected AND fault IS NULL AND {_OF_WANTED_YEARS_SQL}
"""


def convert_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all archives to a typed long-format table and return totals by year and element."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    with archives.pack_archives(dataset.read(ARCHIVE_LINES)) as archive_dir:
        load.convert_archives(archive_dir.path, store)
    return summarise_by_year(store.read(ARCHIVED_READINGS))


CONVERT_ARCHIVES_SQL = f"""
    SELECT year(obs_date)::INTEGER AS obs_year, element, count(*) AS row_count,
        count(DISTINCT station_id) AS station_count, sum(value)::BIGINT AS value_sum,
        count(obs_minute) AS timed_rows, count(qflag) AS quality_flagged
    FROM ({PARSE_ARCHIVE_LINES_SQL}) WHERE reason IS NULL GROUP BY ALL
"""


def load_archives(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = YEAR_PREFIXES,
    collect: str = COLLECT_LIST,
    run_time: datetime = RUN_TIME,
    error_policy: ErrorPolicy = ErrorPolicy.SKIP_FILE,
) -> DataFrame:
    """Load each archive atomically and return the resulting daily table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy(DAILY_WEATHER, STATIONS)
    allowlist = dataset.station_list(collect)
    with archives.pack_archives(dataset.read(ARCHIVE_LINES)) as archive_dir:
        options = LoadOptions(error_policy, run_time=run_time)
        load.load_archives(archive_dir.path, prefixes, allowlist, store, options)
    return store.read(DAILY_WEATHER).drop("daily_id")


LOAD_ARCHIVES_SQL = f"""
    WITH {CHECKED_LINES_SQL},
    readings AS (
        SELECT * FROM checked WHERE collected AND {_OF_WANTED_YEARS_SQL}
            AND file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
    ),
    {MERGE_STEPS_SQL}
    SELECT * FROM merged
"""


def load_archives_quarantine(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = YEAR_PREFIXES,
    collect: str = COLLECT_LIST,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the archives, quarantining invalid lines instead of failing the whole file."""
    return load_archives(
        spark, data_dir, prefixes, collect, run_time, ErrorPolicy.SKIP_LINE
    )


LOAD_ARCHIVES_QUARANTINE_SQL = f"""
    WITH {CHECKED_LINES_SQL},
    readings AS (
        SELECT * FROM checked WHERE collected AND reason IS NULL AND {_OF_WANTED_YEARS_SQL}
    ),
    {MERGE_STEPS_SQL}
    SELECT * FROM merged
"""


def load_archives_resume(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = YEAR_PREFIXES,
    collect: str = COLLECT_LIST,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load until the first failed file, resume from persisted state, and return the load ledger."""
    dataset = Dataset(spark, data_dir)
    root = dataset.working_copy(DAILY_WEATHER, STATIONS).root.path
    allowlist = dataset.station_list(collect)
    with archives.pack_archives(dataset.read(ARCHIVE_LINES)) as archive_dir:
        run_load = partial(load.load_archives, archive_dir.path, prefixes, allowlist)
        run_load(Store(spark, root), LoadOptions(ErrorPolicy.STOP, run_time=run_time))
        run_load(
            Store(spark, root),
            LoadOptions(ErrorPolicy.SKIP_FILE, resume=True, run_time=run_time),
        )
    return Store(spark, root).read(LOAD_LEDGER).drop("reason")


LOAD_ARCHIVES_RESUME_SQL = f"""
    WITH {CHECKED_LINES_SQL},
    files AS (
        SELECT file_name, count(*) AS line_count, count(reason) > 0 AS faulty,
            count(*) FILTER (collected) AS collected
        FROM checked WHERE {_OF_WANTED_YEARS_SQL} GROUP BY file_name
    )
    SELECT file_name, if(bool_or(faulty) OVER (ORDER BY file_name), 2, 1) AS run_no,
        CASE WHEN faulty THEN 'failed' WHEN collected = 0 THEN 'empty' ELSE 'loaded' END AS status,
        line_count, if(faulty, 0, collected) AS rows_loaded
    FROM files
"""


def load_from_index(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("20", "190"),
    collect: str = COLLECT_LIST,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load archives from index links in request order; return each cell with its source file."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy(DAILY_WEATHER, STATIONS)
    allowlist = dataset.station_list(collect)
    with archives.pack_archives(dataset.read(ARCHIVE_LINES)) as archive_dir:
        index_pages = dataset.read(INDEX_PAGES)
        options = LoadOptions(run_time=run_time)
        load.load_from_index(
            index_pages, archive_dir.path, prefixes, allowlist, store, options
        )
    cells = with_stored_value(store.read(CELL_ORIGINS), store.read(DAILY_WEATHER))
    return cells.select(*CELL_KEY, col("stored_value").alias("value"), "file_name")


# SQL can't parse the HTML, so the `files` parameter lists the linked files in request order.
LAST_LOADED_CELLS_SQL = f"""
    WITH lines AS (SELECT * FROM archive_lines WHERE list_contains($files, file_name)),
    {LINE_CHECK_STEPS_SQL}
    SELECT DISTINCT ON (station_id, obs_date, obs_minute, element)
        station_id, obs_date, obs_minute, element, value, file_name
    FROM checked WHERE collected
        AND file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
    ORDER BY list_position($files, file_name) DESC, line_no DESC
"""


def reconcile_archives(
    spark: SparkSession, data_dir: str, collect: str = COLLECT_LIST
) -> DataFrame:
    """Reconcile the daily table against the archives by station, year and element."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile(
        _select_archive_lines(dataset),
        dataset.read(DAILY_WEATHER),
        dataset.station_list(collect),
    )


RECONCILE_ARCHIVES_SQL = f"""
    WITH {CHECKED_LINES_SQL},
    archived AS (
        SELECT station_id, obs_date, [obs_minute] AS at_time, element, arg_max(value, seq) AS a
        FROM checked WHERE collected AND fault IS NULL GROUP BY ALL
    ),
    last_rows AS (
        SELECT * FROM daily_weather
        WHERE station_id IN (SELECT station_id FROM station_lists WHERE list_name = 'collect')
        QUALIFY daily_id = max(daily_id) OVER (PARTITION BY station_id, obs_date, obs_minute)
    ),
    in_store AS (
        SELECT station_id, obs_date, [obs_minute] AS at_time,
            unnest(['TMAX', 'TMIN', 'PRCP', 'SNOW']) AS element,
            unnest([tmax, tmin, prcp, snow]) AS s
        FROM last_rows
    )
    SELECT station_id, year(obs_date)::INTEGER AS obs_year, element,
        count(*) FILTER (a = s) AS equal_count, count(*) FILTER (a <> s) AS different_count,
        count(*) FILTER (s IS NULL) AS archive_only_count,
        count(*) FILTER (a IS NULL) AS store_only_count,
        max(abs(a::BIGINT - s)) AS largest_difference
    FROM archived FULL JOIN in_store USING (station_id, obs_date, at_time, element)
    WHERE coalesce(a, s) IS NOT NULL GROUP BY ALL
"""


def _select_archive_lines(
    dataset: Dataset, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    selected_lines = dataset.read(ARCHIVE_LINES).filter(
        archives.is_archive(col("file_name"), prefixes)
    )
    return repartition_if_small(selected_lines, "line_no")
