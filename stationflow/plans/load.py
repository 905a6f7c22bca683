"""Load folders of yearly archives into a store.

Corrupt files are detected first. The remaining files are validated in a single pass, and the few
relevant lines are materialised. Files are accepted or rejected only after that, so an error on a
file's last line can still exclude the entire file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stationflow.functions.dates import timestamp_ntz_literal, utc_now
from stationflow.operators.lines import (
    FileStats,
    validate_lines,
    with_arrival_seq,
    outcome_counts,
    parse_lines,
    rejected_lines,
    seq_ranges,
    collect_file_stats,
    with_seq,
)
from stationflow.operators.links import linked_files
from stationflow.operators.skew import keep_latest_per_key
from stationflow.plans.merge import merge_readings, record_superseding_seqs
from stationflow.plans.upsert import append_if_absent, find_partitions_to_rewrite
from stationflow.sources.archives import (
    ArchiveFolder,
    summarise_blocks,
    fold_others,
    number_lines,
    unmatched_prefixes,
)
from stationflow.sources.literals import create_literal_df
from stationflow.sources.scratch import ScratchFolder
from stationflow.sources.store import Store, Version
from stationflow.tables import (
    ARCHIVED_READINGS,
    CELL_KEY,
    CELL_ORIGINS,
    LOAD_LEDGER,
    MISSING_ARCHIVES,
    READING_COLUMNS,
    REJECTED_LINES,
    STAGED_READINGS,
    STATIONS,
    UNCONVERTED_LINES,
)

log = logging.getLogger(__name__)

_RUN_COUNTER = "load_run"
# Loaded readings supersede any previously staged reading.
_MAX_SEQ = 2**63 - 1


class ErrorPolicy(Enum):
    """How a load handles a file with rejected lines. Corrupt files are never loaded."""

    SKIP_FILE = "skip-file"
    SKIP_LINE = "skip-line"
    STOP = "stop"


class Precedence(Enum):
    """Which file takes precedence for a cell when a load tracks lineage in ``cell_origins``."""

    LOAD_ORDER = ("seq",)
    FILE_NAME = ("file_name", "seq")


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        on_fault: Whether to skip an invalid file, skip only its invalid lines, or load the
            preceding files and stop.
        resume: Skip files already in the store's ``load_ledger``, unless listed only as damaged.
        files_per_commit: Commit after this many files, so that an interrupted load can be resumed.
            Each commit rewrites the partitions it updates, so the default uses few commits.
        run_time: Timestamp for inserted and updated rows. Defaults to the time of each commit.
    """

    on_fault: ErrorPolicy = ErrorPolicy.SKIP_FILE
    resume: bool = False
    files_per_commit: int | None = None
    run_time: datetime | None = None

    def __post_init__(self) -> None:
        if self.files_per_commit is not None and self.files_per_commit < 1:
            raise ValueError("files_per_commit must be at least 1")


@dataclass
class LoadReport:
    """Summary of a load. Rejected lines are written to the store's ``rejected_lines``.

    ``failed_files`` includes corrupt files; see the store's ``load_ledger`` for the reasons.
    """

    rows_collected: int = 0
    lines_rejected: int = 0
    loaded_files: list[str] = field(default_factory=list)
    failed_files: list[str] = field(default_factory=list)
    stopped_at: str | None = None
    unmatched_prefixes: list[str] = field(default_factory=list)
    missing_links: int = 0

    def log(self) -> None:
        log.info(
            "%d rows collected from %d files",
            self.rows_collected,
            len(self.loaded_files),
        )
        if self.lines_rejected:
            log.warning(
                "%d lines rejected; see %s", self.lines_rejected, REJECTED_LINES.name
            )
        if self.failed_files:
            log.warning("files not loaded: %s", ", ".join(self.failed_files))
        if self.stopped_at:
            log.warning("stopped at the faulty file %s", self.stopped_at)
        if self.unmatched_prefixes:
            log.warning("no file starts with: %s", ", ".join(self.unmatched_prefixes))
        if self.missing_links:
            log.warning(
                "%d links have no file; see %s",
                self.missing_links,
                MISSING_ARCHIVES.name,
            )


def load_archives(
    folder: str,
    prefixes: Sequence[str],
    stations: DataFrame,
    target: Store,
    options: LoadOptions = LoadOptions(),
    trace_cells: bool = False,
) -> LoadReport:
    """Merge the archives matching the year ``prefixes`` into the daily table, in file name order.

    ``stations`` lists the ``station_id`` values to load, which must be in the target's catalogue.
    With ``trace_cells``, each cell's source file is recorded in ``cell_origins``.
    """
    archives = ArchiveFolder(target.spark, folder)
    selection = archives.select(prefixes)
    run = LoadRun(
        archives, stations, options, Precedence.LOAD_ORDER if trace_cells else None
    )
    run.load_files(selection.files, target)
    run.report.unmatched_prefixes = selection.unmatched_prefixes
    run.report.log()
    return run.report


def load_from_index(
    pages: DataFrame,
    folder: str,
    prefixes: Sequence[str],
    stations: DataFrame,
    target: Store,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load the files in ``folder`` that are linked from directory listings, in prefix order.

    Later prefixes overwrite earlier ones, so ``cell_origins`` records each cell's source file.
    Links to files not yet downloaded are written to ``missing_archives`` without failing the load.
    """
    spark = target.spark
    archives = ArchiveFolder(spark, folder)
    run = LoadRun(archives, stations, options, Precedence.LOAD_ORDER)
    available = _file_names(spark, archives.names)
    with ScratchFolder(spark) as scratch, target.transaction() as draft:
        links = scratch.save(linked_files(pages, prefixes))
        matched = (
            available.join(links, "file_name")
            .select("request_no", "file_name")
            .collect()
        )
        run.report.missing_links = links.count() - len(matched)
        draft.replace(MISSING_ARCHIVES, links.join(available, "file_name", "left_anti"))
    files = [row.file_name for row in sorted(matched)]
    run.load_files(files, target)
    run.report.unmatched_prefixes = unmatched_prefixes(prefixes, files)
    run.report.log()
    return run.report


class LoadRun:
    """A single numbered run of the loader, which may span several transactions."""

    def __init__(
        self,
        archives: ArchiveFolder,
        stations: DataFrame,
        options: LoadOptions,
        precedence: Precedence | None = None,
    ):
        self.report = LoadReport()
        self._archives = archives
        self._stations = stations
        self._options = options
        self._precedence = precedence
        self._number: int | None = None

    def load_files(self, files: Sequence[str], target: Store) -> None:
        """Load files in the given order."""
        if self._options.resume:
            files = not_in_ledger(target.current(), files, except_as="damaged")
        for batch in self._groups(files, target.spark.sparkContext.defaultParallelism):
            with target.transaction() as draft:
                self.load_group(draft, batch)
            if self.report.stopped_at:
                return

    def load_group(self, draft: Version, files: Sequence[str]) -> None:
        """Validate a batch of files, merge the accepted readings and record each file's status.

        File order is encoded in ``seq``, so merging the whole batch produces the same cell values
        as merging the files one by one.
        """
        if self._number is None:
            self._number = draft.counters[_RUN_COUNTER] = (
                draft.counters.get(_RUN_COUNTER, 0) + 1
            )
        corrupt_files = self._archives.damaged(files)
        lines = self._archives.scan(
            [name for name in files if name not in corrupt_files]
        )
        relevant_lines = validate_lines(
            lines, self._stations, draft.read(STATIONS), keep=fold_others
        )
        batch_filter = col("file_name").between(min(files), max(files))
        with ScratchFolder(draft.spark) as scratch:
            saved_lines = scratch.save(relevant_lines)
            block_stats = scratch.save(summarise_blocks(saved_lines, *outcome_counts()))
            validated, file_stats = number_lines(
                saved_lines, block_stats
            ), collect_file_stats(block_stats)
            file_stats |= {
                name: FileStats(name, None, damage=reason)
                for name, reason in corrupt_files.items()
            }
            status = self._decide(
                [file_stats.get(name, FileStats(name)) for name in files]
            )
            if any(stats.rejected for stats in status):
                append_if_absent(
                    draft, REJECTED_LINES, rejected_lines(validated), batch_filter
                )
            if loaded := [stats for stats in status if status[stats] == "loaded"]:
                self._merge(
                    draft,
                    with_arrival_seq(validated.filter("accepted"), loaded),
                    scratch,
                )
        if status:
            ledger_entries = self._record(draft.spark, status)
            append_if_absent(
                draft, LOAD_LEDGER, ledger_entries, batch_filter, ignoring=["run_no"]
            )

    def _groups(self, files: Sequence[str], num_cores: int) -> Iterator[Sequence[str]]:
        """Yield one file batch per commit. Under ``STOP``, start small to limit wasted reads."""
        fixed_size = self._options.files_per_commit
        batch_size = fixed_size or (
            num_cores if self._options.on_fault is ErrorPolicy.STOP else len(files)
        )
        while files:
            yield files[:batch_size]
            files = files[batch_size:]
            batch_size = fixed_size or 4 * batch_size

    def _decide(self, file_stats: Sequence[FileStats]) -> dict[FileStats, str]:
        """Return each file's ledger status, up to but excluding any file that stops the run."""
        status = {}
        for stats in file_stats:
            if (
                stats.damage or stats.rejected
            ) and self._options.on_fault is ErrorPolicy.STOP:
                self.report.stopped_at = stats.file_name
                break
            if stats.damage:
                status[stats] = "damaged"
            elif stats.rejected and self._options.on_fault is ErrorPolicy.SKIP_FILE:
                status[stats] = "failed"
            else:
                status[stats] = "loaded" if stats.accepted else "empty"
        return status

    def _merge(
        self, draft: Version, readings: DataFrame, scratch: ScratchFolder
    ) -> None:
        if self._precedence:
            partitions = find_partitions_to_rewrite(draft, CELL_ORIGINS, readings)
            existing = draft.read(CELL_ORIGINS, parts=partitions).withColumn(
                "seq", lit(0)
            )
            candidates = existing.unionByName(readings.select(*existing.columns))
            latest = scratch.save(
                keep_latest_per_key(candidates, CELL_KEY, *self._precedence.value)
            )
            draft.replace(CELL_ORIGINS, latest, partitions)
            readings = latest.filter(col("seq") > 0)
        record_superseding_seqs(draft, readings.withColumn("seq", lit(_MAX_SEQ)))
        merge_readings(draft, readings, self._options.run_time or utc_now())

    def _record(self, spark: SparkSession, status: dict[FileStats, str]) -> DataFrame:
        """Add the files to the report and return their ledger entries."""
        entries = []
        for stats, outcome in status.items():
            rows_loaded = stats.accepted if outcome == "loaded" else 0
            counts = (stats.line_count, rows_loaded)
            reason = stats.damage or stats.first_reason
            entries.append((stats.file_name, self._number, outcome, *counts, reason))
            self.report.rows_collected += rows_loaded
            self.report.lines_rejected += stats.rejected
            if outcome == "loaded":
                self.report.loaded_files.append(stats.file_name)
            elif outcome != "empty":
                self.report.failed_files.append(stats.file_name)
        return create_literal_df(spark, entries, LOAD_LEDGER.ddl).hint("rebalance")


def stage_lines(
    lines: DataFrame,
    stations: DataFrame,
    target: Store,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append accepted readings from numbered archive lines to the staging table and return them.

    New ``seq`` values exceed all stored ones and increase with file name and line number. Malformed
    lines are written to ``rejected_lines`` without failing their file. Stations are not validated
    against the catalogue until the merge.
    """
    scratch = ScratchFolder(target.spark)
    validated = scratch.save(validate_lines(lines, stations))
    accepted = validated.filter("accepted")
    staged_count, rejected_count = validated.agg(
        count_if("accepted"), count("reason")
    ).first()
    with target.transaction() as draft:
        ranges = scratch.save(
            seq_ranges(accepted, after=draft.last_serial(STAGED_READINGS))
        )
        readings = with_seq(accepted, ranges)
        if rejected_count:
            append_if_absent(draft, REJECTED_LINES, rejected_lines(validated))
        if staged_count:
            timestamped = readings.withColumn(
                "created_at", timestamp_ntz_literal(run_time or utc_now())
            )
            draft.append(
                STAGED_READINGS,
                timestamped,
                last_serial=ranges.agg(F.max("last_seq")).first()[0],
            )
    log.info("%d rows staged", staged_count)
    return readings.select("file_name", "line_no", "seq", *READING_COLUMNS)


def convert_archives(folder: str, target: Store) -> None:
    """Convert all archives to ``archived_readings``, so that later jobs needn't decompress them.

    All stations and elements are kept. Each corrupt file produces one quarantine row with a null
    line. A rerun overwrites both the table and its quarantine table.
    """
    archives = ArchiveFolder(target.spark, folder)
    files = archives.select().files
    corrupt_files = archives.damaged(files)
    lines = archives.scan_spread([name for name in files if name not in corrupt_files])
    is_rejected = col("reason").isNotNull()
    parsed = parse_lines(lines).withColumn("line", when(is_rejected, col("line")))
    corrupt_file_rows = (
        (name, None, reason, None) for name, reason in corrupt_files.items()
    )
    with ScratchFolder(target.spark) as scratch, target.transaction() as draft:
        saved_lines = scratch.save(parsed)
        line_errors = rejected_lines(
            number_lines(saved_lines, scratch.save(summarise_blocks(saved_lines)))
        )
        file_errors = create_literal_df(
            target.spark, corrupt_file_rows, UNCONVERTED_LINES.ddl
        )
        draft.replace(ARCHIVED_READINGS, saved_lines.filter(~is_rejected))
        draft.replace(UNCONVERTED_LINES, line_errors.union(file_errors))
    if corrupt_files:
        log.warning("files not converted: %s", ", ".join(sorted(corrupt_files)))


def not_in_ledger(
    version: Version, files: Sequence[str], except_as: str = ""
) -> list[str]:
    """Return the files that are absent from the ledger or listed only with status ``except_as``."""
    if not files:
        return []
    ledger = version.read(LOAD_LEDGER).filter(col("status") != except_as)
    matched = ledger.join(_file_names(version.spark, files), "file_name")
    processed_files = {
        name for (name,) in matched.select("file_name").distinct().collect()
    }
    return [name for name in files if name not in processed_files]


def _file_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return create_literal_df(spark, ((name,) for name in names), "file_name string")
