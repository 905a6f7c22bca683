"""Load, merge, validate and report on daily weather-station observations."""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from stationflow import codes, tables
from stationflow.functions.dates import utc_now
from stationflow.plans import catalogue, load, merge, repair, schema
from stationflow.queries import all_queries
from stationflow.session import build_session
from stationflow.sources.archives import read_archives
from stationflow.sources.dataset import Dataset
from stationflow.sources.layout import Layout
from stationflow.sources.literals import create_station_ids_df
from stationflow.sources.store import Store
from stationflow.streaming import readings
from stationflow.streaming.archives import watch_archives
from stationflow.streaming.forecasts import track_forecasts
from stationflow.streaming.runner import FileStreamSource

log = logging.getLogger(__name__)

# Exit codes in addition to 0 (success) and 2 (argparse usage error).
EXIT_FAILURE = 1
EXIT_FILES_SKIPPED = 3

_IMPORTABLE_TABLES = {
    table.name: table
    for table in (
        tables.STAGED_READINGS,
        tables.DAILY_WEATHER,
        tables.STATIONS,
        tables.STATION_FEED,
        tables.STATION_LISTS,
        tables.ARCHIVE_LINES,
        tables.INDEX_PAGES,
        tables.FORECASTS,
    )
}

_STREAM_JOBS = {
    "readings": readings.merge_stream,
    "missing-elements": readings.track_missing_elements,
    "arrivals": readings.monitor_arrivals,
    "records": lambda source, store: readings.alert_on_record_highs(
        source,
        readings.prepare_record_histories(store.read(tables.DAILY_WEATHER)),
        store,
    ),
    "forecasts": track_forecasts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master, memory=args.memory), args) or 0
    except (AnalysisException, OSError, RuntimeError, ValueError) as error:
        log.error("%s", error)
        return EXIT_FAILURE


def _cmd_init(spark: SparkSession, args: Namespace) -> None:
    """Create an empty store with its code lookup tables."""
    store = Store(spark, args.store)
    if store.exists() and not args.replace:
        raise FileExistsError(
            f"{args.store} is a store already; --replace drops its tables"
        )
    if args.codes:
        dataset = Dataset(spark, args.codes)
        lookup_tables = dataset.read(tables.ELEMENT_CODES), dataset.flag_codes()
    else:
        lookup_tables = codes.element_codes(spark), codes.flag_codes(spark)
    schema.create_store(
        store, *lookup_tables, Layout(station_buckets=args.station_buckets)
    )


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite tables in a store from a snapshot or another store."""
    Dataset(spark, args.data).copy_to(
        _open_store(spark, args), *map(_IMPORTABLE_TABLES.get, args.tables)
    )


def _cmd_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Validate a Parquet feed of station records and upsert it into the catalogue."""
    feed_df = spark.read.schema(tables.STATION_FEED.ddl).parquet(args.feed)
    catalogue.load_station_feed(_open_store(spark, args), feed_df)


def _cmd_enable(spark: SparkSession, args: Namespace) -> None:
    """Enable the given stations in the catalogue."""
    catalogue.enable_stations(_open_store(spark, args), _stations(spark, args))


def _cmd_load(spark: SparkSession, args: Namespace) -> int:
    """Load yearly archives into the daily table."""
    store = _open_store(spark, args)
    stations_df = _stations(spark, args)
    options = load.LoadOptions(
        load.ErrorPolicy(args.on_fault), args.resume, args.files_per_commit
    )
    if args.index:
        pages_df = spark.read.schema(tables.INDEX_PAGES.ddl).parquet(args.index)
        report = load.load_from_index(
            pages_df, args.folder, args.years, stations_df, store, options
        )
    else:
        report = load.load_archives(
            args.folder, args.years, stations_df, store, options
        )
    return EXIT_FILES_SKIPPED if report.failed_files or report.stopped_at else 0


def _cmd_stage(spark: SparkSession, args: Namespace) -> None:
    """Append readings from archives to the staging table for validation before a merge."""
    store = _open_store(spark, args)
    load.stage_lines(
        read_archives(spark, args.folder, args.years), _stations(spark, args), store
    )


def _cmd_convert(spark: SparkSession, args: Namespace) -> None:
    """Convert all archives into a typed long-format table covering every station and element."""
    load.convert_archives(args.folder, _open_store(spark, args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged readings into the daily table, then truncate the staging table."""
    merge.merge_staged(_open_store(spark, args), screen=args.screen)


def _cmd_discard(spark: SparkSession, args: Namespace) -> None:
    """Truncate the staging table without merging, and report discarded readings per station."""
    _write_or_show(merge.discard_staged(_open_store(spark, args)), args)


def _cmd_release(spark: SparkSession, args: Namespace) -> None:
    """Merge quarantined readings whose station has since been added to the catalogue."""
    outcomes_df = merge.release_held(_open_store(spark, args), screen=args.screen)
    for outcome, count in sorted(outcomes_df.groupBy("outcome").count().collect()):
        log.info("%d readings %s", count, outcome)


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the daily table, keeping the most recently added row for each key."""
    log.info(
        "%d keys repaired",
        repair.repair_duplicate_keys(_open_store(spark, args)).count(),
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by appends, optionally repartitioning the store."""
    store = _open_store(spark, args)
    if args.station_buckets is not None:
        schema.change_layout(store, Layout(station_buckets=args.station_buckets))
    schema.compact_tables(store)


def _cmd_unused(spark: SparkSession, args: Namespace) -> None:
    """List folders referenced only by earlier versions of the store, without deleting them."""
    for folder in _open_store(spark, args).unused_folders():
        print(folder)


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Load archives as they arrive in a folder."""
    watch_archives(
        _build_feed(args), _stations(spark, args), _open_store(spark, args)
    ).awaitTermination()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a folder."""
    _STREAM_JOBS[args.job](
        _build_feed(args), _open_store(spark, args)
    ).awaitTermination()


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the tables of a store."""
    _open_store(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined, read-only query on a store or a snapshot."""
    values = {"run_date": date.today(), "run_time": utc_now(), **vars(args)}
    options = {
        name: values[name] for name in _get_query_options(args.query) if name in values
    }
    _write_or_show(args.query(spark, args.data, **options), args)


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise FileNotFoundError(
            f"{args.store} is not a store; the init command creates one"
        )
    return store


def _stations(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.station_file:
        return spark.read.text(args.station_file).select(
            trim("value").alias("station_id")
        )
    return create_station_ids_df(spark, args.stations)


def _build_feed(args: Namespace) -> FileStreamSource:
    return FileStreamSource(
        args.folder, args.checkpoint, args.files_per_batch, args.every
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.option("header", True).save(args.output, args.format)
    else:
        df.show(args.show, truncate=False)


def _parse_comma_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": _parse_comma_list,
}


def _get_query_options(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map each optional query parameter with a CLI-supported type to its parser."""
    type_names = {
        name: parameter.annotation.removesuffix(" | None")
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    return {
        name: _OPTION_TYPES[type_name]
        for name, type_name in type_names.items()
        if type_name in _OPTION_TYPES
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stationflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--memory", help="memory of a single-machine session, such as 8g"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folder_opts, year_opts, station_opts, stream_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )

    folder_opts.add_argument(
        "--folder", required=True, help="where the files lie; never changed"
    )
    year_opts.add_argument(
        "--years", required=True, type=_parse_comma_list, help="prefixes: 190,2010"
    )
    station_group = station_opts.add_mutually_exclusive_group(required=True)
    station_group.add_argument(
        "--stations", type=_parse_comma_list, help="ids, separated by commas"
    )
    station_group.add_argument(
        "--station-file", help="a text file with one id per line"
    )
    stream_opts.add_argument(
        "--checkpoint", required=True, help="the stream's own folder for progress"
    )
    stream_opts.add_argument("--files-per-batch", type=int)
    stream_opts.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    output_opts.add_argument("--output", help="write all rows to this new folder")
    output_opts.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_opts.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument("store", help="the store's root folder")
        sub.set_defaults(run=handler)
        return sub

    bucket_kwargs = {
        "type": int,
        "help": "into how many parts each month is divided by station",
    }
    sub = add_command("init", _cmd_init)
    sub.add_argument("--station-buckets", default=1, **bucket_kwargs)
    sub.add_argument("--codes", help="a data folder to take the dictionaries from")
    sub.add_argument(
        "--replace", action="store_true", help="drop an existing store's tables"
    )
    sub = add_command("import", _cmd_import)
    sub.add_argument("data", help="a store, or a folder of <table>.parquet entries")
    sub.add_argument("tables", nargs="+", choices=_IMPORTABLE_TABLES)
    add_command("catalogue", _cmd_catalogue).add_argument("feed")
    add_command("enable", _cmd_enable, station_opts)
    sub = add_command("load", _cmd_load, folder_opts, year_opts, station_opts)
    policies = [policy.value for policy in load.ErrorPolicy]
    sub.add_argument(
        "--on-fault", choices=policies, default=load.ErrorPolicy.SKIP_FILE.value
    )
    sub.add_argument(
        "--resume", action="store_true", help="pass over files in the ledger"
    )
    sub.add_argument(
        "--files-per-commit", type=int, help="publish a long load in steps"
    )
    sub.add_argument("--index", help="Parquet listings; load the files they link to")
    add_command("stage", _cmd_stage, folder_opts, year_opts, station_opts)
    add_command("convert", _cmd_convert, folder_opts)
    sub = add_command("merge", _merge)
    sub.add_argument("--screen", action="store_true", help="hold back failed readings")
    add_command("discard", _cmd_discard, output_opts)
    sub = add_command("release", _cmd_release)
    sub.add_argument(
        "--screen", action="store_true", help="go on holding failed readings"
    )
    add_command("repair", _cmd_repair)
    add_command("compact", _cmd_compact).add_argument(
        "--station-buckets", **bucket_kwargs
    )
    add_command("unused", _cmd_unused)
    add_command("watch", _cmd_watch, folder_opts, station_opts, stream_opts)
    add_command("stream", _cmd_stream, folder_opts, stream_opts).add_argument(
        "job", choices=_STREAM_JOBS
    )
    add_command("sql", _cmd_sql, output_opts).add_argument("statement")

    sub = commands.add_parser(
        "query", help=_cmd_query.__doc__, description=_cmd_query.__doc__
    )
    query_commands = sub.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        help_text = query.__doc__
        sub = query_commands.add_parser(
            name, parents=[output_opts], help=help_text, description=help_text
        )
        sub.add_argument("data", help="a store, or a folder of <table>.parquet entries")
        for option, parse in _get_query_options(query).items():
            sub.add_argument(
                "--" + option.replace("_", "-"), type=parse, default=SUPPRESS
            )
        sub.set_defaults(run=_cmd_query, query=query)
    return parser
