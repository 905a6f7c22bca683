"""Schemas, partitioning and sort order for all tables.

Temperatures are in tenths of a degree Celsius, precipitation in tenths of a millimetre and snow in
millimetres. ``obs_minute`` is the observation time in minutes after midnight; null (not
reported), 0 and 1440 are three distinct times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DAILY_KEY = ("station_id", "obs_date", "obs_minute")
CELL_KEY = (*DAILY_KEY, "element")
STATION_DAY_KEY = ("station_id", "obs_date")
FLAG_COLUMNS = ("mflag", "qflag", "sflag")

# Maps each collected element to its column in the daily table.
ELEMENT_TO_MEASURE = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp", "SNOW": "snow"}
ELEMENTS = tuple(ELEMENT_TO_MEASURE)
MEASURES = tuple(ELEMENT_TO_MEASURE.values())


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    Attributes:
        columns: Ordered mapping of column names to Spark SQL types.
        year_of: The date column used to partition the table by year, if any.
        order: The sort columns within each data file.
        serial: The auto-increment column that numbers rows in insertion order, if any.
        defaults: Default values for columns omitted on write.
    """

    name: str
    columns: dict[str, str]
    year_of: str | None = None
    order: tuple[str, ...] = ()
    serial: str | None = None
    defaults: dict[str, bool | int | float | str | None] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


_KEY_COLUMNS = {"station_id": "string", "obs_date": "date", "obs_minute": "int"}

READING_COLUMNS = {
    "station_id": "string",
    "obs_date": "date",
    "element": "string",
    "value": "int",
    "mflag": "string",
    "qflag": "string",
    "sflag": "string",
    "obs_minute": "int",
}

_STATION_STRING_COLUMNS = dict.fromkeys(
    ("state", "name", "gsn_flag", "hcn_crn_flag", "wmo_id"), "string"
)

# Core tables, present in every store.

STAGED_READINGS = Table(
    "staged_readings",
    {"seq": "bigint", **READING_COLUMNS, "created_at": "timestamp_ntz"},
    serial="seq",
)

DAILY_WEATHER = Table(
    "daily_weather",
    {
        "daily_id": "bigint",
        **_KEY_COLUMNS,
        **dict.fromkeys(MEASURES, "int"),
        "created_at": "timestamp_ntz",
        "modified_at": "timestamp_ntz",
    },
    year_of="obs_date",
    order=STATION_DAY_KEY,
    serial="daily_id",
)

STATIONS = Table(
    "stations",
    {
        "station_id": "string",
        "latitude": "decimal(7,4)",
        "longitude": "decimal(7,4)",
        "elevation": "decimal(5,1)",
        **_STATION_STRING_COLUMNS,
        "enabled": "boolean",
    },
    defaults={"enabled": False},
)

ELEMENT_CODES = Table(
    "element_codes", {"element_id": "bigint", "name": "string", "description": "string"}
)

FLAG_LOOKUP_TABLES = {
    kind: Table(
        f"{kind}_codes",
        {"flag_id": "bigint", "flag": "string", "description": "string"},
    )
    for kind in FLAG_COLUMNS
}

CORE_TABLES = (
    STAGED_READINGS,
    DAILY_WEATHER,
    STATIONS,
    ELEMENT_CODES,
    *FLAG_LOOKUP_TABLES.values(),
)

# External inputs.

FLAG_CODES = Table(
    "flag_codes",
    {
        "flag_id": "bigint",
        "flag_kind": "string",
        "flag": "string",
        "description": "string",
    },
)

ARCHIVE_LINES = Table(
    "archive_lines", {"file_name": "string", "line_no": "bigint", "line": "string"}
)

STATION_FEED = Table(
    "station_feed",
    {
        "feed_id": "bigint",
        "station_id": "string",
        "latitude": "decimal(10,4)",
        "longitude": "decimal(10,4)",
        "elevation": "decimal(10,1)",
        **_STATION_STRING_COLUMNS,
    },
)

STATION_LISTS = Table("station_lists", {"list_name": "string", "station_id": "string"})

INDEX_PAGES = Table(
    "index_pages", {"page_id": "bigint", "url": "string", "html": "string"}
)

FORECASTS = Table(
    "forecast_payloads",
    {
        "forecast_id": "bigint",
        "station_id": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

# Quarantine and audit tables for rows that jobs exclude. Held readings can be released later.

REJECTED_LINES = Table(
    "rejected_lines",
    {"file_name": "string", "line_no": "bigint", "reason": "string", "line": "string"},
)

HELD_READINGS = Table("held_readings", {**STAGED_READINGS.columns, "reason": "string"})

OVERTAKEN_CELLS = Table(
    "overtaken_cells", {**_KEY_COLUMNS, "element": "string", "seq": "bigint"}
)

REJECTED_STATIONS = Table(
    "rejected_stations", {**STATION_FEED.columns, "reason": "string"}
)

REMOVED_DAILY_ROWS = Table("removed_daily_rows", DAILY_WEATHER.columns)

UNCONVERTED_LINES = Table("unconverted_lines", REJECTED_LINES.columns)

# Load outputs other than the daily table.

LOAD_LEDGER = Table(
    "load_ledger",
    {
        "file_name": "string",
        "run_no": "int",
        "status": "string",
        "line_count": "bigint",
        "rows_loaded": "bigint",
        "reason": "string",
    },
)

MISSING_ARCHIVES = Table("missing_archives", {"file_name": "string"})

CELL_ORIGINS = Table(
    "cell_origins",
    {**_KEY_COLUMNS, "element": "string", "value": "int", "file_name": "string"},
    year_of="obs_date",
)

ARCHIVED_READINGS = Table(
    "archived_readings",
    {**READING_COLUMNS, "file_name": "string"},
    year_of="obs_date",
    order=STATION_DAY_KEY,
)

# Tables maintained by streaming jobs and models.

STREAMED_CELLS = Table(
    "streamed_cells",
    {**_KEY_COLUMNS, **{f"{measure}_seq": "bigint" for measure in MEASURES}},
    year_of="obs_date",
)

ARRIVED_ELEMENTS = Table(
    "arrived_elements",
    {
        "station_id": "string",
        "obs_date": "date",
        "missing_elements": "string",
        "last_seq": "bigint",
    },
    year_of="obs_date",
)

ARRIVAL_COUNTS = Table(
    "arrival_counts",
    {
        "arrival_date": "date",
        "element": "string",
        **dict.fromkeys(
            ("reading_count", "failed_count", "null_count", "late_count"), "bigint"
        ),
        "oldest_date": "date",
    },
)

RECORD_ALERTS = Table(
    "record_alerts",
    {
        "seq": "bigint",
        "station_id": "string",
        "obs_date": "date",
        **dict.fromkeys(("value", "record_tmax", "year_count"), "int"),
    },
)

CURRENT_FORECASTS = Table(
    "current_forecasts",
    {
        "station_id": "string",
        "forecast_date": "date",
        "forecast_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "high_f": "double",
    },
    year_of="forecast_date",
)

UNREADABLE_PAYLOADS = Table("unreadable_payloads", FORECASTS.columns)

ESTIMATED_LOWS = Table(
    "estimated_lows",
    {
        "daily_id": "bigint",
        "station_id": "string",
        "obs_date": "date",
        "tmax": "int",
        "tmin": "int",
        "row_role": "string",
        "estimated_tmin": "double",
    },
)
