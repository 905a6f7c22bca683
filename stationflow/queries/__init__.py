"""Ready-to-run queries: functions that take a session and a data folder and return a DataFrame.

The folder is a store or a snapshot of ``<table>.parquet`` entries, and is never modified. Jobs
that write to tables run on a working copy in the shared scratch folder, so their queries act as
dry runs. Defaults for additional arguments are defined in :mod:`stationflow.queries.defaults`.

Most queries are paired with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_TOPICS = (
    "loading",
    "merging",
    "stations",
    "staging",
    "coverage",
    "reports",
    "climate",
    "spatial",
    "streams",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = (import_module(f"{__name__}.{topic}") for topic in _TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
