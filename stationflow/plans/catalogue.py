"""Jobs that update the stored station catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationflow.operators import catalogue
from stationflow.plans.upsert import append_if_absent
from stationflow.sources.store import Store
from stationflow.tables import REJECTED_STATIONS, STATIONS


def load_station_feed(store: Store, feed: DataFrame) -> None:
    """Upsert valid feed records and write invalid ones to ``rejected_stations`` with a reason."""
    validated = catalogue.validate_feed(feed)
    is_valid = col("reason").isNull()
    with store.transaction() as draft:
        append_if_absent(draft, REJECTED_STATIONS, validated.filter(~is_valid))
        records = validated.filter(is_valid).drop("reason")
        defaults = draft.definition(STATIONS).defaults
        draft.replace(
            STATIONS, catalogue.upsert(draft.read(STATIONS), records, defaults)
        )


def enable_stations(store: Store, station_ids: DataFrame) -> None:
    """Enable the given stations, leaving all others unchanged."""
    with store.transaction() as draft:
        draft.replace(STATIONS, catalogue.enable(draft.read(STATIONS), station_ids))
