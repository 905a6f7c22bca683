"""Partitioning scheme for dated tables. Jobs read and overwrite whole partition directories."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MONTHLY_THRESHOLD_BYTES = 1 << 20
_TARGET_PARTITION_BYTES = 64 << 20
_ASSUMED_MONTHS = 50 * 12


@dataclass(frozen=True)
class Layout:
    """Partitioning by month (or by year if not ``monthly``) and by station hash bucket."""

    monthly: bool = True
    station_buckets: int = 1

    def __post_init__(self) -> None:
        if self.station_buckets < 1:
            raise ValueError("station_buckets must be at least 1")

    @classmethod
    def for_bytes(cls, size: int) -> Layout:
        """Choose a layout that avoids tiny or oversized partitions for a table of this size."""
        return cls(
            size >= _MONTHLY_THRESHOLD_BYTES,
            1 + size // (_ASSUMED_MONTHS * _TARGET_PARTITION_BYTES),
        )

    def part(self, date_column: str) -> Column:
        """Return a row's partition value, such as ``2010_1_7`` for January 2010 in bucket 7."""
        return expr(self._part_sql(date_column))

    def in_parts(self, date_column: str, partitions: Collection[str]) -> Column:
        return expr(
            f"{self._part_sql(date_column)} IN ({', '.join(map(repr, sorted(partitions)))})"
        )

    def _part_sql(self, date_column: str) -> str:
        fields = [f"year({date_column})"]
        if self.monthly:
            fields.append(f"month({date_column})")
        if self.station_buckets > 1:
            fields.append(f"pmod(xxhash64(station_id), {self.station_buckets})")
        return f"concat_ws('_', {', '.join(fields)})"


def year_of_part(part: str) -> int:
    return int(part.partition("_")[0])
