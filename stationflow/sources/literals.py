"""Build DataFrames from driver-side values, such as arguments and file listings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a DataFrame through Arrow, so that Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_station_ids_df(spark: SparkSession, station_ids: Iterable[str]) -> DataFrame:
    """Build the single-column ``station_id`` DataFrame that jobs accept as a station list."""
    return create_literal_df(
        spark, ((station_id,) for station_id in station_ids), "station_id string"
    )
