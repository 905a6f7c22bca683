"""Helpers for running this package's Python functions over Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stationflow.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(func: Callable, return_type: str, *input_cols: Column) -> Column:
    """Apply ``func`` as an Arrow UDF, converting only one row at a time to Python objects."""
    add_package_to_worker_path(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, spark_type)(*input_cols)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose total weight, excluding the last item, is at most ``limit``."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)
