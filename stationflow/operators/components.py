"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens paths
by a constant factor and never adds edges, and no step collects a whole component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stationflow.operators.skew import lookup
from stationflow.sources.scratch import ScratchFolder


def connected_components(
    input_edges: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of node ids. Root nodes get no row of their own. The result is
    saved in ``scratch``, or in a new folder if none is given. Intermediate tables are deleted.
    """
    endpoint_columns = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    with ScratchFolder(input_edges.sparkSession) as checkpoints:
        edges = checkpoints.save(
            oriented_edges.filter(col("high") != col("low")).distinct()
        )
        while not _is_star_forest(edges):
            edges = checkpoints.save(_small_star(_large_star(edges)))
        return (scratch or ScratchFolder(input_edges.sparkSession)).save(
            edges.toDF("node", "root")
        )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _smallest_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return node_degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
