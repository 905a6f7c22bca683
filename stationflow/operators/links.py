"""Find the requested archives in mirror directory listings, without downloading anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode_outer,
    when,
)

from stationflow.functions.listing import extract_cell_links
from stationflow.operators.skew import repartition_if_small


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link directly inside a table cell, numbered in document order."""
    # With a non-outer explode, Spark would parse each page again to check whether it has links.
    exploded = posexplode_outer("links").alias("pos", "href")
    links = (
        _with_links(pages)
        .select("page_id", "url", exploded)
        .filter(col("pos").isNotNull())
    )
    return links.select("page_id", (col("pos") + 1).alias("link_no"), "url", "href")


def plan_downloads(pages: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return the URL of each link that starts with a prefix, per page and prefix.

    A link appears under every prefix that it matches. A prefix with no matches on a page gets one
    row with ``match_no`` 0 and a null URL, so that a mistyped year doesn't go unnoticed.
    """
    unique_prefixes = array(*map(lit, dict.fromkeys(prefixes))).cast("array<string>")
    matching_links = F.filter("links", lambda href: href.startswith(col("prefix")))
    return (
        _with_links(pages)
        .withColumn("prefix", explode(unique_prefixes))
        .select(
            "page_id",
            "url",
            "prefix",
            posexplode_outer(matching_links).alias("pos", "href"),
        )
        .select(
            "page_id",
            "prefix",
            coalesce(col("pos") + 1, lit(0)).alias("match_no"),
            concat("url", lit("/"), "href").alias("file_url"),
        )
    )


def linked_files(pages: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return each distinct linked ``file_name`` that matches a prefix, across all pages.

    ``request_no`` is the index in ``prefixes`` of the first matching prefix.
    """
    href = col("href")
    matches = (
        when(href.startswith(prefix), index) for index, prefix in enumerate(prefixes)
    )
    request_no = coalesce(*matches, lit(None).cast("int"))
    links = extract_links(pages).select(
        href.alias("file_name"), request_no.alias("request_no")
    )
    return links.filter(col("request_no").isNotNull()).distinct()


def _with_links(pages: DataFrame) -> DataFrame:
    return repartition_if_small(pages, "page_id").select(
        "page_id", "url", extract_cell_links(col("html")).alias("links")
    )
