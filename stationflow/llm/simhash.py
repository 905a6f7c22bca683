"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first. Two fingerprints within Hamming distance *d* must match on at
least one of any *d* + 1 disjoint bit blocks, so Spark buckets them by block value, and each task
searches its buckets with a :class:`GrayIndex`. Oversized buckets are split again on the bits that
vary among their members. No near-duplicate pair is missed.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    to_json,
    transform,
    xxhash64,
)

from stationflow.llm.batches import Batches, map_batches, map_values, rebatch_by_group
from stationflow.llm.frames import document_key, text_or_empty, nest_input_columns
from stationflow.llm.gray_index import GrayIndex
from stationflow.operators.components import connected_components
from stationflow.operators.skew import balanced_join, lookup
from stationflow.sources.scratch import ScratchFolder, materialize
from stationflow.sources.sizes import fits_broadcast, task_count

_SHINGLE_SEED = 42
_COUNT_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased, and repeated shingles count each time. Text shorter than one
    shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _COUNT_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest ``doc_id``. Texts that are null or have no words get fingerprint 0
    and are linked as usual. Rows with a null id are linked too; ``component_id`` is null only if
    every id in the component is null. Rows with duplicate ids are fingerprinted independently.

    Args:
        max_bucket: Maximum number of fingerprints per bucket. Does not affect the result.
    """
    return _assign_components(
        documents, shingle_words, max_distance, max_bucket
    ).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 16_384,
) -> DataFrame:
    """Keep exactly one unmodified row per component found by :func:`group_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by hash.
    """
    members = _assign_components(documents, shingle_words, max_distance, max_bucket)
    is_canonical = (col("document") == col("first")).alias("is_first")
    key_counts = members.groupBy("document", is_canonical).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )
    repeated_canonicals = duplicate_keys.filter("is_first")
    join_hint = "broadcast" if fits_broadcast(duplicate_keys) else "shuffle_hash"

    keyed = nest_input_columns(documents, document=document_key())
    deduped = keyed.join(duplicate_keys.hint(join_hint), "document", "left_anti")
    if not repeated_canonicals.isEmpty():
        row_num = row_number().over(
            Window.partitionBy("document").orderBy(to_json("row"))
        )
        first_rows = (
            keyed.withColumn("turn", row_num).filter(col("turn") == 1).drop("turn")
        )
        deduped = deduped.unionByName(
            first_rows.join(
                repeated_canonicals.hint(join_hint), "document", "left_semi"
            )
        )
    return deduped.select("row.*")


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_bucket: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all near-duplicate pairs."""
    if not 0 <= max_distance < 64 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and max_bucket at least 2 to its power"
        )
    num_blocks = max_distance + 1
    masks = [
        _to_signed_int64(sum(1 << pos for pos in range(block, 64, num_blocks)))
        for block in range(num_blocks)
    ]
    entries = _assign_buckets(
        distinct_fingerprints.withColumns({"bucket": lit(0), "masks": lit(masks)})
    )
    finalized = []
    while not (
        oversized := scratch.save(
            _find_oversized_buckets(entries, max_bucket, num_blocks)
        )
    ).isEmpty():
        with_masks = scratch.save(lookup(entries, oversized, ["bucket"], "left"))
        finalized.append(with_masks.filter(isnull("masks")).drop("masks"))
        entries = _assign_buckets(with_masks)
    buckets = reduce(DataFrame.unionByName, finalized, entries)
    ordered = buckets.repartition(task_count(buckets), "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(
        ordered, partial(_search_buckets, max_distance), "left bigint, right bigint"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and component's smallest key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle must hold a word")
    signed_fingerprint = map_values(
        lambda text: _to_signed_int64(fingerprint(text, shingle_words)),
        "bigint",
        text_or_empty().cast("binary"),
    )
    members = materialize(
        documents.select(
            document_key().alias("document"), signed_fingerprint.alias("fingerprint")
        )
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        distinct_fingerprints = scratch.save(
            members.groupBy("fingerprint").agg(
                F.min("document").alias("own_first"), count("*").alias("copies")
            )
        )
        edges = link_fingerprints(
            distinct_fingerprints, max_distance, max_bucket, scratch
        )
        roots = connected_components(edges, scratch).toDF("fingerprint", "root")
        self_edges = roots.select(col("root").alias("fingerprint"), "root").distinct()
        duplicates = scratch.save(
            distinct_fingerprints.join(
                roots.unionByName(self_edges), "fingerprint", "left"
            )
            .filter(isnotnull("root") | (col("copies") > 1))
            .select(
                "fingerprint",
                "own_first",
                coalesce("root", "fingerprint").alias("root"),
            )
        )
        canonical_keys = duplicates.groupBy("root").agg(
            F.min("own_first").alias("first")
        )
        components = materialize(
            balanced_join(duplicates, canonical_keys, ["root"]).drop(
                "own_first", "root"
            )
        )
    joined = balanced_join(
        members, components, ["fingerprint"], "left", salt_by=["document"]
    )
    return joined.withColumn("first", coalesce("first", "document"))


def _to_signed_int64(unsigned: int) -> int:
    return unsigned - (unsigned >> 63 << 64)


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask in ``masks``, keyed by its masked value."""
    exploded = entries.select("fingerprint", "bucket", explode("masks").alias("mask"))
    masked_value = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select(
        "fingerprint", xxhash64("bucket", "mask", masked_value).alias("bucket")
    )


def _build_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` disjoint masks."""
    one = lit(1).cast("bigint")
    zero = lit(0).cast("bigint")
    positions = sequence(lit(0), lit(63))
    bit_masks = transform(positions, lambda pos: call_function("shiftleft", one, pos))
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return aggregate(block_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _find_oversized_buckets(
    entries: DataFrame, max_bucket: int, num_blocks: int
) -> DataFrame:
    """Return buckets larger than ``max_bucket``, with ``masks`` over the bits that vary in each."""
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        varying_bits, count("*").alias("entries")
    )
    oversized = bucket_stats.filter(col("entries") > max_bucket)
    return oversized.select(
        "bucket", _build_block_masks(col("varying"), num_blocks).alias("masks")
    )


def _search_buckets(max_distance: int, batches: Batches) -> Batches:
    for entries in rebatch_by_group(batches, "bucket"):
        fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
        index = GrayIndex(entries["bucket"].to_numpy(), fingerprints)
        left, right = index.spanning_links(max_distance)
        yield pa.record_batch(
            {"left": left.view(np.int64), "right": right.view(np.int64)}
        )
