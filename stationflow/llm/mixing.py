"""Mix sources to target weights using only DataFrame operations.

Each source contributes as many full epochs as fit its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006):
each document gets an exponential key divided by its quality, and the smallest keys fill the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.frames import (
    add_running_totals,
    restore_input_columns,
    text_or_empty,
    word_count,
    nest_input_columns,
)
from stationflow.operators.skew import lookup
from stationflow.sources.scratch import ScratchFolder, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def prose_quality(text: Column) -> Column:
    """Compute a sampling weight: 1 for plain prose, 0.5 when 2% of the bytes are junk symbols."""
    symbol_count = regexp_count(text, lit("[#*$%&|<>]"))
    return 1 / (1 + 50 * (symbol_count / greatest(octet_length(text), lit(1))))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds ``size``, the per-source ``source_size`` and ``target``, ``copies``, and ``taken`` (size
    times copies). Each source's contribution is within half a document of its target.

    A null ``source`` is treated as a separate source. Sources with no words or zero weight
    contribute nothing. Documents with no words are included in their source's epochs but add no
    size. Documents with null or non-positive quality are sampled last. Ties on the sampling key are
    broken by ``doc_id``, and rows with the same id (including null), size and quality are selected
    together or not at all.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0; or a sequence
            assigned round-robin to the sources in code point order, null last.
        share: Size of the mix, as a multiple of the total input size.
        max_epochs: Cap on each target, as a multiple of its source's size. The excess is
            redistributed to the other sources.
        size: Document size. Defaults to the word count.
        quality: Document sampling weight. Defaults to :func:`prose_quality`.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a share that aren't negative, and an epoch"
        )
    size = zeroifnull(word_count(text_or_empty()) if size is None else size).cast(
        "bigint"
    )
    quality = prose_quality(text_or_empty()) if quality is None else quality
    source_name = col("source").cast("string")
    source_key = struct(
        source_name.isNull().alias("unnamed"), source_name.alias("name")
    )
    with_metrics = nest_input_columns(
        documents, source=source_key, size=size, quality=quality
    )
    keyed = with_metrics.withColumn("draw", _sampling_key(seed))

    with ScratchFolder(documents.sparkSession) as scratch:
        draws = scratch.save(keyed.select("source", "size", "draw"))
        sources = scratch.save(
            draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weighted_sources = scratch.save(
            _assign_source_weights(sources, weights, scratch)
        )
        quotas = scratch.save(
            _compute_quotas(weighted_sources, share, max_epochs, scratch)
        )
        cutoffs = materialize(
            quotas.join(
                _compute_sampling_cutoffs(draws, quotas, scratch), "source", "left"
            )
        )

    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    plan = (
        lookup(keyed, cutoffs, ["source"], salt_by=["row.doc_id", "size"])
        .withColumn("copies", col("epochs") + is_sampled.cast("int"))
        .withColumn("taken", col("size") * col("copies"))
    )
    return restore_input_columns(
        plan, "size", "source_size", "target", "taken", "copies"
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Emit each row unchanged, once per copy assigned by :func:`plan_mix` with ``options``."""
    key_columns = {name: col(name) for name in ("doc_id", "source")}
    size = options.pop("size", None)
    quality = options.pop("quality", None)
    with_metrics = nest_input_columns(
        documents,
        size=word_count(text_or_empty()) if size is None else size,
        quality=prose_quality(text_or_empty()) if quality is None else quality,
        **key_columns,
    )
    plan = plan_mix(
        with_metrics, weights, size=col("size"), quality=col("quality"), **options
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _sampling_key(seed: int) -> Column:
    """Build an exponential sampling key with rate ``quality``, hash-based for reproducibility."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "size"), 12)
    rate = nanvl(col("quality").cast("double"), lit(0.0))
    key = when(rate > 0, -log((bits + 0.5) / 2.0**52) / rate).otherwise(float("inf"))
    return struct(key.alias("key"), col("row.doc_id").alias("doc_id"), "size")


def _assign_source_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchFolder
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = add_running_totals(sources, lit(0), ["source"], {"rank": lit(1)}, scratch)
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("rank")


def _compute_quotas(
    sources: DataFrame, share: float, max_epochs: int, scratch: ScratchFolder
) -> DataFrame:
    """Compute each source's ``target`` and number of full ``epochs`` by water-filling.

    Sources saturate in order of capacity per unit weight. Assuming that a prefix of them is
    saturated gives a candidate fill level: the remaining budget per unit of remaining weight. No
    candidate exceeds the true level and one equals it, so taking the maximum avoids iterative
    redistribution.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = (col("source_size") * max_epochs).cast("double")
    weighted_sources = sources.filter(col("weight") > 0).withColumn(
        "room", capacity / col("weight")
    )
    total_capacity = weighted_sources.agg(F.sum(capacity)).first()[0] or 0.0
    totals = {"roomier_limit": capacity, "roomier_weight": col("weight")}
    with_totals = add_running_totals(
        weighted_sources, lit(0), [desc("room"), "source"], totals, scratch
    )
    remaining_budget = budget - (total_capacity - col("roomier_limit") - capacity)
    fill_level = with_totals.agg(
        F.max(remaining_budget / (col("roomier_weight") + col("weight")))
    ).first()[0]
    target = least(capacity, col("weight") * (fill_level or 0.0))
    epochs = zeroifnull(floor(try_divide(target, col("source_size")))).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_cutoffs(
    draws: DataFrame, quotas: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Find the largest sampling key to include for each source.

    A document is included if it brings the sample size closer to the budget left after full epochs.
    """
    with_totals = add_running_totals(
        draws, col("source"), ["draw"], {"before": col("size")}, scratch
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    return (
        lookup(with_totals, quotas, ["source"], salt_by=["draw.doc_id", "size"])
        .filter(col("before") + col("size") / 2 < remaining_budget)
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
