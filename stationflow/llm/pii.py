"""Pseudonymise personal data (PII) with realistic surrogates, consistently across a corpus.

An entity maps to the same surrogate in every document and spelling, which preserves references.
Distinct entities get distinct surrogates, and no surrogate is a real value from the corpus. The
exception to the last rule is common given names, which are not identifying and are swapped with
others of the same gender. For any other given name, gender is inferred by majority vote over the
titles that precede it.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count_if,
    inline,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from stationflow.llm.batches import map_values
from stationflow.llm.entities import find_mentions
from stationflow.llm.frames import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.llm.surrogates import generate_surrogate, format_surrogate
from stationflow.operators.skew import balanced_join
from stationflow.sources.scratch import ScratchFolder, materialize

_ENTITY_KEY = ["kind", "value"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_ATTEMPTS_PER_PASS = 4


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace names, street, e-mail and IP addresses, and phone, card, bank and identity numbers.

    Rewrites ``text`` and adds ``replacements``, the ``kind``, ``start`` and ``end`` of each
    surrogate in the new text. Texts without PII, including null and empty ones, are returned
    unchanged and never shuffled. Ids aren't read, so they may be null or duplicated; identical
    texts get identical results. Intermediate tables containing PII are deleted before returning.

    Args:
        key: Secret key. Surrogates are deterministic for a given key and corpus.
    """
    if not key:
        raise ValueError("surrogates need a key")
    scanned = nest_input_columns(documents, mentions=_extract_mentions())
    has_mentions = size("mentions") > 0
    with ScratchFolder(documents.sparkSession) as scratch:
        pii_rows = scratch.save(
            scanned.filter(has_mentions).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        mentions = pii_rows.select("row_no", inline("mentions"))
        surrogates = assign_surrogates(_aggregate_entities(mentions), key, scratch)
        edits = (
            balanced_join(
                mentions, surrogates, _ENTITY_KEY, salt_by=["row_no", "start"]
            )
            .groupBy("row_no")
            .agg(
                array_sort(
                    collect_list(struct("start", "end", *_SURROGATE_COLUMNS))
                ).alias("edits")
            )
        )
        schema = f"text string, replacements {_SPANS_SCHEMA}"
        outcome = map_values(
            _apply_replacements, schema, col("row.text"), col("edits")
        ).alias("outcome")
        rewritten = materialize(pii_rows.join(edits, "row_no").select("row", outcome))

    unchanged = scanned.filter(~has_mentions).select(
        "row", "row.text", array().cast(_SPANS_SCHEMA)
    )
    return restore_input_columns(
        rewritten.select("row", "outcome.*").union(unchanged), "text", "replacements"
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchFolder
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` matching its ``gender``.

    In each pass, an entity picks its first candidate that is neither a real value nor already
    assigned. On a collision the smallest value wins, and the others retry with new candidates.
    """
    pending = scratch.save(entities)
    real_values = (
        pending.filter(col("kind") != "given_name")
        .select(_ENTITY_KEY)
        .toDF(*_SURROGATE_COLUMNS)
    )
    assigned = [pending.limit(0).select(*_ENTITY_KEY, col("value").alias("surrogate"))]
    for first_attempt in count(0, _ATTEMPTS_PER_PASS):
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        attempts = range(first_attempt, first_attempt + _ATTEMPTS_PER_PASS)
        candidate_fn = partial(_generate_candidates, key, attempts)
        candidates = map_values(candidate_fn, "array<string>", *_ENTITY_KEY, "gender")
        reserved = reduce(
            DataFrame.union,
            (df.select(_SURROGATE_COLUMNS) for df in assigned),
            real_values,
        )
        newly_assigned = (
            pending.select(
                *_ENTITY_KEY, posexplode(candidates).alias("attempt", "surrogate")
            )
            .join(reserved, _SURROGATE_COLUMNS, "left_anti")
            .groupBy(_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy(_SURROGATE_COLUMNS)
            .agg(F.min("value").alias("value"))
        )
        assigned.append(scratch.save(newly_assigned))
        pending = scratch.save(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))


def _extract_mentions() -> Column:
    schema = "array<struct<start: bigint, end: bigint, kind: string, value: string, gender: string>>"
    return map_values(find_mentions, schema, text_or_empty())


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per entity with the majority ``gender`` of its mentions, or null on a tie."""
    vote_margin = count_if(col("gender") == "female") - count_if(
        col("gender") == "male"
    )
    gender = when(vote_margin > 0, "female").when(vote_margin < 0, "male")
    return mentions.groupBy(_ENTITY_KEY).agg(gender.alias("gender"))


def _generate_candidates(
    key: bytes, attempts: range, kind: str, value: str, gender: str | None
) -> list[str]:
    return [
        generate_surrogate(key, kind, value, attempt, gender) for attempt in attempts
    ]


def _apply_replacements(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for edit in edits:
        start, end = edit["start"], edit["end"]
        replacement = format_surrogate(edit["kind"], text[start:end], edit["surrogate"])
        parts += [text[cursor:start], replacement]
        spans.append((edit["kind"], start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
