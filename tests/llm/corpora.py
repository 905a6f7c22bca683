"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.sources.literals import create_literal_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zö".split()

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row document first lines span draw quality weight group lane turn measures mentions".split(),
    *"row_no edits fingerprint bucket root count pool length cell block digest run".split(),
    *("_salt", "_group", "_range", "a.b", "two words"),
)


def generate_text(seed: int, words: int = 80, lines: int = 1) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "\n".join(
        " ".join(generate_word() for _ in range(words)) + "." for _ in range(lines)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build documents from ``(id, text[, source])`` tuples. Bare texts use their index as the ID."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    rows_with_source = ((*row, "web")[:3] for row in rows_with_ids)
    df = create_literal_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    )
    return df.selectExpr(
        "doc_id", "text", "'en' lang", "source", "bigint(length(text)) n_chars"
    )


def generate_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, ties, duplicates and a reused ID."""
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, generate_text(4, lines=4), "b"),
        (4, generate_text(4, lines=4), "b"),
        (5, generate_text(4, lines=4), None),
        (6, generate_text(6), "a"),
        (6, generate_text(7), "é"),
        (None, generate_text(8, lines=3), "b"),
        (None, None, None),
        (-9, "Ünï\u00a0cödé \U0001f600 İI\x00\x1c\x85 end", "B"),
        (2**62, generate_text(9, words=400, lines=300), "a"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(table) > 0
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
