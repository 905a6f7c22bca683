"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationflow.llm.frames import (
    WORD_PATTERN,
    document_key,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.operators.skew import balanced_join
from stationflow.sources.scratch import ScratchFolder, materialize

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(documents: DataFrame, *, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then line number, so duplicates within a
    document are removed too. Lines are split on ``\\n`` and trimmed before comparison. Blank lines
    are skipped, and are removed only if they fall inside a removed window.

    Adds ``removed_spans``, the merged ranges of removed lines (``start`` 0-based, ``end``
    exclusive), and their total length, ``n_removed_lines``. Text that is null or shorter than a
    window is unchanged; text with every line removed becomes empty. Rows with the same id and text
    are treated as one document and get the same result. Rows that share only an id are ordered by
    a hash of the text.
    """
    if window < 1:
        raise ValueError("a window must hold a line")
    keyed = nest_input_columns(documents, document=document_key())
    with ScratchFolder(documents.sparkSession) as scratch:
        windows = scratch.save(_hash_line_windows(keyed, window))
        first_occurrences = scratch.save(_find_first_occurrences(windows))
        occurrences = balanced_join(
            windows, first_occurrences, ["lines"], salt_by=["document", "span"]
        )
        duplicates = occurrences.filter(struct("document", "span") != col("first"))
        spans = _merge_overlaps(array_sort(collect_set("span"))).alias("removed_spans")
        removals = materialize(duplicates.groupBy("document").agg(spans))

    # Removals grow with the corpus, so use a shuffle hash join: text is shuffled once, not sorted.
    removals = removals.hint("shuffle_hash")
    spans = coalesce("removed_spans", array())
    num_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    text = when(isnull("removed_spans"), col("row.text")).otherwise(
        _text_outside_spans(spans)
    )
    results = {
        "text": text,
        "n_removed_lines": num_removed.cast("bigint"),
        "removed_spans": spans,
    }
    return restore_input_columns(
        keyed.join(removals, "document", "left").withColumns(results), *results
    )


def deduplicate_lines_and_drop_empty(
    documents: DataFrame, *, window: int = 3
) -> DataFrame:
    """Apply :func:`remove_repeated_lines` and drop rows where the removal left no words.

    Returns only the input columns.
    """
    nested = nest_input_columns(documents, doc_id=col("doc_id"), text=col("text"))
    deduplicated = remove_repeated_lines(nested, window=window)
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return restore_input_columns(deduplicated.filter(should_keep), "text")


def _hash_line_windows(keyed: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its ``document``, ``span`` and 128-bit hash (``lines``)."""

    def to_numbered_line(line: Column, number: Column) -> Column:
        return struct(
            btrim(line, lit(_WHITE_SPACE)).alias("text"), number.alias("number")
        )

    lines = transform(split(text_or_empty("row.text"), "\n"), to_numbered_line)
    non_blank = keyed.select(
        "document", F.filter(lines, lambda line: line["text"] != "").alias("all")
    )

    def build_window(_: Column, start: Column) -> Column:
        window_lines = [col("all")[start + offset] for offset in range(window)]
        texts = [line["text"] for line in window_lines]
        hashes = [xxhash64(lit(half), *texts).alias(half) for half in ("high", "low")]
        span = [
            window_lines[0]["number"].alias("start"),
            (window_lines[-1]["number"] + 1).alias("end"),
        ]
        return struct(struct(*hashes).alias("lines"), struct(*span).alias("span"))

    window_slots = array_repeat(lit(0), size("all") - (window - 1))
    return non_blank.select("document", inline(transform(window_slots, build_window)))


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    """Find the first occurrence of each duplicated window, using map-side partial aggregation."""
    first_occurrence = F.min(struct("document", "span")).alias("first")
    counts = windows.groupBy("lines").agg(
        first_occurrence, count("*").alias("occurrences")
    )
    return counts.filter(col("occurrences") > 1).drop("occurrences")


def _merge_overlaps(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    All windows have the same number of lines, so sorting by start also sorts by end.
    """

    def merge_spans(spans: Column) -> Column:
        def has_gap(earlier: Column, later: Column) -> Column:
            return coalesce(earlier["end"] < later["start"], lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    return _evaluate_once(spans, merge_spans)


def _text_outside_spans(spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    return _evaluate_once(split("row.text", "\n"), join_remaining_lines)


def _evaluate_once(value: Column, func) -> Column:
    """Bind an array to a variable so that lambdas in ``func`` don't re-evaluate it per element."""
    return transform(array(value), func)[0]
