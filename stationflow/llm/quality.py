"""Quality filtering with length and repetition heuristics and a trained classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stationflow.llm.batches import map_values
from stationflow.llm.frames import (
    bounded_sample,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from stationflow.llm.quality_model import (
    Example,
    QualityModel,
    hash_ngrams,
    hash_words,
    ngram_features,
    sparse_vector,
)
from stationflow.sources.scratch import ScratchFolder

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 3000,
    max_entries: int = 12_000_000,
) -> QualityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values, null ids and
    ids with no matching document are ignored. Conflicting labels resolve to bad, and documents are
    deduplicated by id. See :meth:`QualityModel.fit` for the behaviour with too few labels.

    Args:
        max_examples: Maximum number of documents to sample, selected by a hash of the id.
        max_entries: Maximum total number of sparse vector entries, at eight bytes each. The sample
            is truncated before the document that would exceed it, so long texts can't exhaust
            memory.
    """
    labelled = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    vector = map_values(
        _vectorise_text, "features array<int>, values array<float>", col("text")
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        sampled_labels = bounded_sample(scratch.save(labelled), "doc_id", max_examples)
        examples = scratch.save(
            documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "is_good")
            .agg(F.min("text").alias("text"))
            .select(xxhash64("doc_id").alias("turn"), "is_good", vector.alias("vector"))
            .select("turn", "vector.*", "is_good")
        )
        sizes = sorted(examples.select("turn", F.size("features")).collect())
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_entries, "right"
        )
        if cutoff < len(sizes):
            examples = examples.filter(col("turn") < sizes[cutoff].turn)
        sample = examples.toArrow()
    return QualityModel.fit(
        [
            Example(
                sample["features"][i].values.to_numpy(),
                sample["values"][i].values.to_numpy(),
                sample["is_good"][i].as_py(),
            )
            for i in np.argsort(sample["turn"].to_numpy())
        ]
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add quality metrics and a classifier score for each text, in one pass without a shuffle.

    * ``n_words``: number of words.
    * ``word_chars``: number of code points in those words.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a word trigram that occurs more than once.
    * ``base_failed``: whether the text is too short or too repetitive.
    * ``probability``: predicted probability that the text is good.
    * ``kept``: whether the text passes the heuristics and reaches ``min_probability``.

    Null and empty texts have zero counts and fail as too short. Scores depend only on the text,
    so null and duplicate ids have no effect, and identical texts get identical results.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(
        [*(f"{name} bigint" for name in _COUNT_COLUMNS), "probability double"]
    )
    metrics = map_values(
        partial(_compute_text_metrics, model_bc), schema, text_or_empty().cast("binary")
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored = (
        nest_input_columns(documents, measures=metrics)
        .select("row", "measures.*")
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("probability") >= min_probability)
        )
    )
    return restore_input_columns(
        scored, *_COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, **thresholds
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged."""
    scored = score_quality(
        nest_input_columns(documents, text=col("text")), model, **thresholds
    )
    return scored.filter("kept").select("row.*")


def _vectorise_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return sparse_vector(ngram_features(text, hash_words(text.split())))


def _compute_text_metrics(model: Broadcast, text: bytes) -> tuple:
    words = text.split()
    word_hashes = hash_words(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, word_hashes),
        model.value.probability(ngram_features(text, word_hashes)),
    )


def _count_repeated_words(words: Sequence[bytes], word_hashes: np.ndarray) -> int:
    """Count words in repeated n-grams, verifying hash matches on the words to rule out collisions."""
    hashes = hash_ngrams(word_hashes, _REPEAT_WINDOW)
    order = np.argsort(hashes)
    matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    candidates = {*order[matches].tolist(), *order[matches + 1].tolist()}
    ngrams = {
        start: b" ".join(words[start : start + _REPEAT_WINDOW]) for start in candidates
    }
    counts = Counter(ngrams.values())
    starts = [start for start, ngram in ngrams.items() if counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(_REPEAT_WINDOW)})
