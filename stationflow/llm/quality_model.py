"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
_WORD_NGRAM_SIZES = (1, 2)
_CHAR_NGRAM_SIZES = (2, 3)
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_FOLDS = 3
_EPOCHS = 4
_LEARNING_RATE = 1.0


class Example(NamedTuple):
    """A labelled text as a sparse vector. Frequencies sum to 1 for each n-gram type."""

    features: np.ndarray
    values: np.ndarray
    is_good: bool


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of ``ngram_size`` symbols."""
    hashes = np.full(max(len(symbols) - ngram_size + 1, 0), ngram_size << 24, np.uint32)
    for offset in range(ngram_size):
        hashes ^= symbols[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def ngram_features(text: bytes, word_hashes: np.ndarray) -> list[np.ndarray]:
    """Return the feature index of every n-gram, as one array per n-gram type in the text."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    hash_groups = [hash_ngrams(word_hashes, size) for size in _WORD_NGRAM_SIZES]
    hash_groups += [hash_ngrams(code_points, size) for size in _CHAR_NGRAM_SIZES]
    return [
        hashes >> np.uint32(32 - FEATURE_BITS) for hashes in hash_groups if len(hashes)
    ]


def sparse_vector(
    feature_groups: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Convert :func:`ngram_features` output to distinct indices and summed relative frequencies."""
    sizes = np.array([len(group) for group in feature_groups], np.int64)
    features, inverse = np.unique(
        np.concatenate([[], *feature_groups]), return_inverse=True
    )
    values = np.bincount(inverse, np.repeat(1 / sizes, sizes))
    return features.astype(np.int32), values.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model that predicts the probability that a text is good."""

    weights: np.ndarray
    bias: float

    def probability(self, feature_groups: Sequence[np.ndarray]) -> float:
        return float(
            _logistic(
                self.bias
                + sum(self.weights.take(group).mean() for group in feature_groups)
            )
        )

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> QualityModel:
        """Fit one model per fold, average the weights, and calibrate on out-of-fold predictions.

        If either class has fewer examples than there are folds, there is too little training data
        and the returned model predicts 0.5 for every text.
        """
        examples = sorted(examples, key=lambda example: example.is_good)
        labels = np.array([example.is_good for example in examples], bool)
        mean_weights = np.zeros(1 << FEATURE_BITS)
        margins = np.zeros(len(labels))
        if min(labels.sum(), (~labels).sum()) < _FOLDS:
            return cls(mean_weights, 0.0)
        folds = np.arange(len(labels)) % _FOLDS
        for fold in range(_FOLDS):
            weights = _fit_adagrad([examples[i] for i in np.flatnonzero(folds != fold)])
            mean_weights += weights / _FOLDS
            for i in np.flatnonzero(folds == fold):
                margins[i] = weights[examples[i].features] @ examples[i].values
        slope, bias = _calibrate(margins, labels)
        return cls(mean_weights * slope, float(bias))


def _logistic(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit_adagrad(examples: Sequence[Example]) -> np.ndarray:
    """Minimise the logistic loss with AdaGrad, whose per-feature step sizes suit rare n-grams."""
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sq_sums = np.full(1 << FEATURE_BITS, 1e-4)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            features, values, is_good = examples[i]
            active_weights = weights.take(features)
            gradient = (_logistic(active_weights @ values) - is_good) * values
            grad_sq_sums[features] = active_sq_sums = (
                grad_sq_sums.take(features) + gradient * gradient
            )
            weights[features] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                active_sq_sums
            )
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and bias using Newton's method with backtracking line search."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(design @ params)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probabilities - targets))
        while np.abs(step).max() > 1e-8 and loss(params - step) > loss(params):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            break
        params -= step
    return params
