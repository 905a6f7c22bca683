"""Batch encoding of text to token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 250_000
_TRAILING_PUNCTUATION = b'.,!?;:")#$%&*'
# Latin, Greek and Cyrillic letters. None of them combines with the preceding character.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x482)])))


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        encoded = [np.array(self._ids(text.as_py()), TOKEN_ID_DTYPE) for text in texts]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster for tokenizers that encode words independently.

    Each batch is dictionary-encoded with Arrow so that every distinct word is tokenised once. The
    first words a worker sees, which include all the frequent ones, are cached for later batches.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._merge = tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        parts_by_letter = {
            letter: _pre_tokenise(tokenizer, f"a{letter}a") for letter in _LETTERS
        }
        self._spelling = {
            letter: parts[0][1:-1]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Check that the tokenizer lowercases, drops whitespace and splits off trailing punctuation."""
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return False
        punctuation = _TRAILING_PUNCTUATION.decode()
        probe = f"{string.ascii_letters}{punctuation}{string.whitespace}{'a'.join(punctuation)}b c"
        expected = [
            string.ascii_letters.lower(),
            punctuation,
            *"a".join(punctuation),
            "b",
            "c",
        ]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return _pre_tokenise(tokenizer, probe) == expected and all(
            token[0] in "<[" and token.split() == [token] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        packed = [get_cached(word) or self._packed_ids(word) for word in distinct_words]
        ids = pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        _, offsets, data = ids.buffers()
        word_starts = np.frombuffer(offsets, np.int64, len(ids) + 1)
        end_offsets = (
            word_starts[words.offsets.to_numpy()[1:]] // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(data or b"", TOKEN_ID_DTYPE, end_offsets[-1]), end_offsets

    def _packed_ids(self, word: bytes) -> bytes:
        if (packed := self._known.get(word)) is not None:
            return packed
        stem = word.rstrip(_TRAILING_PUNCTUATION).lower()
        if (
            normalised := stem.decode() if stem.isalpha() else self._spelt(stem)
        ) is None:
            packed = _pack_ids(self._ids(word.decode(errors="replace")))
        elif stem == word:
            packed = _pack_ids([token.id for token in self._merge(normalised)])
        else:
            packed = self._packed_ids(stem) + self._packed_ids(word[len(stem) :])
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known[word] = packed
        return packed

    def _spelt(self, stem: bytes) -> str | None:
        """Normalise a letters-only word by table lookup, skipping the tokenizer's slow preprocessing."""
        try:
            return (
                "".join(map(self._spelling.__getitem__, stem.decode(errors="replace")))
                or None
            )
        except KeyError:
            return None


def _pre_tokenise(tokenizer: Tokenizer, text: str) -> list[str]:
    normalised = tokenizer.normalizer.normalize_str(text)
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Build an encoder from the contents of a vocabulary file. Cached per worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if WordEncoder.suits(tokenizer)
        else TextEncoder(tokenizer)
    )
