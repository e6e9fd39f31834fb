"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from panelcast.llm.arrays import (
    from_binary_array,
    offsets_of,
    concat_ranges,
    run_start_mask,
    mix64,
    to_binary_array,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ALL_BYTES = bytes(range(256))
LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
NOT_ALPHANUMERIC = ALL_BYTES[:128].translate(None, LETTERS_AND_DIGITS)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in ALL_BYTES)), bool
    )


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts with dictionary-encoded words.

    The words of text ``i`` are ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    def terms(self) -> list[bytes]:
        """Return the vocabulary as a Python list. Converting via NumPy is many times faster."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order, stable across batches and machines."""
        return hash_terms(self.terms())[self.ids]


@dataclass(frozen=True)
class WordRule:
    """A tokenization rule for splitting text into words.

    A word is a maximal run of either ``symbols`` or other characters, excluding ``separators``. A
    character in ``openers`` also starts a new word when it follows an ASCII letter or digit. All
    three sets contain only ASCII characters, so the rule can operate directly on UTF-8 bytes.
    ``lower`` enables lowercasing of ASCII letters.
    """

    separators: bytes
    symbols: bytes = b""
    openers: bytes = b""
    lower: bool = True

    def split(self, texts: pa.Array) -> WordBatch:
        """Tokenize each text in full. Null texts produce no words."""
        values, text_offsets = from_binary_array(texts, np.uint8)
        data = values.tobytes()
        class_map = bytes(
            0 if b in self.separators else 1 + (b in self.symbols) for b in ALL_BYTES
        )
        byte_classes = np.frombuffer(data.translate(class_map), np.uint8)
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[text_offsets] = True
        if self.openers:
            follows_alnum = _byte_mask(data, LETTERS_AND_DIGITS)[:-1]
            is_boundary[1:-1] |= follows_alnum & _byte_mask(data, self.openers)[1:]
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        word_bytes = data.translate(
            ALL_BYTES.lower() if self.lower else None, self.separators
        )
        words = to_binary_array(
            np.frombuffer(word_bytes, np.uint8),
            offsets_of(boundaries[word_runs + 1] - starts),
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


WHITESPACE_RULE = WordRule(WHITE_SPACE)
ALPHANUMERIC_RULE = WordRule(NOT_ALPHANUMERIC)


def hash_terms(terms: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each term."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams within each text and return the hashes and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    n_windows = max(len(hashes) - n + 1, 0)
    window_hashes = hashes[:n_windows]
    for shift in range(1, n):
        window_hashes = mix64(window_hashes)
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes[concat_ranges(offsets[:-1], counts)], offsets_of(counts)
