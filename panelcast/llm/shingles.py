"""Texts as sorted sets of hashed word shingles, and what it takes for two sets to be similar."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from panelcast.llm.arrays import run_start_mask
from panelcast.llm.words import WHITESPACE_RULE, ngram_hashes


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts link if the Jaccard similarity of their ``words``-word shingles reaches ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def reached(self, shared, size, other_size):
        """Whether sets with ``shared`` shingles in common link; for arrays and columns alike."""
        return 100 * shared >= self.percent * (size + other_size - shared)


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is the rising 64-bit hashes ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "ShingleSets":
        """The distinct runs of ``n`` words; a text with fewer, but not none, is one shingle."""
        words = WHITESPACE_RULE.split(texts)
        n_words = np.diff(words.offsets)
        lacking = np.where(n_words > 0, np.maximum(n - n_words, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], lacking), 0)
        grams, offsets = ngram_hashes(
            padded, words.offsets + np.append(0, lacking.cumsum()), n
        )
        values = grams.view(np.int64)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            values[start:stop].sort()
        is_new = np.append(run_start_mask(values), True)
        is_new[offsets] = True
        kept = np.flatnonzero(is_new[:-1])
        return cls(values[kept], np.searchsorted(kept, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def digests(self) -> np.ndarray:
        """A 128-bit digest of each set, as two 64-bit halves in a row."""
        joined = b"".join(
            [xxhash.xxh3_128_digest(self[number]) for number in range(len(self))]
        )
        return np.frombuffer(joined, "<i8").reshape(-1, 2)
