"""One segment of a positional inverted index, and phrase search within it.

A segment indexes a batch of whole documents. Word positions are numbered consecutively across
documents, and each term's postings list holds its positions in ascending order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    slices_by_cost,
    offsets_of,
    parent_indices,
    concat_ranges,
)
from panelcast.llm.words import WordBatch

MAX_CANDIDATES = 500_000
NO_TERM = -1


@dataclass(frozen=True)
class Windows:
    """The distinct word windows (n-grams) of a batch of benchmark items.

    Row ``w`` of ``terms`` holds a window's indices into ``vocabulary``, padded with ``NO_TERM``.
    That window occurs in the items ``items[item_offsets[w] : item_offsets[w + 1]]``.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, size: int) -> "Windows":
        """Build sliding windows of ``size`` words; a shorter non-empty item yields one window."""
        n_words = np.diff(words.offsets)
        n_windows = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        items = parent_indices(offsets_of(n_windows))
        positions = concat_ranges(words.offsets[:-1], n_windows)[:, None] + np.arange(
            size
        )
        in_bounds = positions < words.offsets[items + 1, None]
        terms = np.where(in_bounds, words.ids[positions * in_bounds], NO_TERM)
        terms, inverse, counts = np.unique(
            terms, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            words.vocabulary,
            terms,
            items[np.argsort(inverse.ravel())],
            offsets_of(counts),
        )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans. The three array rows are item, start and end."""
    items, starts, ends = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    group_starts = np.flatnonzero(
        (items << 32 | starts) >= np.append(0, running_max_end[:-1])
    )
    return np.array(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


@dataclass(frozen=True)
class Segment:
    """Index segment; term ``t`` occurs at ``positions[term_offsets[t] : term_offsets[t + 1]]``."""

    terms: pa.Array
    term_offsets: np.ndarray
    positions: np.ndarray
    doc_offsets: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "Segment":
        """Build an inverted index segment from a batch of tokenized documents."""
        keys = words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
        keys.sort()
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        return cls(
            words.vocabulary, offsets_of(counts), keys.astype(np.uint32), words.offsets
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_offsets, positions, "right") - 1

    def search(self, windows: Windows, slop: int) -> np.ndarray:
        """Return the merged spans that match each item's windows, as rows of item, start and end.

        A match contains the window's words in order, with at most ``slop`` other words in between.
        Only the shortest match from each start position is used.
        """
        spans = np.zeros((3, 0), np.int64)
        for window_ids, starts, ends in self._occurrences(windows, slop):
            n_items = np.diff(windows.item_offsets)[window_ids]
            for chunk in slices_by_cost(n_items, MAX_CANDIDATES):
                items = windows.items[
                    concat_ranges(
                        windows.item_offsets[window_ids[chunk]], n_items[chunk]
                    )
                ]
                bounds = np.repeat([starts[chunk], ends[chunk]], n_items[chunk], axis=1)
                spans = _merge_overlapping_spans(
                    np.concatenate([spans, [items, *bounds]], axis=1)
                )
        return spans

    def _occurrences(
        self, windows: Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield window indices, starts and ends of matches, intersecting postings rarest first."""
        n_terms = len(self.terms)
        segment_term_ids = pc.index_in(
            windows.vocabulary, self.terms.cast(pa.large_binary())
        )
        terms = np.append(segment_term_ids.fill_null(n_terms).to_numpy(), NO_TERM)[
            windows.terms
        ]
        # Terms missing from the segment have no postings; padding sorts after every real term.
        counts = np.append(np.diff(self.term_offsets), [0, len(self.positions) + 1])[
            terms
        ]
        candidate_windows = np.flatnonzero(counts.min(axis=1, initial=1) > 0)
        terms = terms[candidate_windows]
        counts = counts[candidate_windows]
        lengths = (terms != NO_TERM).sum(axis=1)
        by_rarity = np.argsort(counts, axis=1)
        keys = np.append(
            parent_indices(self.term_offsets) << 32 | self.positions,
            (n_terms + 1) << 32,
        )

        def next_position(term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
            """Return the term's first position >= ``min_position``, or a value past the segment."""
            return keys[np.searchsorted(keys, (term << 32) + min_position)] - (
                term << 32
            )

        n_seeds = counts.min(axis=1, initial=len(self.positions))
        for chunk in slices_by_cost(n_seeds * (slop + 1), MAX_CANDIDATES):
            window = np.arange(chunk.start, chunk.stop)
            rarest_terms = terms[window, by_rarity[window, 0]]
            seeds = self.positions[
                concat_ranges(self.term_offsets[rarest_terms], n_seeds[chunk])
            ]
            window = np.repeat(window, n_seeds[chunk] * (slop + 1))
            start = (seeds[:, None] - np.arange(slop + 1)).ravel() - by_rarity[
                window, 0
            ]
            window = window[start >= 0]
            start = start[start >= 0]
            for rank in range(1, terms.shape[1]):
                offset = by_rarity[window, rank]
                within_slop = (
                    next_position(terms[window, offset], start + offset)
                    <= start + offset + slop
                )
                mask = within_slop | (rank >= lengths[window])
                window, start = window[mask], start[mask]

            mask = next_position(terms[window, 0], start) == start
            window, start = window[mask], start[mask]
            doc_end = self.doc_offsets[self.document_at(start) + 1]
            max_end = np.minimum(start + lengths[window] + slop, doc_end)
            end = start + 1
            for offset in range(1, terms.shape[1]):
                next_end = (
                    np.minimum(next_position(terms[window, offset], end), max_end) + 1
                )
                end = np.where(offset < lengths[window], next_end, end)
            mask = end <= max_end
            yield candidate_windows[window[mask]], start[mask], end[mask]
