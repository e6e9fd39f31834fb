"""Size-limited training samples and sparse feature rows for the text classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import parent_indices, run_start_mask
from panelcast.llm.tasks import text_slices
from panelcast.session import create_local_dataframe


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a fold that any tool can reproduce: CRC-32 of the id string, modulo ``n_folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled rows and UTF-8 text bytes used to fit a classifier."""

    max_rows: int = 20_000
    max_bytes: int = 48 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Full texts and their labels, in a deterministic pseudorandom order."""

    texts: pa.Array | pa.ChunkedArray
    labels: np.ndarray

    def map(self, func: Callable[[pa.Array], object]) -> list:
        """Apply ``func`` to size-limited batches of the texts and return the results."""
        return [
            func(self.texts[batch_slice]) for batch_slice in text_slices(self.texts)
        ]


def draw_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> LabelledSample:
    """Sample labelled documents in ``doc_id`` hash order, keeping those that fit within ``limits``.

    Rows with a null id or a label other than 0 or 1 are ignored. A document with multiple labels
    gets their mean.
    """
    targets = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("target")
        )
        .filter(F.col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sizes = texts.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    candidates = sizes.join(targets, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")

    selected = []
    rows_left = limits.max_rows
    bytes_left = limits.max_bytes
    for doc_id, n_rows, n_bytes, target in candidates.take(limits.max_rows):
        if n_rows <= rows_left and n_bytes <= bytes_left:
            selected.append((doc_id, len(selected), target))
            rows_left = rows_left - n_rows
            bytes_left = bytes_left - n_bytes
    selected_df = create_local_dataframe(
        documents.sparkSession, selected, "doc_id long, turn long, target double"
    )
    table = texts.join(F.broadcast(selected_df), "doc_id").toArrow()
    table = table.sort_by([("turn", "ascending"), ("text", "ascending")])
    pa.default_memory_pool().release_unused()
    return LabelledSample(table["text"], table["target"].to_numpy())


@dataclass(frozen=True)
class SparseRows:
    """Hashed feature counts for a batch of texts in CSR format, sorted by text and hash slot."""

    offsets: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, features: list[tuple[np.ndarray, np.ndarray]], hash_bits: int
    ) -> "SparseRows":
        """Count features in ``2 ** hash_bits`` slots, up to 2**31.

        ``features`` holds one ``(hashes, text offsets)`` pair per feature type.
        """
        keys = np.concatenate(
            [
                parent_indices(offsets) << hash_bits
                | (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
                for hashes, offsets in features
            ]
        )
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.int32)
        keys = keys[run_starts]
        offsets = np.searchsorted(keys >> hash_bits, np.arange(len(features[0][1])))
        return cls(offsets, (keys & (1 << hash_bits) - 1).astype(np.int32), counts)

    @property
    def n_rows(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row (text) index of each entry."""
        return parent_indices(self.offsets)

    def within(self, slots: np.ndarray) -> "SparseRows":
        """Keep only the entries in the sorted ``slots``, reindexed by position in that array."""
        slot_indices = pc.index_in(self.slots, pa.array(slots, pa.int32()))
        valid_indices = (
            pc.indices_nonzero(slot_indices.is_valid()).to_numpy().view(np.int64)
        )
        offsets = np.searchsorted(valid_indices, self.offsets)
        return SparseRows(
            offsets, slot_indices.drop_null().to_numpy(), self.counts[valid_indices]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` for each text."""
        return np.bincount(self.rows, values, self.n_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
