"""Blocks of encoded rows for use in Spark tasks.

Blocks are stored as NumPy arrays whose size is independent of categorical feature cardinality.
"""

import gc
import math
import pickle
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.preprocessing import NUMERIC, SLOTS
from panelcast.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from panelcast.sources.shipping import ship_package

T = TypeVar("T")

PROBABILITY = "probability"
N_NUMERIC = len(NUMERIC_INPUTS)
BLOCK_ROWS = 30_000
SUMS_PER_MERGE = 32
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """A batch of examples, indexed by the last axis of each array.

    ``draws`` holds the hash of each example's key.
    """

    numeric: np.ndarray
    slots: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return a block containing the examples at the given indices."""
        return self._make(values.take(indices, axis=-1) for values in self)


def _inputs_to_numpy(
    numeric: pa.Array, slots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return (
        numeric.flatten().to_numpy().reshape(-1, N_NUMERIC).T.copy(),
        slots.flatten().to_numpy().reshape(-1, len(CATEGORICAL_INPUTS)).T.copy(),
    )


def _concat_blocks(pieces: list[Block]) -> Block:
    return Block._make(
        np.concatenate(values, axis=-1) for values in zip(*pieces, strict=True)
    )


def _coalesce_blocks(
    pieces: Iterable[Block], min_rows: int = BLOCK_ROWS
) -> Iterator[Block]:
    buffer, n_rows = [], 0
    for block in pieces:
        buffer.append(block)
        n_rows += len(block.labels)
        if n_rows >= min_rows:
            yield _concat_blocks(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _concat_blocks(buffer)


def resize_blocks(blocks: Iterable[Block], n_rows: int) -> Iterator[Block]:
    """Regroup examples into blocks of about ``n_rows`` rows, always fewer than ``2 * n_rows``."""
    for block in _coalesce_blocks(blocks, n_rows):
        n_splits = max(1, len(block.labels) // n_rows)
        yield from map(
            Block, *(np.array_split(values, n_splits, axis=-1) for values in block)
        )


def to_block_rdd(examples_df: DataFrame, prepare: Callable[[Block], Block]) -> RDD:
    """Group each partition's examples into blocks and apply ``prepare`` to each block."""

    def to_block(batch: pa.RecordBatch) -> Block:
        inputs = _inputs_to_numpy(batch[NUMERIC], batch[SLOTS])
        return Block(
            *inputs, batch["label"].to_numpy(), batch["draw"].to_numpy().view(np.uint64)
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_blocks(map(to_block, batches)):
            yield pa.record_batch({"block": [pickle.dumps(prepare(block))]})

    ship_package(examples_df.sparkSession)
    return examples_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def rebalance_blocks(blocks: RDD, n_partitions: int) -> RDD:
    """Repartition the examples into ``n_partitions`` partitions of nearly equal size."""

    def split_block(block: Block) -> Iterable[tuple[int, Block]]:
        return enumerate(
            map(block.take, np.array_split(np.arange(len(block.labels)), n_partitions))
        )

    return (
        blocks.flatMap(split_block)
        .partitionBy(n_partitions, int)
        .values()
        .mapPartitions(_coalesce_blocks)
    )


@cache
def _reduce_worker_gc_overhead() -> None:
    """Freeze existing objects so the worker's GC pass after each task skips imported modules."""
    gc.freeze()


def _with_reduced_gc_overhead(sums: Iterable[T]) -> Iterable[T]:
    _reduce_worker_gc_overhead()
    return sums


def summed(sums: RDD, add: Callable[[T, T], T]) -> T:
    """Tree-reduce the partial sums, using enough levels to keep each merge's fan-in small."""
    depth = math.ceil(math.log(sums.getNumPartitions(), SUMS_PER_MERGE))
    return sums.mapPartitions(_with_reduced_gc_overhead).treeReduce(add, max(1, depth))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


class Classifier(Model):
    """A fitted pipeline stage that adds the predicted rain ``probability`` to encoded rows."""

    @abstractmethod
    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return the scoring function that tasks apply to a batch's numeric inputs and slots."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model to a new directory."""

    def seen_of_value(self, slot: int, value: Column) -> Column:
        """Reduce a standardized numeric input to the information that can affect the score."""
        return value

    def seen_of_level(self, slot: Column) -> Column:
        """Return the row's active categorical slot if it can affect the score."""
        return slot

    def probability(self, numeric: Column | str, slots: Column | str) -> Column:
        """Predict the probability of rain from the encoded numeric and slot array columns."""
        score_fn = self.scorer()

        def predict_batch(numeric: pa.Array, slots: pa.Array) -> pa.Array:
            return pa.array(score_fn(*_inputs_to_numpy(numeric, slots)))

        return F.arrow_udf(predict_batch, "double")(numeric, slots)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        return dataset.withColumn(PROBABILITY, self.probability(NUMERIC, SLOTS))
