"""Fitted decision trees and tree ensembles, with accessors named after their Spark ML equivalents.

Trees operate on *feature codes*: the bin index of each numeric input, then the one-hot slot of each
categorical input. A split on a one-hot slot tests whether the row sets that slot, so the zeros are
never materialized.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.blocks import N_NUMERIC, Classifier, sigmoid
from panelcast.sources.folders import OutputFolder
from panelcast.sources.shipping import ship_package

N_BINS = 32
# Up to this many nodes, evaluating every split for all rows is faster than per-row traversal.
MAX_SWEPT_NODES = 127

# A row goes to the right child, ``left + 1``, if its code in ``column`` equals ``low`` (categorical)
# or is at least ``low`` (numeric); otherwise it goes to ``left``. A leaf has zero ``gain``, and its
# ``left`` points to itself.
NODE_DTYPE = np.dtype(
    {
        "names": ["column", "low", "left", "count", "total", "gain"],
        "formats": ["i1", "i4", "i4", "f8", "f8", "f8"],
    }
)
_TREE_COLUMNS = (
    "number bigint, depth bigint, column array<tinyint>, low array<int>, left array<int>,"
    " count array<double>, total array<double>, gain array<double>"
)

Cuts = Sequence[Sequence[float]]


def bin_values(numeric: np.ndarray, cuts: Cuts) -> np.ndarray:
    """Return each value's bin index: the number of that input's ``cuts`` below the value."""
    bins = np.empty(numeric.shape, np.uint8)
    # With so few cuts, vectorized comparisons are several times faster than a binary search.
    for column, (values, edges) in enumerate(zip(numeric, cuts, strict=True)):
        is_edge_above = np.greater_equal.outer(edges, values)
        bins[column] = len(edges) - is_edge_above.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return bins


def pack_feature_codes(bins: np.ndarray, slots: np.ndarray, width: int) -> np.ndarray:
    """Concatenate bins and slots using the smallest unsigned dtype with headroom for wraparound."""
    return np.concatenate(
        [bins, slots], dtype=np.min_scalar_type(width + N_BINS), casting="unsafe"
    )


def take_wrapped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at ``indices`` using wrap mode, which is faster than bounds checking."""
    return values.take(indices, mode="wrap")


class SplitTable(NamedTuple):
    """Node splits as arrays for vectorized traversal. Codes in ``[low, low + span)`` go right."""

    column: np.ndarray
    low: np.ndarray
    span: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, width: int) -> Self:
        """Build the split table of ``nodes`` for feature vectors of length ``width``."""
        span = np.where(nodes["column"] < N_NUMERIC, N_BINS, 1) * (nodes["gain"] > 0)
        low, span = pack_feature_codes([nodes["low"]], [span], width)
        return cls(nodes["column"].copy(), low, span, nodes["left"].copy())

    def follow(
        self,
        n_levels: int,
        codes: np.ndarray,
        row_indices: np.ndarray,
        node_ids: np.ndarray,
    ) -> np.ndarray:
        """Traverse ``n_levels`` down from ``node_ids`` and return the node each given row reaches."""
        offsets = self.column.astype(np.intp) * codes.shape[1]
        left = self.left.astype(np.intp)
        for _ in range(n_levels):
            flat_idx = take_wrapped(offsets, node_ids)
            flat_idx += row_indices
            # Unsigned subtraction wraps a code below ``low`` around to a large number.
            is_right = take_wrapped(codes, flat_idx) - take_wrapped(
                self.low, node_ids
            ) < take_wrapped(self.span, node_ids)
            node_ids = take_wrapped(left, node_ids)
            node_ids += is_right
        return node_ids

    def reached(self, depth: int, codes: np.ndarray) -> np.ndarray:
        """Return the node that each row of ``codes`` reaches ``depth`` levels below the root."""
        row_indices = np.arange(codes.shape[1])
        return self.follow(depth, codes, row_indices, np.zeros_like(row_indices))


def leaves(
    nodes: np.ndarray, depth: int, width: int, bins: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each row, using whole-column comparisons for small trees."""
    if len(nodes) > MAX_SWEPT_NODES:
        return SplitTable.of(nodes, width).reached(
            depth, pack_feature_codes(bins, slots, width)
        )
    node_ids = np.zeros(bins.shape[1], np.uint8)
    for node_id, (column, low, left, *_, gain) in enumerate(nodes.tolist()):
        if gain > 0:
            is_right = (
                bins[column] >= low
                if column < N_NUMERIC
                else slots[column - N_NUMERIC] == low
            )
            node_ids += (node_ids == node_id).view(np.uint8) * (
                is_right.view(np.uint8) + (left - node_id)
            )
    return node_ids


def node_means(nodes: np.ndarray) -> np.ndarray:
    """Return the mean training target of each node."""
    return nodes["total"] / np.maximum(nodes["count"], 1)


def _split_slots(nodes: np.ndarray) -> np.ndarray:
    return np.where(nodes["column"] < N_NUMERIC, nodes["column"], nodes["low"])


@dataclass(frozen=True)
class Tree:
    """A decision tree with ``nodes`` in level order and each numeric input's bin edges in ``cuts``."""

    nodes: np.ndarray
    depth: int
    cuts: Cuts

    def gains(self, width: int) -> np.ndarray:
        """Return the total impurity reduction from the splits on each slot."""
        return np.bincount(_split_slots(self.nodes), self.nodes["gain"], width)

    def predict(self, features: Vector) -> float:
        """Return the mean training target of the leaf that a single feature vector reaches."""
        node = self.nodes[0]
        while node["gain"] > 0:
            slot, threshold = self._question(node)
            node = self.nodes[node["left"] + (features[slot] > threshold)]
        return node["total"] / max(node["count"], 1)

    def predictProbability(self, features: Vector) -> tuple[float, float]:
        """Return the class probabilities (no rain, rain) for a tree in a random forest."""
        rain_prob = self.predict(features)
        return 1 - rain_prob, rain_prob

    @property
    def toDebugString(self) -> str:
        """A text description of the tree: a header, then one line per node."""
        lines = [f"tree of depth {self.depth} with {len(self.nodes)} nodes"]
        for node_id, node in enumerate(self.nodes):
            if node["gain"] > 0:
                (slot, threshold), left = self._question(node), node["left"]
                lines.append(
                    f"{node_id}: to {left} if slot {slot} <= {threshold}, else {left + 1}"
                )
            else:
                lines.append(
                    f"{node_id}: predict {node['total'] / max(node['count'], 1)}"
                )
        return "\n".join(lines)

    def _question(self, node: np.void) -> tuple[int, float]:
        slot = int(_split_slots(node))
        return slot, self.cuts[slot][node["low"] - 1] if slot < N_NUMERIC else 0.5


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


def _forest_probabilities(
    trees: Sequence[tuple[SplitTable, int, np.ndarray]],
    cuts: Cuts,
    width: int,
    numeric: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    codes = pack_feature_codes(bin_values(numeric, cuts), slots, width)
    return sum(
        take_wrapped(means, splits.reached(depth, codes))
        for splits, depth, means in trees
    ) / len(trees)


def _boosted_probabilities(
    trees: Sequence[Tree],
    width: int,
    rate: float,
    numeric: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    bins = bin_values(numeric, trees[0].cuts)
    tree_predictions = (
        take_wrapped(
            node_means(tree.nodes), leaves(tree.nodes, tree.depth, width, bins, slots)
        )
        for tree in trees
    )
    return sigmoid(2 * (next(tree_predictions) + rate * sum(tree_predictions)))


class Ensemble(Classifier):
    """Base class for tree ensembles.

    ``width`` is the feature vector length, and ``settings`` holds the learner's hyperparameters.
    """

    def __init__(self, trees: Sequence[Tree], width: int, settings: Mapping):
        super().__init__()
        self.trees = trees
        self.width = width
        self.settings = settings

    @abstractmethod
    def importances(self) -> np.ndarray:
        """Return the feature importances: each slot's fraction of the impurity reduction."""

    def getMaxDepth(self) -> int:
        """Return the maximum tree depth."""
        return self.settings["max_depth"]

    def getSeed(self) -> int:
        """Return the random seed."""
        return self.settings["seed"]

    def save(self, spark: SparkSession, path: str) -> None:
        trees = self.trees

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id in (n for batch in batches for n in batch["id"].to_pylist()):
                tree = trees[tree_id]
                fields = {name: [tree.nodes[name].copy()] for name in NODE_DTYPE.names}
                yield pa.record_batch(
                    {"number": [tree_id], "depth": [tree.depth], **fields}
                )

        folder = OutputFolder(spark, path)
        ship_package(spark)
        trees_df = spark.range(len(trees)).mapInArrow(serialize_trees, _TREE_COLUMNS)
        trees_df.write.parquet(folder.child("trees"))
        folder.publish({"width": self.width, "cuts": trees[0].cuts})

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: Mapping) -> Self:
        """Load an ensemble written by :meth:`save`."""
        folder, trees = OutputFolder(spark, path), []
        metadata = folder.note()
        trees_table = (
            spark.read.schema(_TREE_COLUMNS).parquet(folder.child("trees")).toArrow()
        )
        for row_idx in np.argsort(trees_table["number"].to_numpy()).tolist():
            nodes = np.zeros(len(trees_table["left"][row_idx]), NODE_DTYPE)
            for name in NODE_DTYPE.names:
                nodes[name] = trees_table[name][row_idx].values.to_numpy()
            trees.append(
                Tree(nodes, trees_table["depth"][row_idx].as_py(), metadata["cuts"])
            )
        return cls(trees, metadata["width"], settings)

    def seen_of_value(self, slot: int, value: Column) -> Column:
        splits = self._splits()
        bins = np.unique(splits["low"][splits["column"] == slot])
        exceeds_threshold = [
            (value > self.trees[0].cuts[slot][low - 1]).cast("int") for low in bins
        ]
        return sum(exceeds_threshold, F.isnull(value).cast("int"))

    def seen_of_level(self, slot: Column) -> Column:
        return F.when(slot.isin(np.unique(_split_slots(self._splits())).tolist()), slot)

    def _splits(self) -> np.ndarray:
        return np.concatenate(
            [tree.nodes[tree.nodes["gain"] > 0] for tree in self.trees]
        )


class ForestModel(Ensemble):
    """A random forest. Predicts the fraction of rainy days in the leaf, averaged over the trees."""

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        trees = [
            (SplitTable.of(tree.nodes, self.width), tree.depth, node_means(tree.nodes))
            for tree in self.trees
        ]
        return partial(_forest_probabilities, trees, self.trees[0].cuts, self.width)

    def importances(self) -> np.ndarray:
        return _normalize_gains(
            sum(_normalize_gains(tree.gains(self.width)) for tree in self.trees)
        )

    def getMinInstancesPerNode(self) -> int:
        """Return the minimum number of sampled rows per leaf."""
        return self.settings["min_leaf"]

    def getFeatureSubsetStrategy(self) -> str:
        """Return the strategy for how many features are considered at each split."""
        return "sqrt"

    def getBootstrap(self) -> bool:
        """Return whether each tree's rows are sampled with replacement."""
        return True


class BoostedModel(Ensemble):
    """A gradient-boosted tree ensemble.

    The log odds of rain are ``2 * (first tree + learning rate * sum of the remaining trees)``.
    """

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return partial(
            _boosted_probabilities, self.trees, self.width, self.getStepSize()
        )

    def importances(self) -> np.ndarray:
        return _normalize_gains(sum(tree.gains(self.width) for tree in self.trees))

    def getStepSize(self) -> float:
        """Return the learning rate."""
        return self.settings["learning_rate"]

    def getSubsamplingRate(self) -> float:
        """Return the fraction of rows used to fit each tree."""
        return self.settings["subsample"]
