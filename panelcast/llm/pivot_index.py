"""A pivot-distance index over integer vectors (based on iDistance, Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are
partitioned by distance into *annuli*, and each annulus into bounded-size blocks sorted by distance.

Inner-product search is reduced to nearest-neighbour search by adding one component. It augments
every indexed vector to the maximum norm ``L`` and is 0 for queries, so that
``|q - x|**2 = |q|**2 + L**2 - 2 * q.x``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    from_list_array,
    parent_indices,
    concat_ranges,
    to_binary_array,
)
from panelcast.llm.tasks import LARGE_ROW_OPTIONS, map_batches, map_groups
from panelcast.sources.scratch import Scratch, materialize

# Below this squared norm, every inner product fits in a signed 64-bit integer.
MAX_SQUARED_LENGTH = 9e18
KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters, which affect only speed.

    Pivots and annulus boundaries are fitted on at most ``sample_rows`` vectors.
    """

    n_pivots: int = 32
    n_annuli: int = 4
    sample_rows: int = 8192
    block_rows: int = 2048


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, non-finite or too big."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = F.forall(scaled, lambda x: F.abs(x) < MAX_SQUARED_LENGTH**0.5)
    return F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``squared_length`` for rows without nulls or overflow."""
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors_df.select(
        F.col("vec_id").cast("long"), vector, squared_norm.alias("squared_length")
    )
    return df.filter(
        F.col("vec_id").isNotNull() & (F.col("squared_length") < MAX_SQUARED_LENGTH)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    values, offsets = from_list_array(vectors)
    columns = concat_ranges(np.zeros(len(vectors), np.int64), np.diff(offsets))
    matrix = np.zeros((len(vectors), max(width, columns.max(initial=0) + 1)), np.int64)
    matrix[parent_indices(offsets), columns] = values
    return matrix[:, :width]


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def _augment_to_equal_norm(matrix: np.ndarray, max_squared_norm: float) -> np.ndarray:
    points = matrix.astype(float)
    return np.column_stack(
        [points, np.sqrt(np.maximum(max_squared_norm - (points**2).sum(1), 0))]
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot points in the augmented space, with each pivot's annulus boundaries."""

    longest_squared: float
    points: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_squared_norm: float, settings: IndexSettings
    ) -> "Pivots":
        """Cluster a sample with k-means and split each cluster into annuli by distance quantile."""
        points = _augment_to_equal_norm(
            sample if len(sample) else np.zeros((1, sample.shape[1])), max_squared_norm
        )
        pivots = np.unique(points[: settings.n_pivots], axis=0)
        for _ in range(KMEANS_ITERATIONS):
            nearest = _pivot_distances(points, pivots).argmin(1)
            clusters = [points[nearest == pivot] for pivot in np.unique(nearest)]
            pivots = np.array([cluster.mean(0) for cluster in clusters])
        quantiles = np.arange(1, settings.n_annuli) / settings.n_annuli
        distances = [
            np.linalg.norm(cluster - cluster.mean(0), axis=1) for cluster in clusters
        ]
        return cls(
            max_squared_norm,
            pivots,
            np.array([np.quantile(d, quantiles) for d in distances]),
        )

    @property
    def width(self) -> int:
        """The vector dimension before augmentation."""
        return self.points.shape[1] - 1

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return _pivot_distances(_augment_to_equal_norm(queries, 0), self.points)

    def keys(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest pivot, its annulus within that pivot, and its distance."""
        distances = _pivot_distances(
            _augment_to_equal_norm(matrix, self.longest_squared), self.points
        )
        nearest = distances.argmin(1)
        distance = distances.min(1)
        return nearest, (distance[:, None] > self.limits[nearest]).sum(1), distance


@dataclass(frozen=True)
class Annuli:
    """Metadata with one entry per non-empty annulus, so at most ``n_pivots * n_annuli``."""

    number: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    n_blocks: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """``blocks`` has one row per ``annulus`` and ``block``, with ids, distances and vectors."""

    pivots: Pivots
    annuli: Annuli
    blocks: DataFrame


def build_pivot_index(
    vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
) -> PivotIndex:
    """Index each row's integer ``vector`` by ``vec_id`` and materialize it in the shared folder.

    A row is dropped if its id, its vector or any component is null, or if its squared norm
    overflows 64 bits. Shorter vectors are zero-padded. Duplicate rows are all indexed, and larger
    annuli are split into more blocks. Empty input gives an empty index. Other columns are
    ignored.
    """
    with Scratch(vectors_df.sparkSession) as scratch:
        valid_df = scratch.store(filter_valid_vectors(vectors_df))
        width, max_squared_norm = valid_df.agg(
            F.max(F.size("vector")), F.max("squared_length")
        ).first()
        sample = (
            valid_df.orderBy(F.xxhash64("vec_id")).limit(settings.sample_rows).toArrow()
        )
        pivots = Pivots.fit(
            to_matrix(sample["vector"], width or 1), max_squared_norm or 0.0, settings
        )

        def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                pivot, annulus, distance = pivots.keys(
                    to_matrix(batch["vector"], pivots.width)
                )
                yield pivot * settings.n_annuli + annulus, distance, batch[
                    "vec_id"
                ], batch["vector"]

        def serialize_block(block: pa.Table) -> list:
            block = block.sort_by("distance")
            matrix = to_matrix(block["vector"], pivots.width).ravel()
            arrays = [block["vec_id"].to_numpy(), block["distance"].to_numpy(), matrix]
            group_keys = [[block[name][0].as_py()] for name in ("annulus", "block")]
            return [
                *group_keys,
                *[to_binary_array(values, [0, len(values)]) for values in arrays],
            ]

        keyed_schema = "annulus long, distance double, vec_id long, vector array<long>"
        keyed_df = map_batches(valid_df, compute_keys, keyed_schema)
        keyed_df = scratch.store(
            keyed_df.withColumn("serial", F.monotonically_increasing_id())
        )
        stats_df = keyed_df.groupBy("annulus").agg(
            F.expr(f"annulus div {settings.n_annuli}").alias("pivot"),
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.ceil(F.count("*") / settings.block_rows).alias("n_blocks"),
        )
        annuli = Annuli(
            *[c.to_numpy() for c in stats_df.toArrow().sort_by("annulus").columns]
        )
        salted_df = keyed_df.join(
            F.broadcast(stats_df.select("annulus", "n_blocks")), "annulus"
        )
        salted_df = salted_df.withColumn(
            "block", F.pmod(F.xxhash64("serial"), "n_blocks")
        )
        block_schema = (
            "annulus long, block long, vec_ids binary, distances binary, vectors binary"
        )
        blocks_df = map_groups(
            salted_df, ["annulus", "block"], serialize_block, block_schema
        )
        return PivotIndex(pivots, annuli, materialize(blocks_df, LARGE_ROW_OPTIONS))
