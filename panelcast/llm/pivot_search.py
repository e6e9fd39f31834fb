"""Exact top-k inner-product search over a ``pivot_index``.

By the triangle inequality, a vector at distance ``r`` from a pivot is at least ``|d - r|`` away
from a query at distance ``d``. A query's current k-th best score defines a search radius, and an
annulus is pruned if its lower bound exceeds that radius. The search runs in three steps, each using
the radius from the previous one: the query's own annulus, the other annuli of its pivot, then the
annuli of all other pivots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import from_binary_array, run_start_mask
from panelcast.llm.pivot_index import (
    PivotIndex,
    Pivots,
    to_matrix,
    filter_valid_vectors,
)
from panelcast.llm.tasks import map_batches
from panelcast.sources.scratch import Scratch, materialize

QUERIES_PER_PROBE = 512
# Search radii are widened by this fraction of the vector norm, well above any rounding error.
SLACK = 1e-6
NO_SCORE = np.iinfo(np.int64).min
OWN_ANNULUS, OWN_PIVOT, OTHER_PIVOTS = range(3)


def _probe_dtype(width: int) -> np.dtype:
    """Return the dtype of a probe: a query, its minimum score and its pivot-distance range."""
    return np.dtype(
        [
            ("query", "<i8"),
            ("query_id", "<i8"),
            ("least", "<i8"),
            ("near", "<f8"),
            ("far", "<f8"),
        ]
        + [("vector", "<i8", (width,))]
    )


def _search_radii(
    pivots: Pivots, queries: np.ndarray, min_scores: np.ndarray
) -> np.ndarray:
    """Return the maximum distance from each query at which a vector can reach its minimum score."""
    scale = (queries.astype(float) ** 2).sum(1) + pivots.longest_squared
    radii = np.sqrt(np.maximum(scale - 2.0 * min_scores, 0)) + SLACK * (
        np.sqrt(scale) + 1
    )
    return np.where(min_scores == NO_SCORE, np.inf, radii)


def _assign_nearest_annulus(queries: DataFrame, index: PivotIndex) -> DataFrame:
    """Add a unique ``query`` id and ``home``, the closest annulus of the query's nearest pivot."""
    pivots, annuli = index.pivots, index.annuli

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches if len(annuli.number) else ():
            matrix = to_matrix(batch["vector"], pivots.width)
            distances = pivots.query_distances(matrix)[:, annuli.pivot]
            gaps = np.maximum(annuli.inner - distances, distances - annuli.outer)
            gaps[distances > distances.min(1, keepdims=True)] = np.inf
            yield batch["vec_id"], batch["vector"], gaps.argmin(1)

    assigned_df = map_batches(
        queries, assign_batches, "query_id long, vector array<long>, home long"
    )
    return assigned_df.withColumn("query", F.monotonically_increasing_id())


def _probes(queries: DataFrame, index: PivotIndex, step: int) -> DataFrame:
    """Route chunks of queries to every block of the annuli they must scan in this step."""
    pivots, annuli = index.pivots, index.annuli

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_PER_PROBE):
                yield from route_chunk(batch[start : start + QUERIES_PER_PROBE])

    def route_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        probes = np.zeros(len(chunk), _probe_dtype(pivots.width))
        probes["query"], probes["query_id"] = chunk["query"], chunk["query_id"]
        probes["least"] = chunk["least"].fill_null(NO_SCORE)
        probes["vector"] = to_matrix(chunk["vector"], pivots.width)
        distances = pivots.query_distances(probes["vector"])[:, annuli.pivot]
        radii = _search_radii(pivots, probes["vector"], probes["least"])[:, None]
        lower = distances - radii
        upper = distances + radii
        own_annuli = chunk["home"].to_numpy()[:, None]
        steps = np.where(
            annuli.pivot == annuli.pivot[own_annuli], OWN_PIVOT, OTHER_PIVOTS
        )
        steps[own_annuli == np.arange(len(annuli.number))] = OWN_ANNULUS
        scan_mask = (steps == step) & (lower <= annuli.outer) & (upper >= annuli.inner)
        for annulus in np.flatnonzero(scan_mask.any(0)):
            probes["near"], probes["far"] = lower[:, annulus], upper[:, annulus]
            payload = probes[scan_mask[:, annulus]].tobytes()
            yield [annuli.number[annulus]], [annuli.n_blocks[annulus]], [payload]

    # Queries with the same ``home`` scan mostly the same annuli, so sorting keeps the chunks full.
    sorted_df = queries.sortWithinPartitions("home")
    routed_df = map_batches(
        sorted_df, route_batches, "annulus long, n_blocks long, probes binary"
    )
    block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return routed_df.select("annulus", block.alias("block"), "probes")


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floating point when no rounding can occur."""
    upper_bound = float(np.abs(queries).sum(1).max()) * float(np.abs(vectors).max())
    if upper_bound < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _scan_block(row: pa.RecordBatch, width: int, k: int) -> tuple:
    """Return each query's top ``k`` among the block's vectors in the probed distance range."""
    probes = from_binary_array(row["probes"], _probe_dtype(width))[0]
    distances = from_binary_array(row["distances"], np.float64)[0]
    start = np.searchsorted(distances, probes["near"].min())
    scan_range = slice(start, np.searchsorted(distances, probes["far"].max(), "right"))
    vec_ids = from_binary_array(row["vec_ids"], np.int64)[0][scan_range]
    if not len(vec_ids):
        return [], [], [], []
    vectors = from_binary_array(row["vectors"], np.int64)[0].reshape(-1, width)[
        scan_range
    ]
    scores = _inner_products(probes["vector"], vectors)
    scores[probes["query_id"][:, None] == vec_ids] = NO_SCORE
    min_scores = np.maximum(probes["least"], NO_SCORE + 1)
    if len(vec_ids) > k:
        min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])

    query_idx, vec_idx = np.nonzero(scores >= min_scores[:, None])
    order = np.lexsort([vec_ids[vec_idx], -scores[query_idx, vec_idx], query_idx])
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        np.where(run_start_mask(query_idx), positions, 0)
    )
    query_idx = query_idx[order[ranks < k]]
    vec_idx = vec_idx[order[ranks < k]]
    return (
        probes["query"][query_idx],
        probes["query_id"][query_idx],
        vec_ids[vec_idx],
        scores[query_idx, vec_idx],
    )


def search_top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as the indexed table, and invalid rows are dropped in the same
    way. A query never matches its own id. Ties are broken by the smaller ``vec_id``; with fewer
    than ``k`` candidates, all are returned. Neither indexed rows nor queries are deduplicated. The
    result is empty if there are no queries or no indexed rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    width = index.pivots.width

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from (
                _scan_block(batch[i : i + 1], width, k) for i in range(len(batch))
            )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    with Scratch(queries.sparkSession) as scratch:
        assigned_df = scratch.store(
            _assign_nearest_annulus(filter_valid_vectors(queries), index)
        )
        step_queries_df, top_k_df = (
            assigned_df.withColumn("least", F.lit(None).cast("long")),
            None,
        )
        for step in (OWN_ANNULUS, OWN_PIVOT, OTHER_PIVOTS):
            probes_df = _probes(step_queries_df, index, step).join(
                index.blocks, ["annulus", "block"]
            )
            hits_df = map_batches(
                probes_df,
                scan_batches,
                "query long, query_id long, vec_id long, score long",
            )
            if top_k_df is not None:
                hits_df = hits_df.unionByName(top_k_df.drop("rank"))
            top_k_df = scratch.store(
                hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            kth_score_df = top_k_df.filter(F.col("rank") == k).select(
                "query", F.col("score").alias("least")
            )
            step_queries_df = assigned_df.join(kth_score_df, "query", "left")
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))
