"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import mix64
from panelcast.llm.tasks import map_batches
from panelcast.sources.scratch import Scratch

MAX_LOCAL_EDGES = 2_000_000


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, for ids starting at 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _chunk_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append([column.to_numpy() for column in batch.columns])
        n_edges += len(batch)
        if n_edges >= MAX_LOCAL_EDGES:
            yield np.concatenate(chunk, axis=1)
            chunk, n_edges = [], 0
    if chunk:
        yield np.concatenate(chunk, axis=1)


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the locally connected node that has the lowest random priority.

    Edges are partitioned by node, so a task receives whole neighbourhoods unless they are too
    large. Each task then merges the nodes that its edges connect.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for endpoints in _chunk_edges(batches):
            priorities = mix64(mix64(endpoints.view(np.uint64) + np.uint64(seed))).view(
                np.int64
            )
            priorities, first_indices, ranks = np.unique(priorities, True, True)
            nodes = endpoints.ravel()[first_indices]
            roots = local_components(len(nodes), *ranks.reshape(2, -1))
            yield nodes, nodes[roots], priorities[roots]

    symmetric_edges = edges.union(edges.select("other", "one")).hint("rebalance", "one")
    candidate_labels = map_batches(
        symmetric_edges, label_partition, "node long, label long, priority long"
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("label", "priority").alias("label")
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the component ``label`` of every ``node`` in a two-column edge list.

    Nodes with the same label are contracted repeatedly until no edges remain. Using a new random
    order in each iteration keeps the number of iterations logarithmic, even on a long path (Lacki
    et al., 2018). The result is backed by tables in ``scratch``.
    """
    edges = edges.toDF("one", "other")
    label_mappings = []
    for seed in count():
        mapping = scratch.store(_contract_neighbours(edges, seed))
        label_mappings.append(mapping)
        for endpoint_col in ("one", "other"):
            relabelled = edges.join(mapping.toDF(endpoint_col, "label"), endpoint_col)
            edges = relabelled.withColumn(endpoint_col, F.col("label")).select(
                "one", "other"
            )
        canonical_edges = edges.select(
            F.least("one", "other"), F.greatest("one", "other")
        )
        edges = scratch.store(
            canonical_edges.toDF("one", "other").filter("one != other").distinct()
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        joined = previous_mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels
