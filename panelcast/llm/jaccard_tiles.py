"""Compare candidate sets in size-banded tiles, using a bitmap filter before exact verification.

The sizes of linked sets differ by a bounded factor, so they fall in the same or adjacent bands.
Within each blocking key (``leader``) group, a band is split into blocks of bounded weight, and a
*tile* is one block or a pair of blocks. This splits a group of any size into small tasks.

Within a tile, every set is hashed into a bitmap. Each bit that differs between two bitmaps implies
a shingle in only one of the sets, which gives an upper bound on overlap (Sandes et al., 2020).
Sorted arrays are intersected only for the pairs that pass this filter.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    from_list_array,
    offsets_of,
    parent_indices,
    concat_ranges,
)
from panelcast.llm.components import local_components
from panelcast.llm.shingles import ShingleSets, SimilaritySettings
from panelcast.llm.tasks import map_groups
from panelcast.sources.scratch import Scratch

BLOCK_WEIGHT = 250_000
# Fixed per-set overhead added to the shingle count, so that blocks of tiny sets are bounded too.
SET_WEIGHT = 250
BITS_PER_SHINGLE = 8

_STRATUM_KEYS = ["leader", "band", "settled"]
_TILE_KEYS = ["leader", "stratum", "block", "other_stratum", "other_block"]


def build_group_members(
    keyed_nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Explode ``leaders`` into one row per ``node`` and ``leader``, with the node's size ``band``.

    ``earlier`` lists the node's smaller blocking keys: a pair is compared only under the smallest
    key that both nodes share. ``settled`` is initialized to false.
    """
    # The epsilon stops rounding errors from putting sizes at the maximum ratio two bands apart.
    band_width = math.log(100 / similarity.percent) + 1e-6
    return keyed_nodes.select(
        "node", "size", "leaders", F.posexplode("leaders")
    ).select(
        "node",
        "size",
        F.col("col").alias("leader"),
        F.slice("leaders", 1, "pos").alias("earlier"),
        F.floor(F.log("size") / band_width).alias("band"),
        F.lit(False).alias("settled"),
    )


def mark_dominant_component(
    members: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Mark as ``settled`` the members with the most frequent component ``label`` of their group."""
    labelled = members.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    component_sizes = labelled.groupBy("leader", "label").count()
    dominant_labels = scratch.store(
        component_sizes.groupBy("leader").agg(F.max_by("label", "count").alias("main"))
    )
    marked = labelled.join(dominant_labels, "leader").withColumn(
        "settled", F.expr("label = main")
    )
    return marked.select(members.columns)


def build_strata(members: DataFrame, block_weight: int) -> DataFrame:
    """Compute ``n_blocks`` and adjacent strata (``near``) per ``leader``, ``band`` and ``settled``.

    Settled members are already connected and are never compared with each other. A group is
    dropped if all its members have the same smallest blocking key and that key is not the group's
    own, because all its pairs are compared under that key.
    """
    n_blocks = F.ceil(F.sum(F.col("size") + SET_WEIGHT) / block_weight)
    band_window = Window.partitionBy("leader").orderBy("band").rangeBetween(-1, 1)
    group_window = Window.partitionBy("leader")
    first_key = F.coalesce(F.get("earlier", 0), "leader")
    min_first_key = F.min("lowest").over(group_window)
    max_first_key = F.max("highest").over(group_window)
    return (
        members.groupBy(_STRATUM_KEYS)
        .agg(
            F.least(n_blocks, F.count("*")).alias("n_blocks"),
            F.min(first_key).alias("lowest"),
            F.max(first_key).alias("highest"),
        )
        .withColumn(
            "near",
            F.collect_list(F.struct("band", "settled", "n_blocks")).over(band_window),
        )
        .withColumn(
            "has_pairs",
            (min_first_key < max_first_key) | (min_first_key == F.col("leader")),
        )
        .filter("has_pairs")
        .withColumn(
            "near",
            F.filter(
                "near", lambda neighbour: ~(neighbour["settled"] & F.col("settled"))
            ),
        )
    )


def find_hot_keys(strata: DataFrame) -> DataFrame:
    """Return each ``leader`` whose group is too large to be covered by adjacent-block tiles."""
    return strata.filter(F.col("n_blocks") > 2).select("leader").distinct()


def assign_tiles(
    members: DataFrame, strata: DataFrame, adjacent_only: bool = False
) -> DataFrame:
    """Return one row per member and tile it belongs to; ``is_other`` marks the second block.

    With ``adjacent_only``, a block is paired only with blocks whose index is within one of its
    own, so the number of tiles is linear in the group size instead of quadratic.
    """
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    min_block = F.lit(0).cast("long")
    max_block = F.col("near.n_blocks") - 1
    if adjacent_only:
        min_block = F.greatest(min_block, block - 1)
        max_block = F.least(max_block, block + 1)
    paired = (
        members.join(strata, _STRATUM_KEYS)
        .withColumn("near", F.explode("near"))
        .withColumn(
            "near_block",
            F.explode(F.when(min_block <= max_block, F.sequence(min_block, max_block))),
        )
    )
    block_key = F.array(F.expr("2 * band + int(settled)"), block)
    neighbour_key = F.array(F.expr("2 * near.band + int(near.settled)"), "near_block")
    first = F.least(block_key, neighbour_key)
    second = F.greatest(block_key, neighbour_key)
    tile_coords = [first[0], first[1], second[0], second[1]]
    return paired.select(
        "node",
        "earlier",
        "leader",
        *[
            coord.alias(name)
            for coord, name in zip(tile_coords, _TILE_KEYS[1:], strict=True)
        ],
        (block_key > neighbour_key).alias("is_other"),
    )


def build_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, sized to keep collisions rare in the largest set."""
    width = max(64, 1 << int(BITS_PER_SHINGLE * sets.sizes.max() - 1).bit_length())
    bits = np.zeros((len(sets), width), bool)
    bits[parent_indices(sets.offsets), sets.values & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _intersection_sizes(
    sets: ShingleSets, index: int, other_indices: np.ndarray
) -> np.ndarray:
    """Count the values that the sorted set at ``index`` shares with each of ``other_indices``."""
    query_set = sets[index]
    sizes = sets.offsets[other_indices + 1] - sets.offsets[other_indices]
    if not len(query_set):
        return np.zeros(len(other_indices), np.int64)
    probes = sets.values[concat_ranges(sets.offsets[other_indices], sizes)]
    is_match = query_set.take(np.searchsorted(query_set, probes), mode="clip") == probes
    return np.diff(offsets_of(is_match)[offsets_of(sizes)])


def _find_linked_pairs(
    tile: pa.Table, similarity: SimilaritySettings, spanning: bool
) -> np.ndarray:
    """Return the row indices of the tile's linked pairs as a ``(2, n)`` array.

    The rows of the tile's first block must precede those of its second.
    """
    sets = ShingleSets(*from_list_array(tile["shingles"]))
    earlier_keys = ShingleSets(*from_list_array(tile["earlier"]))
    sizes, bitmaps = sets.sizes, build_bitmaps(sets)
    _, *tile_coords = [tile[name][0].as_py() for name in _TILE_KEYS]
    is_single_block = tile_coords[:2] == tile_coords[2:]
    first_block_size = len(sets) - int(tile["is_other"].to_numpy().sum())

    pairs = [np.zeros((2, 0), np.int64)]
    labels = np.arange(len(sets))
    for i in range(first_block_size):
        start = i + 1 if is_single_block else first_block_size
        candidates = start + np.flatnonzero(labels[start:] != labels[i])
        hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (sizes[i] + sizes[candidates] - hamming_distance) // 2, sizes[candidates]
        )
        max_overlap = np.minimum(max_overlap, sizes[i])
        candidates = candidates[
            similarity.reached(max_overlap, sizes[i], sizes[candidates])
        ]
        if len(candidates):
            candidates = candidates[
                _intersection_sizes(earlier_keys, i, candidates) == 0
            ]
            overlap = _intersection_sizes(sets, i, candidates)
            candidates = candidates[
                similarity.reached(overlap, sizes[i], sizes[candidates])
            ]
            pairs.append([np.full(len(candidates), i), candidates])
            if spanning:
                labels[np.isin(labels, labels[candidates])] = labels[i]
    return np.concatenate(pairs, axis=1)


def compare_tiles(
    tiles: DataFrame, similarity: SimilaritySettings, spanning: bool = False
) -> DataFrame:
    """Return the linked row count (``n_links``) and component ``root`` per tile and linked ``node``.

    ``tiles`` is the output of ``assign_tiles`` joined with each node's ``shingles`` and ``n_rows``.
    Links are reduced to these counts and a spanning forest within the tile, so the output is never
    quadratic. With ``spanning``, pairs already connected within the tile are skipped and therefore
    not counted.
    """

    def compare_tile(tile: pa.Table) -> tuple:
        tile = tile.sort_by("is_other")
        left, right = _find_linked_pairs(tile, similarity, spanning)
        nodes = tile["node"].to_numpy()
        n_rows = tile["n_rows"].to_numpy()
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, np.append(left, right), n_rows[np.append(right, left)])
        linked_indices = np.flatnonzero(n_links)
        roots = local_components(len(nodes), left, right)
        return (
            nodes[linked_indices],
            nodes[roots[linked_indices]],
            n_links[linked_indices],
        )

    return map_groups(
        tiles, _TILE_KEYS, compare_tile, "node long, root long, n_links long"
    )
