"""Level-wise, histogram-based tree training, with one pass over the binned examples per level.

Each task aggregates its rows into histogram cells, Spark merges the histograms per tree, and each
splittable node takes the split with the largest squared-error reduction; for 0/1 labels this is the
Gini criterion. A cell is a complex number: its row count plus ``1j`` times its target sum. All sums
are exact and rows are sampled by key hash, so results do not depend on partitioning or row order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cache, cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.ml.blocks import (
    CACHE_STORAGE_LEVEL,
    N_NUMERIC,
    Block,
    resize_blocks,
    sigmoid,
    summed,
)
from panelcast.ml.preprocessing import NUMERIC
from panelcast.ml.trees import (
    N_BINS,
    NODE_DTYPE,
    Cuts,
    SplitTable,
    take_wrapped,
    pack_feature_codes,
    leaves,
    node_means,
)

ROWS_FOR_CUTS = 20_000
DRAW_BITS = 16
# Residuals are quantized to multiples of this, so their sums are exact in any order.
RESIDUAL_UNIT = 2.0**-20
# Within a block, a cell is packed into one integer: residual units in the low bits and the row
# count in the high bits. A residual has at most 2**22 units, which leaves room for 2**19 rows.
UNIT_BITS = 43
BOOSTED_BLOCK_ROWS = 120_000
TREES_PER_KEPT_MARGIN = 3
BIN_BITS = N_BINS.bit_length() - 1
BINS_PER_WORD = 6
# A row's last 32-bit word holds few bins. From this bit on, it stores the slot combination index.
MIX_BIT = N_NUMERIC % BINS_PER_WORD * BIN_BITS
# A row's node assignment in one tree takes under two bytes, or up to five if the nodes are tiny.
PLACES_PER_CORE = 60_000_000
# Number of trees that process a block consecutively, while it is still in the CPU cache.
TREES_PER_VISIT = 10
SECTORS = 64

# Sparse histogram: the indices of the non-empty cells and their sums.
Histogram = tuple[np.ndarray, np.ndarray]


class GrowthSettings(NamedTuple):
    """Tree training parameters.

    ``sizes`` is the slot count of each categorical feature; ``tried`` is the number of candidate
    slots sampled per node.
    """

    sizes: Sequence[int]
    tried: int
    max_depth: int
    min_leaf: int
    seed: int

    @property
    def width(self) -> int:
        """The number of slots in the encoded feature vector."""
        return N_NUMERIC + sum(self.sizes)


class TreeFrontier(NamedTuple):
    """The ``nodes`` of tree ``number`` from index ``newest`` on; a pass needs only these."""

    number: int
    nodes: np.ndarray
    depth: int
    newest: int


class Sapling(NamedTuple):
    """A tree under construction. Nodes from index ``newest`` on are the unevaluated frontier."""

    number: int
    nodes: np.ndarray = np.zeros(1, NODE_DTYPE)
    depth: int = 0
    newest: int = 0

    def grows(self, growth: GrowthSettings) -> bool:
        """Return whether the tree can grow another level."""
        return self.depth < growth.max_depth and self.newest < len(self.nodes)

    def tips(self) -> TreeFrontier:
        """Return the frontier: the nodes not yet evaluated for a split."""
        return TreeFrontier(
            self.number, self.nodes[self.newest :], self.depth, self.newest
        )

    def level_starts(self) -> list[int]:
        """Return the start offset of each level, followed by the end offset of the last."""
        offsets = [0, 1]
        for _ in range(self.depth):
            n_splits = np.count_nonzero(self.nodes["gain"][offsets[-2] : offsets[-1]])
            offsets.append(offsets[-1] + 2 * int(n_splits))
        return offsets

    def forks_from(self, depth: int, width: int) -> list[SplitTable]:
        """Return a split table for each evaluated level from ``depth`` on.

        Node indices are relative to the start of their level; leaves get a negative child index.
        """
        levels = []
        for start, end in pairwise(self.level_starts()[depth:-1]):
            splits = SplitTable.of(self.nodes[start:end], width)
            levels.append(splits._replace(left=splits.left - end))
        return levels

    def leaves(self, width: int, bins: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the leaf node index of each row."""
        return leaves(self.nodes, self.depth, width, bins, slots)

    def steps(self, rate: float) -> np.ndarray:
        """Return the margin update for rows that end at each node of a boosted tree."""
        return (rate if self.number else 1) * node_means(self.nodes)

    def extended(self, new_nodes: np.ndarray) -> "Sapling":
        """Return the tree with its frontier replaced by ``new_nodes`` (frontier plus children)."""
        nodes = np.concatenate([self.nodes[: self.newest], new_nodes])
        has_new_level = len(nodes) > len(self.nodes)
        return Sapling(self.number, nodes, self.depth + has_new_level, len(self.nodes))

    def down_to(self, depth: int) -> "Sapling":
        """Return the tree truncated to ``depth``."""
        if depth >= self.depth:
            return self
        frontier_start, end = self.level_starts()[depth : depth + 2]
        nodes = self.nodes[:end].copy()
        nodes[["column", "low", "gain"]][frontier_start:] = 0
        nodes["left"][frontier_start:] = np.arange(frontier_start, end)
        return Sapling(self.number, nodes, depth, frontier_start)

    def unaffected_by(self, min_leaf: int) -> "Sapling":
        """Return the top levels that would be identical if trained with a larger ``min_leaf``.

        A larger ``min_leaf`` rejects splits with an undersized child, and shifts the random feature
        sampling of any level that has a node too small to split.
        """
        offsets = self.level_starts()
        for depth, (start, end) in enumerate(pairwise(offsets)):
            min_count = int(self.nodes["count"][start:end].min())
            if min_count < 2 * min_leaf:
                reusable_depth = max(0, depth - (min_count < min_leaf))
                return self.down_to(reusable_depth)._replace(
                    newest=offsets[reusable_depth]
                )
        return self


class Places(NamedTuple):
    """A block's sampled ``rows`` grouped by frontier ``nodes``, with row counts in ``sizes``."""

    rows: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray

    def below(self, splits: SplitTable, codes: np.ndarray) -> "Places":
        """Route the rows to their child nodes, dropping those that have reached a leaf."""
        nodes = self.nodes.astype(np.intp)
        sizes = self.sizes.astype(np.intp)
        column, low, span, left = (take_wrapped(values, nodes) for values in splits)
        flat_idx = (column.astype(np.intp) * codes.shape[1]).repeat(sizes)
        flat_idx += self.rows
        # A code below ``low`` underflows to a large unsigned value.
        goes_right = take_wrapped(codes, flat_idx) - low.repeat(sizes) < span.repeat(
            sizes
        )
        is_split = left >= 0
        (left_idx,) = (is_split.repeat(sizes) ^ goes_right).nonzero()
        (right_idx,) = goes_right.nonzero()
        n_right = right_idx.searchsorted(sizes.cumsum())
        n_right[1:] -= n_right[:-1].copy()
        sizes = np.concatenate([sizes * is_split - n_right, n_right])
        (nonempty,) = (sizes > 0).nonzero()
        return Places(
            np.concatenate(
                [take_wrapped(self.rows, left_idx), take_wrapped(self.rows, right_idx)]
            ),
            take_wrapped(np.concatenate([left, left + 1]), nonempty),
            take_wrapped(sizes, nonempty).astype(self.sizes.dtype),
        )


class Mixes(NamedTuple):
    """The distinct ``slots`` combinations in a block, and each row's index into them."""

    slots: np.ndarray
    by_row: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "Mixes":
        """Dictionary-encode the slot combinations in ``block``."""
        order = np.lexsort(block.slots)
        sorted_slots = block.slots.take(order, axis=1)
        is_new = np.append(
            True, (sorted_slots[:, 1:] != sorted_slots[:, :-1]).any(axis=0)
        )
        combo_idx = np.empty(len(order), np.min_scalar_type(len(order)))
        combo_idx[order] = is_new.cumsum() - 1
        return cls(sorted_slots.compress(is_new, axis=1), combo_idx)


def compute_bin_cuts(examples: DataFrame, n_rows: int) -> Cuts:
    """Compute equal-frequency bin cuts from a sample, as Spark ML does; all rows are binned."""
    sample_df = examples.filter(F.col("draw") % math.ceil(n_rows / ROWS_FOR_CUTS) == 0)
    sample = (
        sample_df.select(NUMERIC)
        .toArrow()[NUMERIC]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    cuts = []
    for column in sample.reshape(-1, N_NUMERIC).T:
        values, counts = np.unique(column.round(9), return_counts=True)
        # Offset from the midpoint, where rounding noise would decide the bin of an unseen value.
        thresholds = (values[:-1] + values[1:]) / 2 + 1e-8
        if len(values) > N_BINS:
            cum_counts = np.minimum(counts, len(column) / N_BINS).cumsum()
            bin_ends = np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, N_BINS) / N_BINS
            )
            thresholds = np.unique(np.take(thresholds, bin_ends, mode="clip"))
        cuts.append(thresholds.tolist())
    return cuts


def _to_sparse_histogram(cells: np.ndarray) -> Histogram:
    indices = np.flatnonzero(cells.real > 0)
    return indices.astype(np.min_scalar_type(len(cells))), cells[indices]


def _sum_to_dense_histogram(
    histograms: Iterable[Histogram], n_cells: int
) -> np.ndarray:
    cells = np.zeros(n_cells, complex)
    for indices, sums in histograms:
        cells[indices] += sums
    return cells


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


class _LevelSplitter:
    """Samples candidate splits for a tree's frontier and picks the best from their histogram.

    The slots are shuffled into a ring, and each node's candidates are a contiguous window from a
    random start. The histogram holds the bins of each numeric candidate, then one cell per
    candidate for categorical splits, then the root total.
    """

    def __init__(self, frontier: TreeFrontier, growth: GrowthSettings):
        self.tips, self.growth = frontier, growth
        is_splittable = (frontier.nodes["count"] >= 2 * growth.min_leaf) | (
            frontier.depth == 0
        )
        rng = np.random.default_rng(
            [growth.seed % 2**64, frontier.number, frontier.depth + 1]
        )
        self.ring = rng.permutation(growth.width)
        self.place = np.empty(growth.width, np.min_scalar_type(2 * growth.width))
        self.place[self.ring] = np.arange(growth.width)
        self.start = np.zeros(len(frontier.nodes), self.place.dtype)
        self.start[is_splittable] = rng.integers(
            growth.width, size=np.count_nonzero(is_splittable)
        )
        is_candidate = (
            self._turn(np.arange(N_NUMERIC), self.start[:, None]) < growth.tried
        )
        candidates = np.flatnonzero(is_candidate & is_splittable[:, None])
        self.try_node, self.try_column = np.divmod(candidates, N_NUMERIC)
        self.n_tries = np.bincount(self.try_node, minlength=len(frontier.nodes))
        self.first_try = self.n_tries.cumsum() - self.n_tries
        self.n_bins = len(self.try_node) * N_BINS
        self.n_cells = self.n_bins + len(frontier.nodes) * growth.tried + 1

    def add(
        self,
        cells: np.ndarray,
        block: Block,
        combos: Mixes,
        assignments: Places,
        increment_idx: np.ndarray,
    ) -> None:
        """Add a block's assigned rows to ``cells``, using each row's increment table entry."""
        assignments = Places._make(values.astype(np.intp) for values in assignments)
        if self.tips.depth == 0:
            cells[-1] += take_wrapped(
                _cell_increment_table(), take_wrapped(increment_idx, assignments.rows)
            ).sum()
        numeric = self._bin_cells(block, assignments)
        categorical = self._slot_cells(block, combos, assignments)
        for cell_idx, rows in (numeric, categorical):
            np.add.at(
                cells,
                cell_idx,
                take_wrapped(
                    _cell_increment_table(), take_wrapped(increment_idx, rows)
                ),
            )

    def arranged(self, sums: np.ndarray) -> np.ndarray:
        """Convert ``sums`` (one row per frontier node: bins, then slots) to the cell layout."""
        by_bin, by_slot = np.hsplit(sums, [N_NUMERIC * N_BINS])
        bin_sums = by_bin.reshape(-1, N_NUMERIC, N_BINS)[self.try_node, self.try_column]
        slots = take_wrapped(
            self.ring, self.start[:, None] + np.arange(self.growth.tried)
        )
        category_sums = np.take_along_axis(by_slot, slots, axis=1)
        return np.concatenate(
            [bin_sums.ravel(), category_sums.ravel(), [sums[0, :N_BINS].sum()]]
        )

    def split(self, cells: np.ndarray) -> np.ndarray:
        """Return the frontier nodes, each with its best split if any, then their children."""
        nodes = self.tips.nodes.copy()
        if self.tips.depth == 0:
            nodes["count"], nodes["total"] = cells[-1].real, cells[-1].imag
        node_sums = nodes["count"] + 1j * nodes["total"]
        node, column, low, right = self._candidates(cells, node_sums)
        left = node_sums[node] - right
        mean_diff = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
            right.real, 1
        )
        is_valid = np.minimum(left.real, right.real) >= self.growth.min_leaf
        gain = is_valid * mean_diff**2 * left.real * right.real / node_sums.real[node]
        max_gain = np.zeros(len(nodes))
        np.maximum.at(max_gain, node, gain)
        best = np.flatnonzero((gain == max_gain[node]) & (gain > 0))
        best = best[np.unique(node[best], return_index=True)[1]]

        children = np.zeros(2 * len(best), NODE_DTYPE)
        child_sums = np.column_stack([left[best], right[best]]).ravel()
        children["count"], children["total"] = child_sums.real, child_sums.imag
        children["left"] = self.tips.newest + len(nodes) + np.arange(len(children))
        parents = node[best]
        nodes["column"][parents], nodes["low"][parents] = column[best], low[best]
        nodes["left"][parents], nodes["gain"][parents] = (
            children["left"][::2],
            gain[best],
        )
        return np.concatenate([nodes, children])

    def _turn(self, slots: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each slot's offset from ``start`` along the ring."""
        offset = take_wrapped(self.place, slots) - start
        # A slot before ``start`` underflows to a large value; adding the ring length wraps it back.
        return np.minimum(offset, offset + len(self.ring))

    def _bin_cells(
        self, block: Block, assignments: Places
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell and row indices for each row and each numeric candidate of its node."""
        n_candidates = take_wrapped(self.n_tries, assignments.nodes)
        candidate_idx = _concat_ranges(
            take_wrapped(self.first_try, assignments.nodes), n_candidates
        )
        sizes = assignments.sizes.repeat(n_candidates)
        rows = take_wrapped(
            assignments.rows,
            _concat_ranges(
                assignments.sizes.cumsum().repeat(n_candidates) - sizes, sizes
            ),
        )
        flat_idx = (
            take_wrapped(self.try_column, candidate_idx) * len(block.labels)
        ).repeat(sizes)
        flat_idx += rows
        cell_idx = (candidate_idx * N_BINS).repeat(sizes)
        cell_idx += take_wrapped(block.numeric, flat_idx)
        return cell_idx, rows

    def _slot_cells(
        self, block: Block, combos: Mixes, assignments: Places
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell and row indices for each active slot that is a candidate at its row's node.

        Few slots are candidates, so rows are prefiltered to those sharing a sector with their node.
        """
        slot_masks, node_masks = self._sectors
        overlap = take_wrapped(
            np.bitwise_or.reduce(take_wrapped(slot_masks, combos.slots)),
            take_wrapped(combos.by_row, assignments.rows),
        )
        overlap &= take_wrapped(node_masks, assignments.nodes).repeat(assignments.sizes)
        (overlap_idx,) = (overlap != 0).nonzero()
        rows = take_wrapped(assignments.rows, overlap_idx)
        node = take_wrapped(assignments.nodes.repeat(assignments.sizes), overlap_idx)
        slots = block.slots.take(rows, axis=1)
        offset = self._turn(slots, take_wrapped(self.start, node))
        # The flat index of a match in a later categorical feature wraps around to its row.
        matches = np.flatnonzero((offset < self.growth.tried) & (slots > 0))
        return take_wrapped(node, matches) * self.growth.tried + take_wrapped(
            offset, matches
        ) + self.n_bins, take_wrapped(rows, matches)

    @cached_property
    def _sectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Bitmasks of each slot's ring sector and of the sectors each node's window covers."""
        width = self.growth.width
        start = self.start.astype(np.uint64)
        slot_masks = np.uint64(1) << (self.place.astype(np.uint64) * SECTORS // width)
        slot_masks[0] = 0
        first = start * SECTORS // width
        last = (start + self.growth.tried - 1) * SECTORS // width
        window_mask = ~np.uint64(0) >> (
            SECTORS - 1 - np.minimum(last - first, SECTORS - 1)
        )
        return slot_masks, (window_mask << first) | (
            window_mask >> ((SECTORS - first) % SECTORS)
        )

    def _candidates(self, cells: np.ndarray, node_sums: np.ndarray) -> list[np.ndarray]:
        """Return node, ``column``, ``low`` and right-child sums for each non-empty cell's split."""
        bin_sums = cells[: self.n_bins]
        category_sums = cells[self.n_bins : -1]
        nonempty = np.flatnonzero(bin_sums.real > 0)
        candidate_idx, last_left_bin = np.divmod(nonempty, N_BINS)
        node = self.try_node[candidate_idx]
        left = bin_sums.reshape(-1, N_BINS).cumsum(axis=1).take(nonempty)
        numeric_splits = (
            node,
            self.try_column[candidate_idx],
            last_left_bin + 1,
            node_sums[node] - left,
        )

        nonempty = np.flatnonzero(category_sums.real > 0)
        node, offset = np.divmod(nonempty, self.growth.tried)
        slot = take_wrapped(self.ring, self.start[node] + offset)
        categorical_idx = np.searchsorted(
            np.cumsum(self.growth.sizes), slot - N_NUMERIC, side="right"
        )
        categorical_splits = (
            node,
            N_NUMERIC + categorical_idx,
            slot,
            category_sums[nonempty],
        )
        return [
            np.concatenate(pair)
            for pair in zip(numeric_splits, categorical_splits, strict=True)
        ]


@cache
def _tree_hash_multiplier(seed: int, number: int) -> np.uint64:
    (multiplier,) = np.random.SeedSequence([seed % 2**64, number]).generate_state(
        1, "u8"
    )
    return multiplier | np.uint64(1)


def _row_random_values(
    row_hashes: np.ndarray, growth: GrowthSettings, number: int
) -> np.ndarray:
    """Return a ``DRAW_BITS``-bit random value per row, stable across the levels of one tree."""
    values = row_hashes * _tree_hash_multiplier(growth.seed, number)
    values >>= np.uint64(64 - DRAW_BITS)
    return values.view(np.int64)


@cache
def _poisson_count_table() -> np.ndarray:
    """Return a lookup table from a row's random value to its Poisson(1) bootstrap count."""
    cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
    return np.searchsorted(
        cdf * 2**DRAW_BITS, np.arange(2**DRAW_BITS) + 0.5
    ).astype(np.uint8)


@cache
def _cell_increment_table() -> np.ndarray:
    """Return a lookup table of cell increments, flat-indexed by ``2 * bootstrap_count + label``."""
    # Single precision counts exactly up to 16 million, ten times the rows assigned to a task.
    return np.outer(np.arange(_poisson_count_table()[-1] + 1), [1, 1 + 1j]).astype(
        np.complex64
    )


def _bootstrap_counts(block: Block, growth: GrowthSettings, number: int) -> np.ndarray:
    return take_wrapped(
        _poisson_count_table(), _row_random_values(block.draws, growth, number)
    )


def _assign_root_nodes(
    numbers: Sequence[int], growth: GrowthSettings, block: Block
) -> tuple[Block, dict[int, Places]]:
    assignments = {}
    index_dtype = np.min_scalar_type(len(block.labels))
    for number in numbers:
        rows = np.flatnonzero(_bootstrap_counts(block, growth, number) > 0).astype(
            index_dtype
        )
        assignments[number] = Places(
            rows, np.zeros(1, np.int32), np.array([len(rows)], index_dtype)
        )
    return block, assignments


def _route_to_child_nodes(
    levels: Broadcast, width: int, placed: tuple[Block, dict[int, Places]]
) -> tuple[Block, dict[int, Places]]:
    """Route rows through each tree's new ``levels``, dropping those that reach a leaf."""
    (block, assignments), routed = placed, {}
    codes = pack_feature_codes(block.numeric, block.slots, width)
    for number, split_tables in levels.value.items():
        routed[number] = assignments[number]
        for splits in split_tables:
            routed[number] = routed[number].below(splits, codes)
    return block, routed


def _compute_forest_histograms(
    growing: Broadcast,
    growth: GrowthSettings,
    placed: Iterable[tuple[Block, dict[int, Places]]],
) -> Iterator[tuple[int, Histogram]]:
    placed = [(block, Mixes.of(block), assignments) for block, assignments in placed]
    frontiers = list(growing.value.values())
    for batch_start in range(0, len(frontiers), TREES_PER_VISIT):
        batch = frontiers[batch_start : batch_start + TREES_PER_VISIT]
        splitters = {
            frontier.number: _LevelSplitter(frontier, growth) for frontier in batch
        }
        cells = {
            n: np.zeros(splitter.n_cells, _cell_increment_table().dtype)
            for n, splitter in splitters.items()
        }
        for block, combos, assignments in placed:
            for number, splitter in splitters.items():
                increment_idx = 2 * _bootstrap_counts(
                    block, growth, number
                ) + block.labels.astype(np.uint8)
                splitter.add(
                    cells[number], block, combos, assignments[number], increment_idx
                )
        for number in splitters:
            yield number, _to_sparse_histogram(cells.pop(number))


def _split_forest_level(
    growing: Broadcast, growth: GrowthSettings, group: tuple[int, Iterable[Histogram]]
) -> tuple[int, np.ndarray]:
    number, histograms = group
    splitter = _LevelSplitter(growing.value[number], growth)
    return number, splitter.split(_sum_to_dense_histogram(histograms, splitter.n_cells))


def _grow_together(
    blocks: RDD, growth: GrowthSettings, trees: list[Sapling], numbers: list[int]
) -> None:
    """Grow a batch of ``trees`` in shared passes, caching the node assignments at each pass."""
    n_tasks = min(len(numbers), blocks.getNumPartitions())
    assigned_rdd, depths = blocks.map(
        partial(_assign_root_nodes, numbers, growth)
    ), dict.fromkeys(numbers, 0)
    with ExitStack() as stack:
        while numbers := [number for number in numbers if trees[number].grows(growth)]:
            # Keep all these broadcasts: they are needed to recompute assignments on executor loss.
            splits_bc = blocks.context.broadcast(
                {n: trees[n].forks_from(depths[n], growth.width) for n in numbers}
            )
            stack.callback(splits_bc.destroy)
            previous_rdd, depths = assigned_rdd, {n: trees[n].depth for n in numbers}
            assigned_rdd = previous_rdd.map(
                partial(_route_to_child_nodes, splits_bc, growth.width)
            ).persist(CACHE_STORAGE_LEVEL)
            stack.callback(assigned_rdd.unpersist)

            frontiers_bc = blocks.context.broadcast(
                {n: trees[n].tips() for n in numbers}
            )
            histograms = assigned_rdd.mapPartitions(
                partial(_compute_forest_histograms, frontiers_bc, growth)
            )
            new_nodes_rdd = histograms.groupByKey(n_tasks, int).map(
                partial(_split_forest_level, frontiers_bc, growth)
            )
            for number, new_nodes in new_nodes_rdd.collect():
                trees[number] = trees[number].extended(new_nodes)
            new_nodes_rdd.cleanShuffleDependencies()
            frontiers_bc.destroy()
            previous_rdd.unpersist()


def grow_forest(
    blocks: RDD, n_rows: int, growth: GrowthSettings, trees: list[Sapling]
) -> list[Sapling]:
    """Grow ``trees`` on bootstrap samples of all ``n_rows``; only new nodes reach the driver.

    Trees are trained in batches sized so that their node assignments fit in memory. No level
    depends on the depth limit, so the list is updated in place and a later call with a different
    limit resumes from it.
    """
    unfinished = [tree.number for tree in trees if tree.grows(growth)]
    batch_size = max(1, PLACES_PER_CORE * blocks.context.defaultParallelism // n_rows)
    for batch_start in range(0, len(unfinished), batch_size):
        _grow_together(
            blocks, growth, trees, unfinished[batch_start : batch_start + batch_size]
        )
    return [tree.down_to(growth.max_depth) for tree in trees]


class _Packed(NamedTuple):
    """A block with its bins and slots bit-packed into ``words``, since every pass rereads it.

    Each row stores its slots as an index into the distinct combinations in ``mixes``.
    """

    words: np.ndarray
    mixes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Packed":
        combos = Mixes.of(block)
        words = np.zeros((N_NUMERIC // BINS_PER_WORD + 1, len(block.labels)), np.uint32)
        words[-1] = combos.by_row.astype(np.uint32) << MIX_BIT
        for column, bins in enumerate(block.numeric):
            word, offset = divmod(column, BINS_PER_WORD)
            words[word] |= bins.astype(np.uint32) << (offset * BIN_BITS)
        return cls(words, combos.slots, block.labels, block.draws)

    def asked(self, trees: Sequence[Sapling]) -> tuple[np.ndarray, np.ndarray]:
        """Unpack bins and slots for the features ``trees`` split on; the rest are uninitialized."""
        bins = np.empty((N_NUMERIC, len(self.labels)), np.uint8)
        slots = np.empty((len(self.mixes), len(self.labels)), self.mixes.dtype)
        nodes = np.concatenate([tree.nodes for tree in trees])
        for column in set(nodes["column"][nodes["gain"] > 0].tolist()):
            if column < N_NUMERIC:
                bins[column] = _unpack_bins(self.words, column, 1)
            else:
                categorical_idx = column - N_NUMERIC
                slots[categorical_idx] = take_wrapped(
                    self.mixes[categorical_idx], self.words[-1] >> MIX_BIT
                )
        return bins, slots


def _unpack_bins(words: np.ndarray, first_column: int, n_columns: int) -> np.ndarray:
    """Extract the bins of consecutive columns as one integer, with the first in the lowest bits."""
    word, offset = divmod(first_column, BINS_PER_WORD)
    bins = words[word] >> (offset * BIN_BITS)
    bins &= N_BINS**n_columns - 1
    return bins


def _init_margins(blocks: Iterable[Block]) -> Iterator[tuple[_Packed, np.ndarray]]:
    """Yield larger, packed blocks with their margins initialized to zero."""
    for block in resize_blocks(blocks, BOOSTED_BLOCK_ROWS):
        yield _Packed.of(block), np.zeros(len(block.labels))


def _update_margins(
    trees: Sequence[Sapling],
    rate: float,
    width: int,
    scored: tuple[_Packed, np.ndarray],
) -> tuple[_Packed, np.ndarray]:
    block, margins = scored
    features = width, *block.asked(trees)
    for tree in trees:
        margins = margins + take_wrapped(tree.steps(rate), tree.leaves(*features))
    return block, margins


def _smaller_child_nodes(tree: Sapling) -> np.ndarray:
    """Return the frontier index of each split's smaller child, or of the root at depth 0."""
    if tree.depth == 0:
        return np.zeros(1, np.intp)
    counts = tree.nodes["count"][tree.newest :].reshape(-1, 2)
    return 2 * np.arange(len(counts)) + counts.argmin(axis=1)


class _Residuals(NamedTuple):
    """A sparse residual histogram, serialized as integers to roughly halve its size."""

    filled: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, indices: np.ndarray, counts: np.ndarray, units: np.ndarray
    ) -> "_Residuals":
        return cls(indices, counts + units * (1j * RESIDUAL_UNIT))

    def __reduce__(self) -> tuple:
        counts = self.sums.real
        units = self.sums.imag / RESIDUAL_UNIT
        return self.of, (
            self.filled,
            _downcast_integers(counts),
            _downcast_integers(units),
        )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def _sum_block_residuals(
    block: _Packed, n_nodes: int, width: int, *row_arrays: np.ndarray
) -> _Residuals:
    """Sum residuals per node, bin and slot, given row indices, node indices and residual units.

    Each pair of numeric features shares one 2D histogram, which halves the additions per row.
    """
    rows, node_idx, units = row_arrays
    increments = units + (1 << UNIT_BITS)
    by_pair = np.zeros((N_NUMERIC // 2, n_nodes, N_BINS, N_BINS), np.int64)
    by_slot = np.zeros((n_nodes, width), np.int64)
    words = block.words.take(rows, axis=1)
    pair_offset = node_idx.astype(np.uint32) * N_BINS**2
    for pair_idx, cells in enumerate(by_pair):
        cell_idx = _unpack_bins(words, 2 * pair_idx, 2)
        cell_idx += pair_offset
        np.add.at(cells.reshape(-1), cell_idx.astype(np.intp), increments)
    combo_idx = (words[-1] >> MIX_BIT).astype(np.intp)
    slot_offset = node_idx * width
    for slots in block.mixes:
        np.add.at(
            by_slot.reshape(-1),
            slot_offset + take_wrapped(slots, combo_idx),
            increments,
        )
    # Slot 0 is the sentinel for a category that has no slot.
    by_slot[:, 0] = 0
    by_bin = np.concatenate([by_pair.sum(axis=2), by_pair.sum(axis=3)], axis=2)
    cells = np.hstack([*by_bin, by_slot]).ravel()
    indices = np.flatnonzero(cells > 0).astype(np.min_scalar_type(len(cells)))
    sums = take_wrapped(cells, indices)
    counts = (sums + (1 << (UNIT_BITS - 1))) >> UNIT_BITS
    return _Residuals.of(indices, counts, sums - (counts << UNIT_BITS))


def _compute_residual_histogram(
    trees: Sequence[Sapling],
    growth: GrowthSettings,
    rate: float,
    subsample: float,
    scored: Iterable[tuple[_Packed, np.ndarray]],
) -> list[_Residuals]:
    """Compute a partition's residual histogram for the smaller children in the last of ``trees``.

    The preceding trees have not been applied to the cached margins yet.
    """
    *pending_trees, tree = trees
    smaller_nodes = tree.newest + _smaller_child_nodes(tree)
    node_to_idx = np.zeros(len(tree.nodes), np.intp)
    node_to_idx[smaller_nodes] = np.arange(len(smaller_nodes))
    acc = []
    for block, margins in scored:
        features = growth.width, *block.asked(trees)
        row_nodes = tree.leaves(*features)
        is_sampled = _row_random_values(block.draws, growth, tree.number) < round(
            subsample * 2**DRAW_BITS
        )
        in_smaller_node = reduce(
            np.logical_or, (row_nodes == node for node in smaller_nodes.tolist())
        )
        rows = np.flatnonzero(is_sampled & in_smaller_node)
        current_margins = take_wrapped(margins, rows)
        for pending_tree in pending_trees:
            current_margins += take_wrapped(
                pending_tree.steps(rate),
                take_wrapped(pending_tree.leaves(*features), rows),
            )
        residuals = take_wrapped(block.labels, rows) - sigmoid(2 * current_margins)
        units = np.rint(residuals * ((4 if tree.number else 2) / RESIDUAL_UNIT)).astype(
            np.int64
        )
        node_idx = take_wrapped(node_to_idx, take_wrapped(row_nodes, rows))
        histogram = _sum_block_residuals(
            block, len(smaller_nodes), growth.width, rows, node_idx, units
        )
        acc = [_merge_histograms(*acc, histogram)]
    return acc


def _derive_sibling_histograms(
    tree: Sapling, smaller_sums: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return all frontier histograms, deriving each larger child as parent minus smaller child."""
    sums = np.repeat(parents - smaller_sums, 2, axis=0)
    sums[_smaller_child_nodes(tree)] = smaller_sums
    return sums


def _merge_histograms(*histograms: _Residuals) -> _Residuals:
    indices, sums = map(np.concatenate, zip(*histograms, strict=True))
    order = np.argsort(indices, kind="stable")
    starts = np.flatnonzero(np.diff(indices[order].astype(np.intp), prepend=-1))
    return _Residuals(indices[order[starts]], np.add.reduceat(sums[order], starts))


def grow_boosted(
    blocks: RDD, growth: GrowthSettings, n_trees: int, rate: float, subsample: float
) -> list[Sapling]:
    """Fit the first tree to -1/1 labels and each later one to the negative log-loss gradient.

    Rows are cached with their margins every few trees, so a pass applies only the trees since then.
    """
    scored = blocks.mapPartitions(_init_margins).persist(CACHE_STORAGE_LEVEL)
    trees, n_applied, cached_rdds = [], 0, [scored]
    cells_per_node = N_NUMERIC * N_BINS + growth.width
    try:
        for number in range(n_trees):
            if number - n_applied == TREES_PER_KEPT_MARGIN:
                scored = scored.map(
                    partial(_update_margins, trees[n_applied:], rate, growth.width)
                )
                cached_rdds.append(scored.persist(CACHE_STORAGE_LEVEL))
                n_applied = number
            tree, parent_sums = Sapling(number), None
            while tree.grows(growth):
                unapplied_trees = [*trees[n_applied:], tree]
                compute_histogram = partial(
                    _compute_residual_histogram,
                    unapplied_trees,
                    growth,
                    rate,
                    subsample,
                )
                histogram = summed(
                    scored.mapPartitions(compute_histogram), _merge_histograms
                )
                n_nodes = len(_smaller_child_nodes(tree))
                sums = _sum_to_dense_histogram(
                    [histogram], n_nodes * cells_per_node
                ).reshape(n_nodes, cells_per_node)
                if tree.depth:
                    sums = _derive_sibling_histograms(tree, sums, parent_sums)
                splitter = _LevelSplitter(tree.tips(), growth)
                new_nodes = splitter.split(splitter.arranged(sums))
                tree, parent_sums = (
                    tree.extended(new_nodes),
                    sums[np.flatnonzero(new_nodes["gain"])],
                )
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees
