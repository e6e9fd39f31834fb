import pickle

import numpy as np
import pytest

from panelcast.ml import growing
from panelcast.ml.blocks import N_NUMERIC, Block
from panelcast.ml.growing import GrowthSettings, Sapling
from panelcast.ml.trees import N_BINS, pack_feature_codes


def _random_block(n_rows, cardinalities):
    """Generate a block of random binned examples. Some have no one-hot slot set, as with a dropped level."""
    rng = np.random.default_rng(3)
    slot_ends = N_NUMERIC + np.cumsum(cardinalities)
    slots = rng.integers(
        slot_ends - cardinalities, slot_ends, (n_rows, len(cardinalities))
    ).T
    slots *= rng.random(slots.shape) < 0.9
    return Block(
        rng.integers(N_BINS, size=(N_NUMERIC, n_rows), dtype=np.uint8),
        slots.astype(np.uint16, order="C"),
        rng.integers(2, size=n_rows, dtype=np.int8),
        rng.integers(2**64, size=n_rows, dtype=np.uint64),
    )


def _root_residual_histogram(scored_blocks, cardinalities):
    settings = GrowthSettings(
        cardinalities, N_NUMERIC + sum(cardinalities), max_depth=4, min_leaf=1, seed=1
    )
    (histogram,) = growing._compute_residual_histogram(
        [Sapling(1)], settings, 0.1, 1.0, scored_blocks
    )
    return histogram


def test_residual_histogram_serializes_compactly_and_losslessly():
    cardinalities = [500, 9, 3]
    histogram = _root_residual_histogram(
        growing._init_margins([_random_block(2000, cardinalities)]), cardinalities
    )
    serialized = pickle.dumps(histogram)
    assert len(serialized) < 10 * len(histogram.filled)
    np.testing.assert_equal(pickle.loads(serialized), histogram)


@pytest.mark.parametrize("label, residual", [(0, -4), (1, 4)])
def test_extreme_residuals_sum_exactly_in_large_block(label, residual):
    n_rows, cardinalities = 2**20 + 1, [1, 1, 1]
    block = _random_block(1, cardinalities)._replace(labels=np.array([label], np.int8))
    blocks = growing._init_margins([block.take(np.zeros(n_rows, int))])
    _, sums = _root_residual_histogram(
        [(chunk, margins - 9 * residual) for chunk, margins in blocks], cardinalities
    )
    assert set(sums) == {n_rows * (1 + 1j * residual)}


@pytest.mark.parametrize(
    "n_stations, tried", [(2, 7), (2, 46), (20, 8), (900, 31), (900, 943)]
)
def test_histograms_from_node_assignments_match_brute_force_counts(n_stations, tried):
    settings = GrowthSettings(
        [n_stations, 9, 3], tried, max_depth=7, min_leaf=2, seed=5
    )
    block = _random_block(3000, settings.sizes)
    codes = pack_feature_codes(block.numeric, block.slots, settings.width)
    mixes = growing.Mixes.of(block)
    for tree_id, assignments in growing._assign_root_nodes(range(3), settings, block)[
        1
    ].items():
        tree = Sapling(tree_id)
        sample_counts = growing._bootstrap_counts(block, settings, tree_id)
        row_stats = sample_counts * (1 + 1j * block.labels)
        while tree.grows(settings):
            leaf_ids = tree.leaves(settings.width, block.numeric, block.slots)
            expected = np.zeros(
                (len(tree.nodes), N_NUMERIC * N_BINS + settings.width), complex
            )
            for column, bins in enumerate(block.numeric):
                np.add.at(expected[:, column * N_BINS :], (leaf_ids, bins), row_stats)
            for slots in block.slots:
                np.add.at(
                    expected[:, N_NUMERIC * N_BINS :],
                    (leaf_ids, slots),
                    row_stats * (slots > 0),
                )

            splitter = growing._LevelSplitter(tree.tips(), settings)
            histogram = np.zeros(splitter.n_cells, complex)
            splitter.add(
                histogram, block, mixes, assignments, 2 * sample_counts + block.labels
            )
            np.testing.assert_array_equal(
                histogram[:-1], splitter.arranged(expected[tree.newest :])[:-1]
            )
            depth = tree.depth
            tree = tree.extended(splitter.split(histogram))
            for splits in tree.forks_from(depth, settings.width):
                assignments = assignments.below(splits, codes)
        assert tree.depth > 2 and tree.nodes["count"][0] == sample_counts.sum()


def test_boosting_blocks_have_bounded_serialized_size_per_row():
    scored_blocks = list(growing._init_margins([_random_block(50_000, [20, 9, 3])]))
    assert len(pickle.dumps(scored_blocks)) < 42 * 50_000


def test_packed_rows_preserve_bins_and_slots_at_high_cardinality():
    cardinalities = [60_000, 9, 3]
    block = _random_block(2 * growing.BOOSTED_BLOCK_ROWS - 1, cardinalities)
    slot_counts = np.bincount(
        block.slots[block.slots > 0], minlength=N_NUMERIC + sum(cardinalities)
    )
    expected = np.concatenate([*map(np.bincount, block.numeric), slot_counts])
    histogram = _root_residual_histogram(growing._init_margins([block]), cardinalities)
    np.testing.assert_array_equal(
        growing._sum_to_dense_histogram([histogram], len(expected)).real, expected
    )
