import gc
import pickle

import numpy as np
import pytest

from panelcast.ml import growing
from panelcast.ml.learners import Boosting, Forest, training_sets
from panelcast.ml.model import RainModel
from panelcast.ml.trees import N_BINS, bin_values
from panelcast.schema import PANEL_KEY, LABEL, NUMERIC_INPUTS
from tests.networks import make_station_network_df


@pytest.fixture(scope="module")
def rows(spark):
    return make_station_network_df(spark, n_stations=40, n_days=50)


@pytest.fixture(scope="module")
def data(rows):
    with training_sets(rows, [Forest()]) as datasets:
        yield datasets[Forest()]


@pytest.fixture(scope="module")
def dense(data, rows):
    encoded_rows = (
        data.preprocessing.with_vectors(rows)
        .orderBy(PANEL_KEY)
        .select("features", LABEL)
        .collect()
    )
    return np.array([x.toArray() for x, _ in encoded_rows]), np.array(
        [y for _, y in encoded_rows]
    )


def _predict_probs(model, rows):
    return [
        row.prob
        for row in model.score(rows)
        .select(*PANEL_KEY, "prob")
        .orderBy(PANEL_KEY)
        .collect()
    ]


def _brute_force_tree_predictions(split_masks, targets, depth):
    """Return each row's leaf mean, evaluating every candidate split at every node."""
    n_true = split_masks.sum(axis=0)
    centered_sums = (targets - targets.mean()) @ split_masks
    gains = centered_sums**2 / np.maximum(n_true * (len(targets) - n_true), 1)
    means = np.full(len(targets), targets.mean())
    if depth and gains.max() > 1e-12:
        best_mask = split_masks[:, gains.argmax()]
        for child_mask in (best_mask, ~best_mask):
            means[child_mask] = _brute_force_tree_predictions(
                split_masks[child_mask], targets[child_mask], depth - 1
            )
    return means


def test_boosting_matches_reference_on_dense_one_hot_vectors(data, rows, dense):
    model = RainModel.fit(Boosting(trees=8, max_depth=3, subsample=1.0), data)
    (x, y), (ensemble,) = dense, model.pipeline.stages
    numeric_masks = [
        x[:, [slot]] > thresholds
        for slot, thresholds in enumerate(ensemble.trees[0].cuts)
    ]
    split_masks = np.hstack([*numeric_masks, x[:, len(NUMERIC_INPUTS) :] > 0.5])
    signs = 2.0 * y - 1
    margins = _brute_force_tree_predictions(split_masks, signs, 3)
    for _ in range(7):
        margins += 0.1 * _brute_force_tree_predictions(
            split_masks, 4 * signs / (1 + np.exp(2 * signs * margins)), 3
        )
    np.testing.assert_allclose(
        _predict_probs(model, rows), 1 / (1 + np.exp(-2 * margins)), atol=1e-6
    )
    assert "location_Station 0005" in {
        row.feature for row in model.top_features(5).collect()
    }


def test_forest_respects_hyperparameters_and_round_trips_through_storage(
    spark, data, rows, dense, workspace
):
    model = RainModel.fit(Forest(trees=20, max_depth=6, min_leaf=9), data)
    (forest,) = model.pipeline.stages
    assert max(tree.depth for tree in forest.trees) == 6
    assert min(tree.nodes["count"].min() for tree in forest.trees) == 9
    bootstrap_sizes = [tree.nodes["count"][0] for tree in forest.trees]
    assert len(set(bootstrap_sizes)) > 10 and np.mean(bootstrap_sizes) == pytest.approx(
        data.n_rows, rel=0.02
    )
    used_features = {
        row.feature
        for row in model.top_features(forest.width).collect()
        if row.importance
    }
    assert used_features >= {
        *NUMERIC_INPUTS,
        "location_Station 0005",
        "weather_code_61",
    }

    model.write(workspace.root)
    expected = [
        np.mean([tree.predict(x) for tree in forest.trees]) for x in dense[0][::10]
    ]
    np.testing.assert_allclose(
        _predict_probs(RainModel.read(spark, workspace.root), rows)[::10], expected
    )


def test_shallow_forest_reuses_upper_levels_of_deeper_forest(
    spark, data, rows, monkeypatch
):
    shallow = Forest(trees=3, max_depth=2)
    deep = Forest(trees=3, max_depth=5)

    def fit_nodes(learner, dataset):
        return [tree.nodes.tolist() for tree in learner.fit(dataset).stages[0].trees]

    expected = {learner: fit_nodes(learner, data) for learner in (shallow, deep)}
    with training_sets(rows, [deep]) as datasets:
        assert fit_nodes(deep, datasets[deep]) == expected[deep]
        monkeypatch.setattr(spark.sparkContext, "broadcast", None)
        assert fit_nodes(shallow, datasets[deep]) == expected[shallow]


def test_boosting_aggregates_only_smaller_child_of_each_split(data, dense, monkeypatch):
    original_summed = growing.summed
    histogram_totals = []

    def spy_summed(*args):
        indices, sums = original_summed(*args)
        histogram_totals.append(sums.real.sum())
        return indices, sums

    monkeypatch.setattr(growing, "summed", spy_summed)
    (tree,) = Boosting(trees=1, max_depth=9, subsample=1.0).fit(data).stages[0].trees
    assert (
        len(histogram_totals) == 9
        and max(histogram_totals[1:]) < 0.55 * histogram_totals[0]
    )

    means = np.array([tree.predict(x) for x in dense[0]])
    signs = 2.0 * dense[1] - 1
    np.testing.assert_allclose(
        [signs[means == mean].mean() for mean in means], means, atol=1e-12
    )


def test_forest_pass_broadcasts_only_newest_levels(spark, data, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    trees = Forest(trees=4, max_depth=20, min_leaf=1).fit(data).stages[0].trees
    assert sum(broadcast_sizes) < 3 * sum(tree.nodes.nbytes for tree in trees)


def test_forest_is_independent_of_tree_batch_size(spark, data, rows, monkeypatch):
    learner = Forest(trees=5, max_depth=4)
    sc = spark.sparkContext
    expected = [tree.nodes.tolist() for tree in learner.fit(data).stages[0].trees]
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        growing, "PLACES_PER_CORE", 2 * data.n_rows // sc.defaultParallelism
    )
    with training_sets(rows, [learner]) as datasets:
        trees = learner.fit(datasets[learner]).stages[0].trees
    assert [tree.nodes.tolist() for tree in trees] == expected
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_serialized_forest_scorer_excludes_training_statistics(data):
    (forest,) = Forest(trees=4, max_depth=20, min_leaf=1).fit(data).stages
    payload_bytes = len(pickle.dumps(forest.scorer())) - len(
        pickle.dumps(forest.trees[0].cuts)
    )
    assert payload_bytes < 20 * sum(len(tree.nodes) for tree in forest.trees)


def test_grid_forests_are_trained_together_regardless_of_fit_order(
    spark, rows, monkeypatch
):
    shallow = Forest(trees=3, max_depth=2)
    deep = Forest(trees=3, max_depth=4)
    with training_sets(rows, [shallow, deep, Boosting()]) as datasets:
        assert {
            tree.depth for tree in shallow.fit(datasets[shallow]).stages[0].trees
        } == {2}
        monkeypatch.setattr(spark.sparkContext, "broadcast", None)
        assert {tree.depth for tree in deep.fit(datasets[deep]).stages[0].trees} == {4}


def test_cached_blocks_do_not_store_dense_station_vectors(data):
    blocks, _ = data.binned_blocks()
    assert (
        sum(len(pickle.dumps(block)) for block in blocks.collect()) < 60 * data.n_rows
    )


@pytest.mark.parametrize(
    "learner", [Forest(), Boosting()], ids=lambda learner: learner.kind
)
def test_tree_learners_have_no_sample_limit_by_default(learner):
    assert learner.sample_bound() == (None, None)


def test_aggregation_workers_exclude_modules_from_gc_scans(data):
    def is_numpy_gc_tracked(_):
        return any(obj is vars(np) for obj in gc.get_objects())

    blocks, _ = data.binned_blocks()
    assert not growing.summed(blocks.map(is_numpy_gc_tracked), max)


def test_bin_values_matches_searchsorted_without_calling_it(monkeypatch):
    values = np.array([-np.inf, -1, -0.0, 0.25, 0.5, 30, 31, np.inf, np.nan])
    bin_edges = [[], [0.5], list(range(N_BINS - 1))]
    expected = [np.searchsorted(edges, values).tolist() for edges in bin_edges]
    monkeypatch.setattr(np, "searchsorted", None)
    assert (
        bin_values(np.tile(values, (len(bin_edges), 1)), bin_edges).tolist() == expected
    )


@pytest.mark.parametrize("min_leaf", [3, 8, 40])
def test_forest_with_larger_min_leaf_reuses_unchanged_levels(
    data, rows, monkeypatch, min_leaf
):
    fine, coarse = (
        Forest(trees=30, max_depth=6, min_leaf=size) for size in (2, min_leaf)
    )
    expected = [tree.nodes.tolist() for tree in coarse.fit(data).stages[0].trees]
    original_grow_together = growing._grow_together
    reused_levels = {}

    def spy_grow_together(blocks, settings, trees, tree_ids):
        reused_levels[settings.min_leaf] = sum(tree.depth for tree in trees)
        original_grow_together(blocks, settings, trees, tree_ids)

    monkeypatch.setattr(growing, "_grow_together", spy_grow_together)
    with training_sets(rows, [coarse, fine]) as datasets:
        trees = coarse.fit(datasets[coarse]).stages[0].trees
    assert [tree.nodes.tolist() for tree in trees] == expected
    assert reused_levels[min_leaf] > coarse.trees
