import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.ml import preprocessing
from panelcast.ml.learners import Boosting, Forest, Logistic, TrainingSet, training_sets
from panelcast.ml.model import RainModel
from panelcast.ml.preprocessing import Preprocessing, Scaling
from panelcast.operators.features import compute_feature_matrix
from panelcast.operators.splits import (
    build_fold_column,
    get_model_rows,
    filter_train_rows,
    with_folds,
)
from panelcast.schema import PANEL_KEY, LABEL
from panelcast.session import truncate_lineage
from panelcast.sources.tables import read_table
from tests import brute_force


@pytest.fixture(scope="module")
def rows(spark, awkward_tables):
    panel_df = read_table(spark, awkward_tables, "daily_weather")
    return truncate_lineage(get_model_rows(compute_feature_matrix(panel_df)))


@pytest.fixture(scope="module")
def data(rows):
    with training_sets(filter_train_rows(rows), [Logistic()]) as datasets:
        yield datasets[Logistic()]


@pytest.fixture(scope="module")
def table(awkward_tables):
    return brute_force.load_complete_matrix(awkward_tables)


def _predict_probs(model, rows):
    return [row.prob for row in model.score(rows).orderBy("date", "location").collect()]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("broadcast_levels", [preprocessing.BROADCAST_LEVELS, 0])
def test_saved_preprocessing_matches_reference_encoding(
    spark, rows, table, workspace, monkeypatch, broadcast_levels
):
    monkeypatch.setattr(preprocessing, "BROADCAST_LEVELS", broadcast_levels)
    Preprocessing.fit(filter_train_rows(rows)).save(workspace.root)
    loaded = Preprocessing.load(spark, workspace.root)
    expected = brute_force.build_design_matrix(
        table[table["year"] <= 2022], table
    ).drop(columns="intercept")
    encoded_df = loaded.with_vectors(rows).orderBy("date", "location")
    vectors = [
        row[0] for row in encoded_df.select(vector_to_array("features")).collect()
    ]
    np.testing.assert_allclose(vectors, expected, atol=1e-9)
    slot_names = loaded.levels.slot_names().orderBy("slot").collect()
    assert [row.feature for row in slot_names] == list(expected.columns)


def test_empty_training_data_yields_no_scaling_or_encoding(rows):
    empty_df = rows.filter("false")
    assert Scaling.fit(empty_df).apply(rows).agg(F.count("rain_sum")).first()[0] == 0
    assert Preprocessing.fit(empty_df).levels.width == 32
    with pytest.raises(DataError, match="rainy and dry days"):
        TrainingSet.of(empty_df)


@pytest.mark.parametrize("c", [0.1, 1.0, 10.0])
def test_logistic_solver_converges_to_minimum_loss(data, rows, table, c):
    model = RainModel.fit(Logistic(c=c), data)

    train_pdf = table[table["year"] <= 2022]
    x = brute_force.build_design_matrix(train_pdf, train_pdf)
    y = train_pdf[LABEL]
    ref_weights = brute_force.fit_logistic_weights(x, y, c)
    coefficients = dict(model.coefficients().collect())
    weights = np.array([coefficients.pop(name) for name in x.columns])
    assert not coefficients
    assert (
        brute_force.logistic_loss(x, y, weights, c)
        <= brute_force.logistic_loss(x, y, ref_weights, c) * 1.00001
    )
    expected = brute_force.predict_proba(
        brute_force.build_design_matrix(train_pdf, table), weights
    )
    np.testing.assert_allclose(_predict_probs(model, rows), expected, atol=1e-9)


def test_forest_averages_distinct_trees_trained_across_partitions(data, rows):
    model = RainModel.fit(Forest(trees=7, max_depth=3), data)
    (forest,) = model.pipeline.stages
    assert data.examples.select(F.spark_partition_id()).distinct().count() > 1
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 7

    first_row_df = rows.orderBy("date", "location").limit(1)
    vector = data.preprocessing.with_vectors(first_row_df).first().features
    tree_probs = [tree.predictProbability(vector)[1] for tree in forest.trees]
    assert _predict_probs(model, first_row_df) == pytest.approx([np.mean(tree_probs)])
    assert model.learner.importances(model.pipeline).sum() == pytest.approx(1)


def test_tree_learners_respect_sample_limits_and_score_all_rows(data, rows):
    bounded = Boosting(trees=2, max_training_rows=60, max_training_stations=2)
    with training_sets(
        filter_train_rows(rows).repartition(3), [bounded, Forest(), Logistic()]
    ) as datasets:
        assert datasets[Forest()] is datasets[Logistic()]
        assert (datasets[bounded].n_rows, datasets[Forest()].n_rows) == (
            60,
            data.n_rows,
        )
        assert datasets[bounded].preprocessing.levels.sizes["location"] <= 1
        probs = _predict_probs(RainModel.fit(bounded, datasets[bounded]), rows)
    assert len(probs) == rows.count() and None not in probs
    with training_sets(filter_train_rows(rows), [bounded]) as rerun_datasets:
        np.testing.assert_allclose(
            _predict_probs(RainModel.fit(bounded, rerun_datasets[bounded]), rows), probs
        )


def test_fold_column_matches_rank_based_folds(rows):
    ranked_df = with_folds(filter_train_rows(rows))
    assert ranked_df.filter(
        F.col("fold") != build_fold_column(filter_train_rows(rows))
    ).isEmpty()


@pytest.mark.parametrize(
    "learner", [Forest(trees=3, max_depth=3), Boosting(trees=3)], ids=str
)
def test_model_is_independent_of_row_order_and_holdout_labels(data, rows, learner):
    relabelled_df = rows.withColumn(
        LABEL, F.when(F.col("split") == "train", F.col(LABEL)).otherwise(0)
    )
    shuffled_data = TrainingSet.of(
        filter_train_rows(relabelled_df.repartition(5, F.xxhash64(*PANEL_KEY)))
    )
    base_model = RainModel.fit(learner, data)
    shuffled_model = RainModel.fit(learner, shuffled_data)
    np.testing.assert_allclose(
        _predict_probs(base_model, rows),
        _predict_probs(shuffled_model, rows),
        atol=1e-9,
    )


def test_null_feature_yields_null_probability(data, rows):
    model = RainModel.fit(Boosting(trees=1), data)
    for name, dtype in (("weather_code", "bigint"), ("latitude", "double")):
        assert set(
            _predict_probs(model, rows.withColumn(name, F.lit(None).cast(dtype)))
        ) == {None}


@pytest.mark.parametrize("learner", [Logistic(), Forest(trees=2, max_depth=2)], ids=str)
def test_scoring_works_after_session_uses_observation(data, rows, learner):
    observation = Observation()
    rows.observe(observation, F.count("*").alias("n")).collect()
    probs = _predict_probs(RainModel.fit(learner, data), rows)
    assert len(probs) == observation.get["n"] and None not in probs
