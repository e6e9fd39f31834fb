import pytest
from pyspark.sql import functions as F

from panelcast.jobs.train import evaluate_saved_models
from panelcast.ml.learners import Boosting, Forest, Logistic
from panelcast.ml.store import ModelStore, inputs_hash, tuned_name
from panelcast.ml.trees import ForestModel
from panelcast.operators.splits import filter_holdout_rows, with_split
from panelcast.schema import PANEL_KEY
from tests.networks import make_station_network_df


@pytest.fixture(scope="module")
def rows(spark):
    daily_df = make_station_network_df(spark, n_stations=6, n_days=60)
    monthly_df = daily_df.withColumn(
        "date", F.expr("add_months(DATE '2020-01-01', dayofyear(date) - 1)")
    )
    return with_split(monthly_df.withColumn("year", F.year("date")))


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    learners = [Logistic(), Forest(trees=2, max_depth=3), Boosting(trees=2)]
    store.train({tuned_name(learner): learner for learner in learners}, rows)
    return store


def test_evaluation_scores_each_row_once(spark, rows, store, workspace, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)
    original_scorer = ForestModel.scorer

    def counting_scorer(forest):
        score = original_scorer(forest)
        return lambda numeric, slots: n_scored.add(numeric.shape[1]) or score(
            numeric, slots
        )

    monkeypatch.setattr(ForestModel, "scorer", counting_scorer)
    results = evaluate_saved_models(rows, workspace, store, grid_winners=True).collect()
    assert [(row.n_rows, row.changed_scores) for row in results] == [(72, 0)] * 6
    assert n_scored.value == 144


@pytest.mark.parametrize(
    "loaded, n_changed", [(Logistic(), 0), (Boosting(), 72)], ids=str
)
@pytest.mark.parametrize("today", ["as saved", "twice", "fewer", "revised"])
def test_all_saved_scores_are_compared_despite_duplicate_missing_or_revised_rows(
    rows, store, loaded, n_changed, today
):
    model = store.load(tuned_name(loaded))
    holdout_df = filter_holdout_rows(rows)
    current_df = {
        "as saved": holdout_df,
        "twice": holdout_df.union(holdout_df),
        "fewer": holdout_df.filter("month(date) > 1"),
        "revised": holdout_df.withColumn("rain_sum", F.col("rain_sum") + 1),
    }[today]
    scored_df = model.score(current_df).select(*PANEL_KEY, inputs_hash(), "prob")
    changes_df = store.changed_scores(tuned_name(Logistic()), model, scored_df).drop(
        "model"
    )
    assert dict(changes_df.collect()) == {"val": n_changed, "test": n_changed}
