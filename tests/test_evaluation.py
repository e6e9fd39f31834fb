import numpy as np
import pytest

from panelcast.functions.decisions import decision_columns
from panelcast.operators import curves
from panelcast.plans import evaluation, evaluation_sql
from panelcast.schema import RUN_KEY
from tests.support import (
    index_by_key,
    make_table_df,
    pairwise_auc,
    run_sql,
    make_scored_rows,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def _make_prediction_log(spark, pairs, **run_fields):
    return make_table_df(spark, "scored_days", make_scored_rows(pairs, **run_fields))


def test_exact_and_approx_roc_auc_match_pairwise_auc(spark):
    rng = np.random.default_rng(3)
    uniform_probs = rng.random(900)
    labels = (rng.random(900) < uniform_probs).astype(int)
    scores_by_model = {
        "spread": uniform_probs,
        "tied": np.where(uniform_probs < 0.4, 0.0, uniform_probs.round(1)),
        "crowded": 0.5 + uniform_probs * 1e-9,
    }
    rows = [
        row
        for model, probs in scores_by_model.items()
        for row in make_scored_rows(
            zip(labels.tolist(), probs.tolist(), strict=True), model=model
        )
    ]
    predictions_df = make_table_df(spark, "scored_days", rows * 2)
    exact_by_model = index_by_key(curves.compute_roc_auc(predictions_df), "model")
    approx_by_model = index_by_key(
        curves.compute_approx_roc_auc(predictions_df), "model"
    )
    for model, probs in scores_by_model.items():
        expected_auc = pairwise_auc(labels, probs)
        assert exact_by_model[model]["roc_auc"] == pytest.approx(
            expected_auc, abs=1e-12
        )
        assert approx_by_model[model]["approx_auc"] == pytest.approx(
            expected_auc, abs=0.002
        )
        assert approx_by_model[model]["n_rain"] == labels.sum()


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_approx_roc_auc_is_within_tolerance_of_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = index_by_key(evaluation.approx_roc_area(spark, data_dir), *RUN_KEY)
    exact_metrics = run_sql(evaluation_sql.METRICS_TABLE, data_dir)
    assert len(estimates) == len(exact_metrics)
    for run in exact_metrics:
        estimate = estimates[tuple(run[name] for name in RUN_KEY)]
        assert estimate["approx_auc"] == pytest.approx(run["roc_auc"], abs=0.002)
        assert estimate["n_dry"] == run["fp"] + run["tn"]


def test_average_precision_groups_tied_scores(spark):
    row = curves.compute_probability_metrics(
        _make_prediction_log(spark, [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.0)])
    ).first()
    assert (row.average_precision, row.brier) == pytest.approx((1 / 2 + 1 / 3, 0.125))


def test_threshold_affects_prediction_but_not_advisory_tier(spark):
    predictions_df = _make_prediction_log(
        spark, [(0, prob) for prob in (None, 0.39, 0.4, 0.7, 0.75)]
    )
    rows = predictions_df.withColumns(decision_columns(0.75)).orderBy("date").collect()
    assert [row.predicted for row in rows] == [None, 0, 0, 0, 1]
    assert [row.advisory for row in rows] == [None, "low", "moderate", "high", "high"]
    assert rows[3].margin_points == pytest.approx(-5)
    with pytest.raises(ValueError, match="from 0.1 to 0.9"):
        decision_columns(0.95)
