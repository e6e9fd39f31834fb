"""Check calibration, drift and backtests against NumPy reference implementations."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from panelcast.jobs.calibrate import CURVES_TABLE
from panelcast.ml.calibration import Calibration
from panelcast.plans import evaluation, features, live_sql
from panelcast.plans.common_sql import FEATURE_MATRIX
from panelcast.schema import CATEGORICAL_INPUTS, LABEL, MODEL_INPUTS
from tests import awkward, brute_force
from tests.support import (
    index_by_key,
    make_table_df,
    pairwise_auc,
    make_panel_row,
    run_sql,
    make_scored_rows,
    write_tables,
)


def _fit_isotonic(probs, labels):
    """Fit an isotonic regression with PAVA and return the distinct probabilities and their fitted values."""
    label_stats = labels.groupby(probs).agg(["sum", "size"])
    blocks = []
    for total, size in label_stats.to_numpy():
        blocks.append(np.array([total, size, 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks[-2:] = [blocks[-2] + blocks[-1]]
    return label_stats.index, [
        total / size for total, size, width in blocks for _ in range(int(width))
    ]


def test_calibration_matches_reference_isotonic_regression(
    spark, awkward_tables, spread_out
):
    calibrated_pdf = evaluation.calibrate_forecasts(spark, awkward_tables).toPandas()
    valid_scores_sql = "SELECT DISTINCT * FROM scored_days WHERE prob BETWEEN 0 AND 1"
    assert len(calibrated_pdf) == len(run_sql(valid_scores_sql, awkward_tables))
    for _, run_pdf in calibrated_pdf.groupby(["model", "stage"]):
        val_pdf = run_pdf[(run_pdf["split"] == "val") & run_pdf["y_true"].isin([0, 1])]
        expected = np.interp(
            run_pdf["prob"], *_fit_isotonic(val_pdf["prob"], val_pdf["y_true"])
        )
        np.testing.assert_allclose(run_pdf["calibrated_prob"], expected, atol=1e-9)

        def f1_score(threshold_pct):
            predicted = val_pdf["calibrated_prob"] >= threshold_pct / 100 - 1e-9
            return (
                2
                * val_pdf["y_true"][predicted].sum()
                / (predicted.sum() + val_pdf["y_true"].sum())
            )

        best_threshold = max(range(10, 91, 5), key=f1_score)
        assert set(run_pdf["threshold_pct"]) == {best_threshold}
        assert (run_pdf["predicted"] == (expected >= best_threshold / 100 - 1e-9)).all()


def test_saved_calibration_applies_to_new_predictions(spark, tmp_path, workspace):
    logged_rows = make_scored_rows([(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4)])
    unfitted_rows = make_scored_rows([(1, 0.5)], model="forest", split="test")
    data_dir = write_tables(tmp_path, scored_days=logged_rows + unfitted_rows)
    evaluation.calibrate_forecasts(spark, data_dir, workspace.root)
    new_df = make_table_df(
        spark,
        "scored_days",
        make_scored_rows([(None, 0.0), (None, 0.25)]) + unfitted_rows,
    )
    calibrated_df = (
        Calibration.load(spark, workspace.path(CURVES_TABLE))
        .apply(new_df)
        .orderBy("prob")
    )
    assert [row[-3:] for row in calibrated_df.collect()] == [
        (0.0, 10, 0),
        (0.5, 10, 1),
        (None,) * 3,
    ]
    effect = index_by_key(workspace.table("calibration/effect").read(), "model")[
        "logistic"
    ]
    assert list(effect.values())[3:] == pytest.approx([0.275, 0.0, 2, 0.125, 0.8, 0])


def _expected_drift_stats(baseline, values, feature):
    non_null = [value for value in values if value is not None]
    if feature in CATEGORICAL_INPUTS:
        levels = set(baseline)
        bins = [value if value in levels else None for value in non_null]
        n_outside, base_bins = bins.count(None), baseline
    else:
        non_null, baseline = (
            [round(Decimal(repr(v)), 6) for v in vs] for vs in (non_null, baseline)
        )
        baseline.sort()
        edges = [
            baseline[math.ceil(k * len(baseline) / 10) - 1]
            for k in range(1, 10)
            if baseline
        ]
        bins, base_bins = (
            [sum(e < v for e in edges) for v in vs] for vs in (non_null, baseline)
        )
        n_outside = sum(
            not (baseline and baseline[0] <= v <= baseline[-1]) for v in non_null
        )
    counts = Counter(bins)
    base_counts = Counter(base_bins)
    psi = None
    if counts and base_counts:
        p, b = (
            np.maximum([c[n] / c.total() for n in counts + base_counts], 1e-4)
            for c in (counts, base_counts)
        )
        psi = ((p - b) * np.log(p / b)).sum()
    return [len(baseline), len(non_null), len(values) - len(non_null), n_outside, psi]


@pytest.mark.parametrize("first_year", [0, 2023], ids=["with training rows", "without"])
def test_drift_report_matches_reference_decile_binning(
    spark, tmp_path, spread_out, first_year
):
    tables = awkward.generate_tables()
    tables["daily_weather"] = [
        r for r in tables["daily_weather"] if r["date"].year >= first_year
    ]
    data_dir = write_tables(tmp_path, **tables)
    matrix_rows = run_sql(FEATURE_MATRIX, data_dir)
    train_rows = [
        row for row in matrix_rows if row["year"] <= 2022 and None not in row.values()
    ]
    rows_by_period = {
        "val": [row for row in matrix_rows if row["year"] == 2023],
        "test": [row for row in matrix_rows if row["year"] == 2024],
        "live": run_sql(live_sql.LIVE_FEATURE_ROWS, data_dir),
    }

    report = index_by_key(
        features.input_drift_report(spark, data_dir), "period", "feature"
    )
    assert len(report) == 3 * len(MODEL_INPUTS)
    for (period, feature), row in report.items():
        months = {record["date"].month for record in rows_by_period[period]}
        baseline = [
            record[feature] for record in train_rows if record["month"] in months
        ]
        expected = _expected_drift_stats(
            baseline, [record[feature] for record in rows_by_period[period]], feature
        )
        assert list(row.values())[2:] == pytest.approx(expected, abs=1e-9), (
            period,
            feature,
        )


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Build a three-region panel with no rain in the first year and one station that only starts in 2023."""
    rng, rows = np.random.default_rng(0), []
    start_years = {
        ("Alder", "North"): 2021,
        ("Birch", "north"): 2022,
        ("Cedar", "South"): 2023,
    }
    for (location, region), first_year in start_years.items():
        for year in range(first_year, 2025):
            is_wet = rng.random(91) * (year > 2021) > 0.6
            rows += [
                make_panel_row(
                    location,
                    dt.date(year, 1, 1) + dt.timedelta(days=n),
                    region=region,
                    rain_sum=float(is_wet[n] * rng.integers(1, 9)),
                    relative_humidity_2m_mean=60
                    + 10 * is_wet[n + 1]
                    + rng.normal(0, 8),
                )
                for n in range(90)
            ]
    data_dir = write_tables(tmp_path_factory.mktemp("network"), daily_weather=rows)
    return data_dir, brute_force.load_complete_matrix(data_dir)


def _expected_auc_and_brier(train_pdf, eval_pdf):
    weights = brute_force.fit_logistic_weights(
        brute_force.build_design_matrix(train_pdf, train_pdf), train_pdf[LABEL]
    )
    probs = brute_force.predict_proba(
        brute_force.build_design_matrix(train_pdf, eval_pdf), weights
    ).to_numpy()
    return [
        pairwise_auc(eval_pdf[LABEL].to_numpy(), probs),
        ((probs - eval_pdf[LABEL]) ** 2).mean(),
    ]
