"""NumPy reference implementations for testing the Spark feature encoding and logistic regression."""

import numpy as np
import pandas as pd

from panelcast.plans.common_sql import IS_COMPLETE, FEATURE_MATRIX
from panelcast.schema import CATEGORICAL_INPUTS, PANEL_KEY, NUMERIC_INPUTS
from tests.support import run_sql


def load_complete_matrix(data_dir):
    """Load null-free feature rows for all three splits, sorted and indexed by date and station."""
    sql = f"SELECT * FROM ({FEATURE_MATRIX}) WHERE {IS_COMPLETE} AND year <= 2024 ORDER BY date, location"
    return pd.DataFrame(run_sql(sql, data_dir)).set_index(PANEL_KEY, drop=False)


def build_design_matrix(train_df, df):
    """Standardize and one-hot encode ``df`` based on ``train_df``, appending an intercept column."""
    scale = (
        train_df[NUMERIC_INPUTS]
        .std(ddof=0)
        .where(train_df[NUMERIC_INPUTS].nunique() > 1, 1.0)
    )
    columns = dict(
        ((df[NUMERIC_INPUTS] - train_df[NUMERIC_INPUTS].mean()) / scale).items()
    )
    for name in CATEGORICAL_INPUTS:
        for level in sorted(set(train_df[name]))[1:]:
            columns[f"{name}_{level}"] = (df[name] == level).astype(float)
    return pd.DataFrame({**columns, "intercept": 1.0})


def predict_proba(x, weights):
    return 1 / (1 + np.exp(-x @ weights))


def logistic_loss(x, y, weights, c=1.0):
    margins = x @ weights
    return (
        c * (np.logaddexp(0, margins) - y * margins).sum()
        + (weights[:-1] ** 2).sum() / 2
    )


def fit_logistic_weights(x, y, c=1.0):
    x, y = np.asarray(x), np.asarray(y)
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(30):
        p = predict_proba(x, weights)
        hessian = c * (x.T * (p * (1 - p))) @ x + penalty
        weights -= np.linalg.solve(hessian, c * x.T @ (p - y) + penalty @ weights)
    return weights
