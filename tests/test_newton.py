from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from panelcast.ml.learners import LOGISTIC_GRID, Logistic, training_sets
from panelcast.ml.model import RainModel
from panelcast.schema import LABEL
from panelcast.session import get_shared_folder
from tests.networks import make_station_network_df


@pytest.fixture(scope="module")
def rows(spark):
    return make_station_network_df(spark, n_stations=150, n_days=40)


def test_solver_converges_in_few_iterations_with_many_stations(rows):
    learners = [
        Logistic(c=candidate.c, max_iterations=12) for candidate in LOGISTIC_GRID
    ]
    with training_sets(rows, learners) as datasets:
        models = [RainModel.fit(learner, datasets[learner]) for learner in learners]
    encoded_rows = (
        models[0].preprocessing.with_vectors(rows).select("features", LABEL).collect()
    )
    x = np.array([x.toArray() for x, _ in encoded_rows])
    y = np.array([y for _, y in encoded_rows])
    for model in models:
        weights, intercept = Logistic.coefficients(model.pipeline)
        residuals = 1 / (1 + np.exp(-x @ weights - intercept)) - y
        gradient = [*(residuals @ x + weights / model.learner.c), residuals.sum()]
        np.testing.assert_allclose(gradient, 0, atol=1e-5)


def test_fit_does_not_write_training_data_to_disk(spark, rows):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    with training_sets(rows, [Logistic()]) as datasets:
        RainModel.fit(Logistic(), datasets[Logistic()])
        bytes_written = sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - existing_files
        )
    assert bytes_written < 20 * rows.count()
    assert not datasets[Logistic()].exact_blocks().is_cached
