"""L2-regularized logistic regression by Newton's method, with one pass over the data per step.

A row sets at most one station slot, so the station block of the Hessian is diagonal. Each task
aggregates one short row per station in its partition, and the size of the remaining linear system
depends only on the non-station features.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from panelcast.ml.blocks import N_NUMERIC, Block, Classifier, sigmoid, summed
from panelcast.session import create_local_dataframe

# Stop after a step whose expected decrease is at most this fraction of the objective.
TOLERANCE = 1e-9
_WEIGHT_COLUMNS = "slot int, weight double"


class _LossStats(NamedTuple):
    """The log loss, with its gradient and Hessian with respect to the shared weights.

    The shared weights cover all non-station features, with the intercept last. Each slot in
    ``stations`` has a row in ``by_station``: its Hessian entries, followed by its gradient.
    """

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    stations: np.ndarray
    by_station: np.ndarray


def _compute_margins(
    weights: np.ndarray, numeric: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Compute the log odds, summing in a fixed order so that results do not depend on batching."""
    categorical_sum = sum(np.where(slots > 0, weights[slots], 0))
    return (
        sum(map(np.multiply, weights[:N_NUMERIC], numeric))
        + categorical_sum
        + weights[-1]
    )


def _predict_probabilities(
    weights: np.ndarray, numeric: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    return sigmoid(_compute_margins(weights, numeric, slots))


def in_station_order(block: Block) -> Block:
    """Sort the block by station slot, as :func:`minimize` requires."""
    return block.take(np.argsort(block.slots[0], kind="stable"))


def _compute_block_stats(
    weights: np.ndarray, n_stations: int, block: Block
) -> _LossStats:
    shared_features = np.zeros((len(weights) - n_stations, len(block.labels)))
    shared_features[:N_NUMERIC], shared_features[-1] = block.numeric, 1
    for slots in block.slots[1:]:
        row_indices = np.flatnonzero(slots)
        shared_features[slots[row_indices] - n_stations, row_indices] = 1
    margins = _compute_margins(weights, block.numeric, block.slots)
    probs = sigmoid(margins)
    errors = probs - block.labels
    weighted_features = shared_features * (probs * (1 - probs))
    offsets = np.flatnonzero(np.diff(block.slots[0], prepend=-1))
    return _LossStats(
        (np.logaddexp(0, margins) - block.labels * margins).sum(),
        shared_features @ errors,
        weighted_features @ shared_features.T,
        block.slots[0, offsets],
        np.vstack(
            [
                np.add.reduceat(weighted_features, offsets, axis=1),
                np.add.reduceat(errors, offsets),
            ]
        ).T,
    )


def _merge_stats(*parts: _LossStats) -> _LossStats:
    losses, gradients, hessians, slots, _ = zip(*parts, strict=True)
    stations = np.unique(np.concatenate(slots))
    by_station = np.zeros((len(stations), len(gradients[0]) + 1))
    for part in parts:
        by_station[np.searchsorted(stations, part.stations)] += part.by_station
    return _LossStats(sum(losses), sum(gradients), sum(hessians), stations, by_station)


def _newton_step(
    stats: _LossStats, weights: np.ndarray, penalties: np.ndarray, n_stations: int
) -> tuple[np.ndarray, float]:
    """Return the step to subtract from the weights and the expected decrease in the objective."""
    shared_idx = np.r_[:N_NUMERIC, N_NUMERIC + n_stations : len(weights)]
    station_idx = stats.stations[stats.stations > 0]
    by_station = stats.by_station[stats.stations > 0]
    gradient = penalties * weights
    gradient[shared_idx] += stats.gradient
    gradient[station_idx] += by_station[:, -1]
    cross_terms = by_station[:, :-1]
    diagonal = cross_terms[:, -1] + penalties[station_idx]
    multipliers = cross_terms.T / diagonal
    schur_complement = (
        stats.hessian + np.diag(penalties[shared_idx]) - multipliers @ cross_terms
    )
    step = np.zeros_like(weights)
    step[shared_idx] = np.linalg.solve(
        schur_complement, gradient[shared_idx] - multipliers @ gradient[station_idx]
    )
    step[station_idx] = (
        gradient[station_idx] - cross_terms @ step[shared_idx]
    ) / diagonal
    return step, gradient @ step / 2


def minimize(
    blocks: RDD, n_features: int, n_stations: int, c: float, max_passes: int
) -> np.ndarray:
    """Minimize the regularized log loss and return one weight per slot, then the intercept.

    Backtracks by halving any step that increases the objective.
    """
    penalties = np.append(np.full(n_features, 1 / c), 0)
    best_weights = np.zeros(n_features + 1)
    step = np.zeros(n_features + 1)
    best_objective = np.inf
    for _ in range(max_passes):
        weights = best_weights - step
        stats = summed(
            blocks.map(partial(_compute_block_stats, weights, n_stations)), _merge_stats
        )
        objective = stats.loss + penalties @ weights**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        best_weights, best_objective = weights, objective
        step, expected_decrease = _newton_step(stats, weights, penalties, n_stations)
        if expected_decrease <= TOLERANCE * objective:
            return best_weights - step
    return best_weights


class LinearModel(Classifier):
    """A fitted logistic regression. ``weights`` has one entry per slot, then the intercept."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return partial(_predict_probabilities, self.weights)

    def save(self, spark: SparkSession, path: str) -> None:
        weights_df = create_local_dataframe(
            spark, enumerate(self.weights.tolist()), _WEIGHT_COLUMNS
        )
        weights_df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        weights_table = spark.read.schema(_WEIGHT_COLUMNS).parquet(path).toArrow()
        return cls(weights_table.sort_by("slot")["weight"].to_numpy())
