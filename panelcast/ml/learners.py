"""The three classifiers. A learner holds a model's hyperparameters and fits the model.

Fitting returns the same kind of Spark ML pipeline regardless of data size. The pipeline writes a
``probability`` column with the probability of rain.
"""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from typing import ClassVar, Self

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.ml.blocks import (
    CACHE_STORAGE_LEVEL,
    Block,
    to_block_rdd,
    rebalance_blocks,
)
from panelcast.ml.growing import (
    GrowthSettings,
    Sapling,
    compute_bin_cuts,
    grow_boosted,
    grow_forest,
)
from panelcast.ml.newton import LinearModel, in_station_order, minimize
from panelcast.ml.preprocessing import NUMERIC, SLOTS, Preprocessing
from panelcast.ml.trees import (
    BoostedModel,
    Cuts,
    Ensemble,
    ForestModel,
    Tree,
    bin_values,
)
from panelcast.schema import CATEGORICAL_INPUTS, PANEL_KEY, LABEL, MODEL_INPUTS
from panelcast.session import run_concurrently

# Training makes many passes, so each task needs enough rows to offset its scheduling overhead.
# Partitions target the minimum size until every core has one, then grow up to the maximum.
MIN_ROWS_PER_TASK = 16_000
MAX_ROWS_PER_TASK = 1_500_000
MIN_TASKS = 2

CACHED_ROWS_PER_CORE = 750_000
MAX_FITS_AT_ONCE = 8


def _choose_num_tasks(spark: SparkSession, n_rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(MIN_TASKS, min(math.ceil(n_rows / MIN_ROWS_PER_TASK), cores))


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many training sets of ``n_rows`` to cache at once; a large one uses all cores."""
    row_budget = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(MAX_FITS_AT_ONCE, row_budget // max(1, n_rows)))


class TrainingSet:
    """Encoded training rows, shared by all ``learners`` that fit on them."""

    def __init__(self, preprocessing: Preprocessing, examples: DataFrame, n_rows: int):
        self.preprocessing = preprocessing
        self.examples = examples
        self.n_rows = n_rows
        self.learners: list[Learner] = []
        self._exact = self._binned = self._cuts = None
        self._lock, self._forests = threading.Lock(), {}

    @classmethod
    def of(cls, train: DataFrame) -> Self:
        """Fit the preprocessing on ``train``, a stored table or a checkpoint, and encode it.

        Learners sample rows by key hash rather than by partition or input order, so seeded
        learners are reproducible, even after executor loss.
        """
        counts_df = train.agg(F.count("*"), F.count_if(F.col(LABEL) == 1))
        jobs = [counts_df.first, lambda: Preprocessing.fit(train)]
        (n_rows, n_rain), preprocessing = run_concurrently(train.sparkSession, jobs)
        if not 0 < n_rain < n_rows:
            raise DataError(
                f"training needs rainy and dry days; {n_rain} of {n_rows} are rainy"
            )
        input_df = train.select("date", LABEL, *MODEL_INPUTS)
        parallelism = _choose_num_tasks(train.sparkSession, n_rows)
        if 2 * input_df.rdd.getNumPartitions() <= parallelism:
            input_df = input_df.repartition(parallelism, *PANEL_KEY)
        input_df = input_df.coalesce(max(parallelism, n_rows // MIN_ROWS_PER_TASK))
        label = F.col(LABEL).cast("tinyint").alias("label")
        row_hash = F.xxhash64(*PANEL_KEY).alias("draw")
        examples = preprocessing.with_arrays(input_df).select(
            NUMERIC, SLOTS, label, row_hash
        )
        return cls(preprocessing, examples, n_rows)

    def exact_blocks(self) -> RDD:
        """Return blocks of standardized, unbinned examples, cached without a shuffle."""
        with self._lock:
            if self._exact is None:
                self._exact = to_block_rdd(self.examples, in_station_order).persist(
                    CACHE_STORAGE_LEVEL
                )
            return self._exact

    def binned_blocks(self) -> tuple[RDD, Cuts]:
        """Return cached blocks of binned examples (one byte per numeric feature) and the cuts."""
        with self._lock:
            if self._binned is None:
                cuts = self._cuts = compute_bin_cuts(self.examples, self.n_rows)
                slot_dtype = np.min_scalar_type(self.preprocessing.levels.width)

                def bin_block(block: Block) -> Block:
                    bins = bin_values(block.numeric, cuts)
                    return block._replace(
                        numeric=bins, slots=block.slots.astype(slot_dtype)
                    )

                parallelism = _choose_num_tasks(self.examples.sparkSession, self.n_rows)
                n_tasks = parallelism * math.ceil(
                    self.n_rows / (parallelism * MAX_ROWS_PER_TASK)
                )
                blocks = to_block_rdd(self.examples, bin_block)
                self._binned = rebalance_blocks(blocks, n_tasks).persist(
                    CACHE_STORAGE_LEVEL
                )
            return self._binned, self._cuts

    @contextmanager
    def saplings(self, forest: "Forest") -> Iterator[list[Sapling]]:
        """Lock and yield the trees shared by forests that differ only in ``max_depth``."""
        default_entry = threading.Lock(), [
            Sapling(number) for number in range(forest.trees)
        ]
        with self._lock:
            forest_lock, trees = self._forests.setdefault(
                replace(forest, max_depth=0), default_entry
            )
        with forest_lock:
            yield trees

    def release(self) -> None:
        """Unpersist the cached examples and clear the shared trees."""
        self._forests.clear()
        for blocks in (self._exact, self._binned):
            if blocks is not None:
                blocks.unpersist()


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for a classifier's hyperparameters and training logic."""

    kind: ClassVar[str]

    @abstractmethod
    def fit(self, data: TrainingSet) -> PipelineModel:
        """Fit on all examples."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> PipelineModel:
        """Load a saved model that was fitted with these hyperparameters."""

    @abstractmethod
    def importances(self, model: PipelineModel) -> np.ndarray:
        """Return the feature importance of each slot."""

    def sample_bound(self) -> tuple[int | None, int | None] | None:
        """Return the maximum number of training rows and stations, if limited."""
        return None

    def describe(self) -> str:
        """Format the hyperparameters as ``name=value`` pairs."""
        return ", ".join(f"{name}={value}" for name, value in asdict(self).items())

    @property
    def name(self) -> str:
        """A deterministic directory name derived from the hyperparameters."""
        return "-".join([self.kind, *map(str, asdict(self).values())])


@dataclass(frozen=True)
class Logistic(Learner):
    """L2-regularized logistic regression, fitted with Newton's method.

    Minimizes ``c`` times the summed log loss plus half the squared weights; the intercept is not
    penalized. Lag and window features are nearly collinear, as are a station's slot and its
    coordinates; unlike gradient methods, Newton's method still converges in few passes.
    """

    kind: ClassVar[str] = "logistic"

    c: float = 1.0
    max_iterations: int = 1000

    def fit(self, data: TrainingSet) -> PipelineModel:
        levels = data.preprocessing.levels
        shape = levels.width, levels.sizes["location"]
        weights = minimize(data.exact_blocks(), *shape, self.c, self.max_iterations)
        return PipelineModel([LinearModel(weights)])

    def load(self, spark: SparkSession, path: str) -> PipelineModel:
        return PipelineModel([LinearModel.load(spark, path)])

    @staticmethod
    def coefficients(model: PipelineModel) -> tuple[np.ndarray, float]:
        """Return the signed weight of each slot, and the intercept."""
        weights = model.stages[-1].weights
        return weights[:-1], float(weights[-1])

    def importances(self, model: PipelineModel) -> np.ndarray:
        """Return the absolute weight of each slot."""
        return np.abs(self.coefficients(model)[0])


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Base class for tree ensembles, whose cost per row does not grow with the number of stations.

    Training uses every row by default. For a quick experiment, callers may cap the rows or the
    stations. Above a cap, the trees train on a hash-based sample, with scaling and category levels
    fitted on that sample; every row is still scored.
    """

    ensemble: ClassVar[type[Ensemble]]

    max_training_rows: int | None = None
    max_training_stations: int | None = None

    def sample_bound(self) -> tuple[int | None, int | None]:
        return self.max_training_rows, self.max_training_stations

    def load(self, spark: SparkSession, path: str) -> PipelineModel:
        return PipelineModel([self.ensemble.load(spark, path, asdict(self))])

    def importances(self, model: PipelineModel) -> np.ndarray:
        """Return each slot's share of the impurity reduction."""
        return model.stages[-1].importances()

    def _pipeline(
        self, trained_trees: Iterable[Sapling], cuts: Cuts, width: int
    ) -> PipelineModel:
        trees = [Tree(tree.nodes, tree.depth, cuts) for tree in trained_trees]
        return PipelineModel([self.ensemble(trees, width, asdict(self))])


def _slot_counts(data: TrainingSet) -> tuple[list[int], int]:
    levels = data.preprocessing.levels
    return [levels.sizes[name] for name in CATEGORICAL_INPUTS], levels.width


@dataclass(frozen=True)
class Forest(TreeLearner):
    """A random forest on bootstrap samples that considers sqrt(n_features) features per node."""

    kind: ClassVar[str] = "forest"
    ensemble: ClassVar[type[Ensemble]] = ForestModel

    trees: int = 100
    max_depth: int = 15
    min_leaf: int = 5
    seed: int = 42

    def fit(self, data: TrainingSet) -> PipelineModel:
        (_, cuts), (_, width) = data.binned_blocks(), _slot_counts(data)
        trained_trees = self._grown(data)
        return self._pipeline(
            [tree.down_to(self.max_depth) for tree in trained_trees], cuts, width
        )

    def _grown(self, data: TrainingSet) -> list[Sapling]:
        """Train the trees, warm-starting from a forest with smaller ``min_leaf`` if available."""
        (blocks, _), (sizes, width) = data.binned_blocks(), _slot_counts(data)
        max_features = math.ceil(math.sqrt(width))
        growth = GrowthSettings(
            sizes, max_features, self._deepest(data.learners), self.min_leaf, self.seed
        )
        base_forest = self._next_finer(data.learners)
        with data.saplings(self) as trees:
            if base_forest and not any(tree.newest for tree in trees):
                trees[:] = [
                    tree.unaffected_by(self.min_leaf)
                    for tree in base_forest._grown(data)
                ]
            return grow_forest(blocks, data.n_rows, growth, trees)

    def _next_finer(self, learners: Iterable[Learner]) -> "Forest | None":
        """Return the forest with the same sampling and the next smaller ``min_leaf``, if any."""
        by_min_leaf = {
            other.min_leaf: other
            for other in learners
            if isinstance(other, Forest)
            and other.min_leaf < self.min_leaf
            and self == replace(other, max_depth=self.max_depth, min_leaf=self.min_leaf)
        }
        return by_min_leaf[max(by_min_leaf)] if by_min_leaf else None

    def _deepest(self, learners: Iterable[Learner]) -> int:
        """Return the largest ``max_depth`` among the forests that share these trees.

        Training to that depth up front avoids resuming, which would reassign every row to a node.
        """
        forests = [other for other in (self, *learners) if isinstance(other, Forest)]
        return max(
            f.max_depth for f in forests if f == replace(self, max_depth=f.max_depth)
        )


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Gradient-boosted trees with log loss, each fitted on a subsample of the rows."""

    kind: ClassVar[str] = "boosting"
    ensemble: ClassVar[type[Ensemble]] = BoostedModel

    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = 42

    def fit(self, data: TrainingSet) -> PipelineModel:
        (blocks, cuts), (sizes, width) = data.binned_blocks(), _slot_counts(data)
        growth = GrowthSettings(
            sizes, width, self.max_depth, min_leaf=1, seed=self.seed
        )
        trained_trees = grow_boosted(
            blocks, growth, self.trees, self.learning_rate, self.subsample
        )
        return self._pipeline(trained_trees, cuts, width)


def bounded_sample(
    train: DataFrame, max_rows: int | None, max_stations: int | None
) -> DataFrame:
    """Sample stations, then rows, by lowest hash; return ``train`` itself if within the limits."""
    for key, limit in ((["location"], max_stations), (PANEL_KEY, max_rows)):
        hashes_df = train.select(F.xxhash64(*key).alias("turn"))
        hashes_df = hashes_df if key == PANEL_KEY else hashes_df.distinct()
        if limit is not None and hashes_df.count() > limit:
            (max_hash,) = (
                hashes_df.orderBy("turn").limit(limit).agg(F.max("turn")).first()
            )
            train = train.filter(F.xxhash64(*key) <= max_hash)
    return train


@contextmanager
def training_sets(
    train: DataFrame, learners: Iterable[Learner]
) -> Iterator[dict[Learner, TrainingSet]]:
    """Yield each learner's training set, cached until exit; shared samples are encoded once."""
    bounds = {learner: learner.sample_bound() for learner in learners}
    samples = {
        bound: bounded_sample(train, *bound) for bound in set(bounds.values()) if bound
    }
    with ExitStack() as stack:
        sets_by_df, sets_by_learner = {}, {}
        for learner, bound in bounds.items():
            df = samples.get(bound, train)
            if df not in sets_by_df:
                sets_by_df[df] = TrainingSet.of(df)
                stack.callback(sets_by_df[df].release)
            sets_by_learner[learner] = sets_by_df[df]
            sets_by_learner[learner].learners.append(learner)
        yield sets_by_learner


LEARNERS_BY_KIND = {learner.kind: learner for learner in (Logistic, Forest, Boosting)}

BASELINES = [Logistic(), Forest(), Boosting()]

# Hyperparameters used to serve forecasts, by model kind.
SERVING_LEARNERS = {
    spec.kind: spec
    for spec in (Logistic(), Forest(max_depth=20, min_leaf=8), Boosting())
}
DEFAULT_MODEL = Boosting.kind

# Hyperparameter grids for tuning. Ties go to the earlier entry.
LOGISTIC_GRID = [Logistic(c=c) for c in (0.1, 1.0, 10.0)]
FOREST_GRID = [
    Forest(max_depth=depth, min_leaf=leaf) for depth in (12, 20) for leaf in (3, 8)
]
