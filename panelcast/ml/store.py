"""A file-based model store that saves each model with its holdout inputs and scores."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.ml.learners import SERVING_LEARNERS, Learner, training_sets
from panelcast.ml.model import RainModel, in_scoring_tasks
from panelcast.operators.keys import compute_fingerprint
from panelcast.operators.scores import filter_valid_prob
from panelcast.operators.splits import (
    filter_holdout_rows,
    require_ordered_splits,
    filter_train_rows,
)
from panelcast.schema import PANEL_KEY, MODEL_INPUTS
from panelcast.session import run_concurrently, create_local_dataframe
from panelcast.sources.folders import OutputFolder

log = logging.getLogger(__name__)

PRODUCTION = "production"
SCORE_TOLERANCE = 1e-12
FILE_FORMAT = 2
INPUTS_HASH = "inputs_hash"
_SCORE_COLUMNS = "location string, date date, split string, y_true int, prob double"

ModelRowsLoader = Callable[[], DataFrame]


def tuned_name(learner: Learner) -> str:
    """Return the name under which a tuning run saves its best model of this kind."""
    return f"tuned-{learner.kind}"


def inputs_hash() -> Column:
    """Hash the model inputs, to detect whether they have changed for a station-day."""
    return F.xxhash64(*MODEL_INPUTS).alias(INPUTS_HASH)


class ModelStore:
    """Stores models by name. A model and its scores are published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a model with this name is published in the supported file format."""
        return (self._folder(name).published() or {}).get("format") == FILE_FORMAT

    def load(self, name: str) -> RainModel:
        """Load a model and its preprocessing entirely from storage."""
        return RainModel.read(self.spark, f"{self._current(name)}/model")

    def scores(self, name: str) -> DataFrame:
        """Read the validation and test predictions recorded when the model was saved."""
        return self.spark.read.schema(_SCORE_COLUMNS).parquet(
            f"{self._current(name)}/scores"
        )

    def prediction_log(self, name: str, stage: str) -> DataFrame:
        """Return :meth:`scores` with added ``model`` (the model kind) and ``stage`` columns."""
        kind = self._folder(name).note()["kind"]
        return self.scores(name).withColumns(
            {"model": F.lit(kind), "stage": F.lit(stage)}
        )

    def changed_scores(
        self, name: str, model: RainModel, scored_df: DataFrame | None = None
    ) -> DataFrame:
        """Count the saved rows that ``model`` now scores differently, per model kind and split.

        ``scored_df`` may hold station-days just scored by ``model``, with their :func:`inputs_hash`
        and ``prob``. If it covers all saved inputs, its scores are reused instead of recomputed.
        """
        saved_df = self.spark.read.parquet(f"{self._current(name)}/scores")
        is_unchanged = F.abs(F.col("prob_now") - F.col("prob")) <= SCORE_TOLERANCE
        n_changed = (F.count("*") - F.count_if(is_unchanged)).alias("changed_scores")
        group_cols = F.lit(model.learner.kind).alias("model"), "split"
        if scored_df is not None:
            join_keys = [*PANEL_KEY, INPUTS_HASH]
            current_df = scored_df.groupBy(join_keys).agg(
                F.max("prob").alias("prob_now")
            )
            joined_df = saved_df.select(
                *PANEL_KEY, inputs_hash(), "split", "prob"
            ).join(current_df, join_keys, "left")
            counts = (
                joined_df.groupBy(*group_cols)
                .agg(n_changed, F.count_if(F.isnull("prob_now")))
                .collect()
            )
            if not any(n_unscored for *_, n_unscored in counts):
                schema = "model string, split string, changed_scores bigint"
                return create_local_dataframe(
                    self.spark, [row[:-1] for row in counts], schema
                )
        return (
            model.score(in_scoring_tasks(saved_df), "prob_now")
            .groupBy(*group_cols)
            .agg(n_changed)
        )

    def save(self, name: str, model: RainModel, holdout_df: DataFrame) -> None:
        """Save a model, publishing it only if every holdout row gets exactly one valid probability."""
        folder = self._folder(name)
        version = folder.new_version()
        scores_path = folder.child(f"{version}/scores")
        input_cols = [column for column in MODEL_INPUTS if column not in PANEL_KEY]
        *_, expected_fingerprint = run_concurrently(
            self.spark,
            [
                lambda: model.write(folder.child(f"{version}/model")),
                lambda: model.predictions(holdout_df, input_cols).write.parquet(
                    scores_path
                ),
                lambda: compute_fingerprint(holdout_df, PANEL_KEY),
            ],
        )
        written_df = self.spark.read.schema(_SCORE_COLUMNS).parquet(scores_path)
        if (
            compute_fingerprint(filter_valid_prob(written_df), PANEL_KEY)
            != expected_fingerprint
        ):
            raise DataError(
                f"{name} did not give every held-out row one probability from 0 to 1"
            )
        folder.publish(
            {"version": version, "kind": model.learner.kind, "format": FILE_FORMAT}
        )

    def train(
        self, learners: Mapping[str, Learner], df: DataFrame
    ) -> dict[str, RainModel]:
        """Fit the learners concurrently on the train split of ``df`` and save the models by name."""
        require_ordered_splits(df)
        with training_sets(filter_train_rows(df), learners.values()) as datasets:

            def fit_and_save(name: str) -> RainModel:
                model = RainModel.fit(learners[name], datasets[learners[name]])
                self.save(name, model, filter_holdout_rows(df))
                return model

            models = run_concurrently(
                self.spark, [partial(fit_and_save, name) for name in learners]
            )
        return dict(zip(learners, models, strict=True))

    def ensure(
        self, learners: Iterable[Learner], load_rows: ModelRowsLoader
    ) -> list[str]:
        """Return the model names for ``learners``, training any missing models first."""
        requested = {learner.name: learner for learner in learners}
        missing = {
            name: learner for name, learner in requested.items() if not self.has(name)
        }
        if missing:
            self.train(missing, load_rows())
        return list(requested)

    def one_of_each_kind(
        self, load_rows: ModelRowsLoader, use_tuned: bool = False
    ) -> list[str]:
        """Return the names of the three serving models, or of the latest tuned ones if ``use_tuned``."""
        if use_tuned:
            return [tuned_name(learner) for learner in SERVING_LEARNERS.values()]
        return self.ensure(SERVING_LEARNERS.values(), load_rows)

    def serving(self, model: str, load_rows: ModelRowsLoader) -> RainModel:
        """Load the requested model, regardless of which other models are in the store.

        A model kind resolves to its serving hyperparameters and is trained first if missing.
        ``production`` and ``tuned-<kind>`` resolve to models saved by a tuning run.
        """
        choices = [
            *SERVING_LEARNERS,
            PRODUCTION,
            *map(tuned_name, SERVING_LEARNERS.values()),
        ]
        if model not in choices:
            raise ValueError(f"the model must be one of {choices}, not {model!r}")
        (name,) = (
            self.ensure([SERVING_LEARNERS[model]], load_rows)
            if model in SERVING_LEARNERS
            else [model]
        )
        loaded_model = self.load(name)
        log.info(
            "serving %s: %s (%s)",
            model,
            loaded_model.learner.kind,
            loaded_model.learner.describe(),
        )
        return loaded_model

    def _folder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def _current(self, name: str) -> str:
        folder = self._folder(name)
        return folder.child(folder.note()["version"])
