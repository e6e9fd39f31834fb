"""A fitted classifier bundled with its preprocessing, for scoring raw inputs."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.ml.blocks import PROBABILITY
from panelcast.ml.learners import (
    LEARNERS_BY_KIND,
    MIN_ROWS_PER_TASK,
    Learner,
    Logistic,
    TrainingSet,
)
from panelcast.ml.preprocessing import SLOTS, Preprocessing
from panelcast.operators.features import all_not_null
from panelcast.schema import PANEL_KEY, LABEL, MODEL_INPUTS, NUMERIC_INPUTS
from panelcast.session import run_concurrently, create_local_dataframe, union_all
from panelcast.sources.folders import OutputFolder
from panelcast.sources.shipping import ship_package


@dataclass(frozen=True)
class RainModel:
    """Predicts the probability of next-day rain from the 35 model inputs."""

    learner: Learner
    preprocessing: Preprocessing
    pipeline: PipelineModel
    fit_seconds: float

    @classmethod
    def fit(cls, learner: Learner, training_set: TrainingSet) -> Self:
        """Fit ``learner`` and record the training time."""
        start_time = time.perf_counter()
        pipeline = learner.fit(training_set)
        return cls(
            learner,
            training_set.preprocessing,
            pipeline,
            time.perf_counter() - start_time,
        )

    def score(self, rows: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add the rain probability, or null if any input is null.

        Rows with stations or codes not seen in training are still scored.
        """
        return score_with_models(rows, {output_col: self})

    def score_encoded(
        self, encoded_df: DataFrame, output_col: str = "prob"
    ) -> DataFrame:
        """Add the rain probability to rows already encoded by this model's preprocessing."""
        prob = F.least(F.col(PROBABILITY), F.lit(1.0))
        return self.pipeline.transform(encoded_df).select(
            *encoded_df.columns, prob.alias(output_col)
        )

    def predictions(self, rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Score labelled rows and return the prediction log columns, followed by ``extra_cols``."""
        scored_df = self.score(in_scoring_tasks(rows))
        return scored_df.select(
            *PANEL_KEY, "split", F.col(LABEL).alias("y_true"), "prob", *extra_cols
        )

    def distinct_stations(self, stations_df: DataFrame) -> DataFrame:
        """Deduplicate stations that score identically for any weather inputs.

        Returns one station per group, with the group size in ``n_alike``. Stations with a null
        name or coordinate cannot be scored and are dropped.
        """
        classifier = self.pipeline.stages[-1]
        scaling_exprs = self.preprocessing.scaling.expressions()
        coordinate_cols = ["latitude", "longitude"]
        station_cols = ["location", *coordinate_cols]
        slots_df = self.preprocessing.levels.table.filter(F.col("column") == "location")
        group_keys = [classifier.seen_of_level(F.col("slot"))] + [
            classifier.seen_of_value(
                NUMERIC_INPUTS.index(name), F.expr(scaling_exprs[name])
            )
            for name in coordinate_cols
        ]
        return (
            stations_df.filter(all_not_null(station_cols))
            .join(
                slots_df.select(F.col("level").alias("location"), "slot"),
                "location",
                "left",
            )
            .select(
                F.struct(*group_keys).alias("seen"),
                F.struct(*station_cols).alias("place"),
            )
            .groupBy("seen")
            .agg(F.min("place").alias("place"), F.count("*").alias("n_alike"))
            .select("place.*", "n_alike")
        )

    def coefficients(self) -> DataFrame:
        """Return a logistic model's signed ``coefficient`` per ``feature``, including the intercept."""
        weights, intercept = Logistic.coefficients(self.pipeline)
        weights_df = self._by_feature(weights, "coefficient")
        intercept_df = create_local_dataframe(
            self._spark, [("intercept", intercept)], weights_df.schema.toDDL()
        )
        return weights_df.unionByName(intercept_df)

    def top_features(self, top_n: int) -> DataFrame:
        """Return the ``top_n`` encoded features by ``importance``, breaking ties by name."""
        sort_order = [F.desc("importance"), F.asc("feature")]
        importances_df = self._by_feature(
            self.learner.importances(self.pipeline), "importance"
        )
        return (
            importances_df.orderBy(sort_order)
            .limit(top_n)
            .select(
                F.lit(self.learner.kind).alias("model"),
                F.row_number().over(Window.orderBy(sort_order)).alias("rank_no"),
                "feature",
                "importance",
            )
        )

    def write(self, path: str) -> None:
        """Write the model and its preprocessing to a new folder."""
        folder = OutputFolder(self._spark, path)
        writes = [
            partial(
                self.pipeline.stages[-1].save, self._spark, folder.child("classifier")
            ),
            partial(self.preprocessing.save, folder.child("preprocessing")),
        ]
        run_concurrently(self._spark, writes)
        folder.publish(
            {
                "kind": self.learner.kind,
                "settings": asdict(self.learner),
                "fit_seconds": self.fit_seconds,
            }
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by :meth:`write`."""
        folder = OutputFolder(spark, path)
        metadata = folder.note()
        learner = LEARNERS_BY_KIND[metadata["kind"]](**metadata["settings"])
        return cls(
            learner=learner,
            preprocessing=Preprocessing.load(spark, folder.child("preprocessing")),
            pipeline=learner.load(spark, folder.child("classifier")),
            fit_seconds=metadata["fit_seconds"],
        )

    @property
    def _spark(self) -> SparkSession:
        return self.preprocessing.levels.table.sparkSession

    def _by_feature(self, values: np.ndarray, value_col: str) -> DataFrame:
        values_df = create_local_dataframe(
            self._spark, enumerate(values.tolist()), f"slot int, {value_col} double"
        )
        return (
            self.preprocessing.levels.slot_names().join(values_df, "slot").drop("slot")
        )


def score_with_models(rows: DataFrame, models: Mapping[str, RainModel]) -> DataFrame:
    """Add a rain probability column per model, named by its key; null if any input is null.

    Each model applies its own preprocessing. All category lookups are joined before any scoring,
    so each task needs only one Python worker and sends the rows to it once.
    """
    ship_package(rows.sparkSession)
    encoded_df, prob_cols = rows, []
    for index, (output_col, model) in enumerate(models.items()):
        slots_col = f"{SLOTS}_{index}"
        encoded_df = model.preprocessing.with_slots(encoded_df, slots_col)
        prob = model.pipeline.stages[-1].probability(
            model.preprocessing.standardized(), slots_col
        )
        prob_cols.append(
            F.when(all_not_null(MODEL_INPUTS), F.least(prob, F.lit(1.0))).alias(
                output_col
            )
        )
    return encoded_df.select(*rows.columns, *prob_cols)


def in_scoring_tasks(rows: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each task deserializes its own copy of a possibly large model."""
    return rows.coalesce(max(1, math.ceil(rows.count() / MIN_ROWS_PER_TASK)))


def top_features(models: Sequence[RainModel], top_n: int = 20) -> DataFrame:
    """Union the ``top_n`` most important features of each model into one DataFrame."""
    return union_all(model.top_features(top_n) for model in models)
