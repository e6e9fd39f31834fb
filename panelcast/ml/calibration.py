"""Isotonic probability calibration and decision threshold selection for each model run."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.decisions import THRESHOLD_PERCENTS
from panelcast.session import cached, run_concurrently, union_all
from panelcast.sources.folders import OutputFolder

CALIBRATED_PROB = "calibrated_prob"
# Calibrated values are ratios of counts, so they often equal a threshold up to rounding error.
TOLERANCE = 1e-9


def _meets_threshold(threshold_pct: int) -> Column:
    return F.col(CALIBRATED_PROB) >= threshold_pct / 100 - TOLERANCE


def _is_run(model: str, stage: str) -> Column:
    return (F.col("model") == model) & (F.col("stage") == stage)


class RunCalibration(NamedTuple):
    """One run's decision threshold and monotonic map from probabilities to observed rain rates."""

    model: str
    stage: str
    threshold_pct: int
    curve: IsotonicRegressionModel


def _fit_run(rows: DataFrame, model: str, stage: str) -> RunCalibration:
    """Fit the calibration curve and select the decision threshold for one run.

    Rows are pre-aggregated by probability so that heavily tied values do not cause partition skew.
    """
    counts_df = (
        rows.filter(_is_run(model, stage))
        .groupBy("prob")
        .agg(
            F.avg("y_true").alias("label"),
            F.count("*").alias("n"),
            F.sum("y_true").alias("rain"),
        )
    )
    estimator = IsotonicRegression(
        featuresCol="prob", weightCol="n", predictionCol=CALIBRATED_PROB
    )
    with cached(counts_df):
        curve = estimator.fit(counts_df)
        f1_exprs = [
            F.array(
                2 * F.sum(F.when(_meets_threshold(pct), F.col("rain")).otherwise(0)),
                F.sum(
                    F.when(_meets_threshold(pct), F.col("n")).otherwise(0)
                    + F.col("rain")
                ),
            )
            for pct in THRESHOLD_PERCENTS
        ]
        f1_terms = curve.transform(counts_df).agg(*f1_exprs).first()
    f1_scores = [
        Fraction(numerator, denominator or 1) for numerator, denominator in f1_terms
    ]
    return RunCalibration(
        model, stage, THRESHOLD_PERCENTS[f1_scores.index(max(f1_scores))], curve
    )


@dataclass(frozen=True)
class Calibration:
    """Fitted calibrations for each model and stage present in the calibration data."""

    runs: list[RunCalibration]

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        """Fit on deduplicated, labelled predictions.

        For each run, select the threshold that maximizes F1, preferring the lowest on ties.
        """
        runs = sorted(rows.select("model", "stage").distinct().collect())
        return cls(
            run_concurrently(
                rows.sparkSession, [partial(_fit_run, rows, *run) for run in runs]
            )
        )

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add ``calibrated_prob``, ``threshold_pct`` and ``predicted`` (null for unfitted runs)."""
        uncalibrated_df = scored_df.selectExpr(
            "*",
            f"double(NULL) {CALIBRATED_PROB}",
            "int(NULL) threshold_pct",
            "int(NULL) predicted",
        )
        calibrated_dfs = []
        for model, stage, pct, curve in self.runs:
            decision_cols = {
                "threshold_pct": F.lit(pct),
                "predicted": _meets_threshold(pct).cast("int"),
            }
            calibrated_dfs.append(
                curve.transform(scored_df.filter(_is_run(model, stage))).withColumns(
                    decision_cols
                )
            )
            uncalibrated_df = uncalibrated_df.filter(~_is_run(model, stage))
        return union_all([uncalibrated_df, *calibrated_dfs])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the curves and thresholds for later predictions, replacing any previous version."""
        folder = OutputFolder(spark, path)
        version = folder.new_version()
        curve_paths = [
            folder.child(f"{version}/{index}") for index in range(len(self.runs))
        ]
        run_concurrently(
            spark,
            [
                partial(run.curve.save, curve_path)
                for run, curve_path in zip(self.runs, curve_paths)
            ],
        )
        folder.publish({"version": version, "runs": [run[:-1] for run in self.runs]})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a calibration written by :meth:`save`."""
        folder = OutputFolder(spark, path)
        manifest = folder.note()

        def load_curve(index: int) -> IsotonicRegressionModel:
            return IsotonicRegressionModel.load(
                folder.child(f"{manifest['version']}/{index}")
            )

        return cls(
            [
                RunCalibration(*run, load_curve(index))
                for index, run in enumerate(manifest["runs"])
            ]
        )
