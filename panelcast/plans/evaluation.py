"""Queries that evaluate the predictions logged by earlier model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.decisions import DEFAULT_THRESHOLD, decision_columns
from panelcast.jobs.calibrate import recalibrate
from panelcast.operators import curves, metrics, mistakes, scores
from panelcast.schema import PANEL_KEY
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_days")


def _read_tuned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).filter(F.col("stage") == "tuned")


def score_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's predictions for missing, duplicate and invalid values."""
    return scores.audit_score_log(_log(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per run."""
    return metrics.run_metrics(_log(spark, data_dir)).drop("n_rain", "brier")


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.002 without sorting its scores."""
    return curves.compute_approx_roc_auc(_log(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each run's ROC curve."""
    return curves.compute_roc_curves(_log(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each run's precision-recall curve."""
    return curves.compute_precision_recall_curves(_log(spark, data_dir))


def probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score, average precision and no-skill baseline per run."""
    return curves.compute_probability_metrics(_log(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed rain rate in ten bins per run."""
    return metrics.calibration(_log(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and metrics at every candidate threshold."""
    return metrics.sweep_thresholds(_log(spark, data_dir))


def stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's tuned metrics with its baseline metrics."""
    return metrics.compare_stages(metrics.run_metrics(_log(spark, data_dir)))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned models and select the one with the highest validation ROC AUC."""
    return metrics.decision_table(
        metrics.run_metrics(_read_tuned_scores(spark, data_dir))
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the best tuned model's validation predictions as TP, FP, TN or FN."""
    return mistakes.typed_predictions(
        metrics.best_validation_run(_log(spark, data_dir))
    )


def errors_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's false positives and false negatives by station."""
    return mistakes.by_station(_log(spark, data_dir))


def errors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's false positives and false negatives by calendar month."""
    return mistakes.by_month(_log(spark, data_dir))


def errors_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's errors by season, as percentages of all days and of rainy days."""
    return mistakes.by_season(_log(spark, data_dir))


def advisory_tiers(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Derive a predicted class, margin and advisory tier from each valid logged probability."""
    predictions = scores.filter_valid_prob(_log(spark, data_dir)).select(
        "model", "stage", *PANEL_KEY, "prob"
    )
    return predictions.distinct().withColumns(decision_columns(threshold))


def model_consensus(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize agreement between the tuned models for each station day."""
    return scores.compute_consensus(_read_tuned_scores(spark, data_dir), threshold)


def calibrate_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each run's calibration and threshold on val, then apply both to all its rows."""
    return recalibrate(_log(spark, data_dir), Workspace(spark, output_dir))
