"""Recalibrate logged predictions on the validation year and record the effect on metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.decisions import predicted
from panelcast.functions.ratios import safe_divide
from panelcast.ml.calibration import CALIBRATED_PROB, Calibration
from panelcast.operators.scores import filter_known_outcome, filter_valid_prob
from panelcast.schema import RUN_KEY
from panelcast.session import cached
from panelcast.sources.workspace import Workspace

CURVES_TABLE = "calibration/curves"


def _quality_metrics(prob_col: str, y_pred: Column, suffix: str) -> list[Column]:
    y_true = F.col("y_true")
    return [
        F.avg((F.col(prob_col) - y_true) ** 2).alias(f"brier_{suffix}"),
        safe_divide(2 * F.sum(y_pred * y_true), F.sum(y_pred + y_true)).alias(
            f"f1_{suffix}"
        ),
        F.sum((1 - y_pred) * y_true).alias(f"missed_rain_days_{suffix}"),
    ]


def recalibrate(scored_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit each run's calibration on the val split, apply it to all valid predictions and save both.

    Writes the before and after Brier score, F1 and missed rain days to ``calibration/effect``.
    """
    with cached(filter_valid_prob(scored_df).distinct()) as valid_df:
        calibration = Calibration.fit(
            filter_known_outcome(valid_df).filter(F.col("split") == "val")
        )
        calibration.save(workspace.spark, workspace.path(CURVES_TABLE))
        calibrated_df = workspace.table("calibration/predictions").replace(
            calibration.apply(valid_df)
        )
    metrics_before = _quality_metrics("prob", predicted(), "before")
    metrics_after = _quality_metrics(CALIBRATED_PROB, F.col("predicted"), "after")
    effect_df = (
        filter_known_outcome(calibrated_df)
        .groupBy(RUN_KEY)
        .agg(*metrics_before, *metrics_after)
    )
    workspace.table("calibration/effect").replace(effect_df)
    return calibrated_df
