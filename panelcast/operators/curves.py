"""Exact, tie-aware ROC and precision-recall curves and the areas under them.

Scores are first aggregated to one row per run and distinct probability, which limits skew from
ties. Each run's distinct scores are then split into range buckets, so no task sorts a whole run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.ratios import safe_divide
from panelcast.operators.ordering import (
    RANGE_COLUMN,
    with_running_totals,
    fit_range_bucketizer,
)
from panelcast.operators.scores import get_evaluable_rows, filter_known_outcome
from panelcast.schema import RUN_KEY
from panelcast.session import truncate_lineage


def _class_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col("y_true") == 1).alias("n_rain"),
        F.count_if(F.col("y_true") == 0).alias("n_dry"),
    ]


def _count_classes_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    bucketizer = fit_range_bucketizer(filter_known_outcome(scored), "prob")
    return bucketizer.transform(
        get_evaluable_rows(scored)
        .groupBy(*group_cols, "prob")
        .agg(*_class_count_aggs())
    )


def _preceding_dry_count(partition_cols: Sequence[str], order_col: str) -> Column:
    """Sum ``n_dry`` over the preceding rows, as a double because pair counts overflow 64 bits."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.zeroifnull(F.sum("n_dry").over(preceding_window)).cast("double")


def _pair_fraction(pair_count_col: str) -> Column:
    return F.try_divide(
        F.sum(pair_count_col), F.sum("n_rain").cast("double") * F.sum("n_dry")
    )


def compute_roc_auc(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY, **extra_sums: Column
) -> DataFrame:
    """Compute ``n_rain``, ``n_dry`` and the exact ``roc_auc`` (null for a single class) per group.

    The AUC is the fraction of concordant (rain, dry) pairs, with ties counting as half. Pairs are
    counted without being materialized: first within each range bucket, then across buckets.
    ``extra_sums`` are expressions of ``prob``, ``n_rain`` and ``n_dry`` to sum in the same pass.
    """
    sum_cols = ["n_rain", "n_dry", *extra_sums]
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    pairs_within_range = F.col("n_rain") * (
        _preceding_dry_count([*group_cols, RANGE_COLUMN], "prob") + F.col("n_dry") / 2
    )
    pairs_across_ranges = F.col("n_rain") * _preceding_dry_count(
        group_cols, RANGE_COLUMN
    )
    return (
        _count_classes_by_score(scored, group_cols)
        .withColumns({"won": pairs_within_range, **extra_sums})
        .groupBy(*group_cols, RANGE_COLUMN)
        .agg(*sum_aggs, F.sum("won").alias("won"))
        .withColumn("won", F.col("won") + pairs_across_ranges)
        .groupBy(*group_cols)
        .agg(*sum_aggs, _pair_fraction("won").alias("roc_auc"))
    )


def compute_approx_roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = RUN_KEY,
    tolerance: float = 0.002,
    n_bins: int = 4096,
) -> DataFrame:
    """Compute ``approx_auc`` per group, within ``tolerance`` of the ROC AUC, by binning the scores.

    Binning avoids sorting the scores. Only pairs in the same bin of unequal scores can be
    miscounted, each by a half, which bounds the error. Groups whose scores are so concentrated
    that the bound exceeds ``tolerance`` fall back to the exact AUC.
    """
    bins = (
        get_evaluable_rows(scored)
        .groupBy(*group_cols, F.floor(F.col("prob") * n_bins).alias("bin"))
        .agg(*_class_count_aggs(), (F.min("prob") < F.max("prob")).alias("mixed"))
    )
    half_bin_pairs = F.col("n_rain") * (F.col("n_dry") / 2)
    pair_counts = {
        "won": F.col("n_rain") * _preceding_dry_count(group_cols, "bin")
        + half_bin_pairs,
        "unsure": F.when(F.col("mixed"), half_bin_pairs).otherwise(0.0),
    }
    estimates = truncate_lineage(
        bins.withColumns(pair_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rain").alias("n_rain"),
            F.sum("n_dry").alias("n_dry"),
            _pair_fraction("won").alias("approx_auc"),
            (F.zeroifnull(_pair_fraction("unsure")) <= tolerance).alias("close_enough"),
        )
    )
    within_tolerance = estimates.filter("close_enough").drop("close_enough")
    fallback_groups = estimates.filter("NOT close_enough")
    if fallback_groups.isEmpty():
        return within_tolerance
    exact_auc = compute_roc_auc(
        scored.join(fallback_groups, list(group_cols), "left_semi"), group_cols
    )
    return within_tolerance.unionByName(
        exact_auc.withColumnRenamed("roc_auc", "approx_auc")
    )


def _compute_threshold_counts(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` with each distinct score as threshold, highest first."""
    counts = _count_classes_by_score(scored, group_cols).withColumn("one", F.lit(1))
    cumulative = with_running_totals(
        counts, group_cols, ["prob"], ["one", "n_rain", "n_dry"], descending=True
    )
    return cumulative.withColumnsRenamed(
        {"running_one": "point_no", "running_n_rain": "tp", "running_n_dry": "fp"}
    )


def _compute_curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the threshold counts plus an initial point 0 with no positive predictions."""
    threshold_flags = F.when(F.col("point_no") == 1, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    is_threshold = F.col("is_threshold")
    counts = {
        name: F.when(is_threshold, F.col(name)).otherwise(0)
        for name in ("point_no", "tp", "fp")
    }
    return (
        _compute_threshold_counts(scored, group_cols)
        .withColumn("is_threshold", F.explode(threshold_flags))
        .withColumns({"threshold": F.when(is_threshold, F.col("prob")), **counts})
    )


def compute_roc_curves(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return all points of each group's ROC curve."""
    return _compute_curve_points(scored, group_cols).select(
        *group_cols,
        "point_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "total_n_rain").alias("tpr"),
        F.try_divide("fp", "total_n_dry").alias("fpr"),
    )


def compute_precision_recall_curves(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return all points of each group's precision-recall curve."""
    predicted_positives = F.col("tp") + F.col("fp")
    return _compute_curve_points(scored, group_cols).select(
        *group_cols,
        "point_no",
        "threshold",
        predicted_positives.alias("n_flagged"),
        F.coalesce(F.try_divide("tp", predicted_positives), F.lit(1.0)).alias(
            "precision"
        ),
        safe_divide("tp", "total_n_rain").alias("recall"),
    )


def compute_probability_metrics(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute the Brier score, average precision and ``no_skill`` baseline precision per group."""
    n_rows = F.sum(F.col("n_rain") + F.col("n_dry"))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    average_precision = safe_divide(F.sum(precision * F.col("n_rain")), F.sum("n_rain"))
    return (
        _compute_threshold_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum(sum_squared_error()) / n_rows).alias("brier"),
            average_precision.alias("average_precision"),
            (F.sum("n_rain") / n_rows).alias("no_skill"),
        )
    )


def sum_squared_error() -> Column:
    """Return the total squared error of the ``n_rain`` and ``n_dry`` rows that share ``prob``."""
    return (
        F.col("n_rain") * (1 - F.col("prob")) ** 2 + F.col("n_dry") * F.col("prob") ** 2
    )
