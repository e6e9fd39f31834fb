"""Filters, data quality checks and model consensus for logged predictions.

A score log has the columns ``model``, ``stage``, ``split``, ``location``, ``date``, ``y_true``
and ``prob``. A *run* is one combination of model, stage and split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.decisions import DEFAULT_THRESHOLD
from panelcast.schema import PANEL_KEY, RUN_KEY


def filter_valid_prob(scores_df: DataFrame) -> DataFrame:
    """Keep rows whose ``prob`` is in [0, 1]. Does not deduplicate."""
    return scores_df.filter(F.col("prob").between(0.0, 1.0))


def filter_known_outcome(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and a known label. Does not deduplicate."""
    return filter_valid_prob(scores_df).filter(F.col("y_true").isin(0, 1))


def get_evaluable_rows(scores_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows that metrics are computed on."""
    return filter_known_outcome(scores_df).distinct()


def audit_score_log(scores_df: DataFrame) -> DataFrame:
    """Count duplicates, null or invalid values, and missing station days per run.

    A station day is missing if another run on the same split scored it and this run did not.
    """
    row_counts = scores_df.groupBy(*RUN_KEY, *PANEL_KEY, "y_true", "prob").agg(
        F.count("*").alias("copies")
    )
    run_stats = row_counts.groupBy(RUN_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(F.isnull("prob")).alias("n_null_prob"),
        F.count_if(~F.col("prob").between(0.0, 1.0)).alias("n_bad_prob"),
        F.count_if(F.isnull("y_true")).alias("n_unknown_label"),
        F.count_if(~F.col("y_true").isin(0, 1)).alias("n_bad_label"),
    )
    # A run scores each station day once, so the difference in counts gives its missing days.
    days_per_split = (
        scores_df.select("split", *PANEL_KEY).distinct().groupBy("split").count()
    )
    violation_cols = [
        "n_repeats",
        "n_null_prob",
        "n_bad_prob",
        "n_bad_label",
        "n_missing",
    ]
    return (
        run_stats.join(days_per_split, "split")
        .select(
            *run_stats.columns, (F.col("count") - F.col("n_rows")).alias("n_missing")
        )
        .withColumn("passed", F.least(*[F.col(name) == 0 for name in violation_cols]))
    )


def compute_consensus(
    scores_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate model votes and probabilities per station day. Expects a single stage."""
    predictions = (
        filter_valid_prob(scores_df).select("model", *PANEL_KEY, "prob").distinct()
    )
    daily_stats = predictions.groupBy(PANEL_KEY).agg(
        F.count("*").cast("int").alias("n_models"),
        F.count_if(F.col("prob") >= threshold).cast("int").alias("rain_votes"),
        F.avg("prob").alias("mean_prob"),
        F.min("prob").alias("min_prob"),
        F.max("prob").alias("max_prob"),
    )
    consensus = (
        F.when(F.col("rain_votes") == F.col("n_models"), "RAIN")
        .when(F.col("rain_votes") == 0, "NO RAIN")
        .otherwise("MIXED")
    )
    return daily_stats.withColumn("consensus", consensus)
