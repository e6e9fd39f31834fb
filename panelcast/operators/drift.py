"""Drift of the model inputs in later periods relative to the training data.

Drift is measured with the population stability index (PSI) over the training deciles, or over the
training levels for categorical inputs. Weather is seasonal, so each period is compared only with
training rows from the same calendar months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_range_ids, with_running_totals
from panelcast.schema import CATEGORICAL_INPUTS, MODEL_INPUTS

N_BINS = 10
DECIMALS = 6
MIN_SHARE = 0.0001

_SERIES_KEY = ["period", "feature_no"]


def _count_values(df: DataFrame, group_col: Column) -> DataFrame:
    """Count rows per group, input and ``number`` or ``level``; both are null for a null value."""
    value_exprs = [
        (
            f"struct(double(NULL) AS number, string({name}) AS level)"
            if name in CATEGORICAL_INPUTS
            else f"struct({name} AS number, string(NULL) AS level)"
        )
        for name in MODEL_INPUTS
    ]
    long_df = df.select(
        group_col,
        F.posexplode(F.array(*map(F.expr, value_exprs))).alias("feature_no", "value"),
    )
    counts = long_df.groupBy(
        long_df.columns[0], "feature_no", "value.number", "value.level"
    ).count()
    return counts.withColumn("number", F.bround("number", DECIMALS))


def _align_with_baseline(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count baseline (``base``) and current (``seen``) rows per period, input and value."""
    month = F.month("date").alias("month")
    period_months = F.broadcast(current_df.select("period", month).distinct())
    baseline_counts = _count_values(train_df, month).join(period_months, "month")
    current_counts = _count_values(current_df, F.col("period"))
    all_counts = baseline_counts.withColumnRenamed("count", "base").unionByName(
        current_counts, True
    )
    is_null = F.isnull("number") & F.isnull("level")
    return all_counts.groupBy(*_SERIES_KEY, "number", "level").agg(
        F.zeroifnull(F.sum("base")).alias("base"),
        F.zeroifnull(F.sum(F.when(~is_null, F.col("count")))).alias("seen"),
        F.zeroifnull(F.sum(F.when(is_null, F.col("count")))).alias("n_nulls"),
    )


def compute_input_drift(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute sample sizes, out-of-baseline counts and ``psi`` per ``period`` and input.

    A value's decile is derived from the number of baseline values below it, so no bin edge lookup
    is needed and no task holds all values of an input. Assumes ``current_df`` has few periods.
    """
    order_cols = ["number", "level"]
    bucketed = with_range_ids(
        _align_with_baseline(train_df, current_df), *_SERIES_KEY, *order_cols
    )
    cumulative = with_running_totals(
        bucketed, _SERIES_KEY, order_cols, ["base", "seen"]
    )
    n_below = F.col("running_base") - F.col("base")
    n_baseline = F.col("total_base")
    is_numeric = F.isnotnull("number")
    decile = F.least(
        F.expr(f"{N_BINS} * below DIV nullif(total_base, 0)"), F.lit(N_BINS - 1)
    )
    is_out_of_range = (F.col("running_base") == 0) | (n_below == n_baseline)
    is_outside_baseline = F.when(is_numeric, is_out_of_range).otherwise(
        F.col("base") == 0
    )
    group_cols = [*_SERIES_KEY, "total_base", "total_seen"]
    bins = (
        cumulative.withColumn("below", n_below)
        .groupBy(
            *group_cols,
            F.when(is_numeric, decile),
            F.when(F.col("base") > 0, F.col("level")),
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("base", "seen", "n_nulls")],
            F.sum(F.when(is_outside_baseline, F.col("seen")).otherwise(0)).alias(
                "n_outside"
            ),
        )
    )
    actual_share, expected_share = (
        F.greatest(F.try_divide(name, f"total_{name}"), F.lit(MIN_SHARE))
        for name in ("seen", "base")
    )
    is_comparable = (n_baseline > 0) & (F.col("total_seen") > 0)
    drift_stats = bins.groupBy(group_cols).agg(
        F.sum("n_nulls").alias("n_nulls"),
        F.sum("n_outside").alias("n_outside"),
        F.when(
            is_comparable,
            F.sum(
                (actual_share - expected_share) * F.log(actual_share / expected_share)
            ),
        ).alias("psi"),
    )
    return drift_stats.select(
        "period",
        F.get(F.lit(MODEL_INPUTS), "feature_no").alias("feature"),
        n_baseline.alias("n_baseline"),
        F.col("total_seen").alias("n_values"),
        "n_nulls",
        "n_outside",
        "psi",
    )
