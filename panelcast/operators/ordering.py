"""Running totals and row numbers over orderings that are too large for a single task.

Rows are split into consecutive ranges of the sort key. Each range is summed independently, and
only the range totals, one row per range, are combined to compute each range's starting offset.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.sketches import build_quantile_sketches, estimate_quantiles
from panelcast.session import truncate_lineage, get_shuffle_parallelism

RANGE_COLUMN = "_range"


def with_range_ids(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition by ``sort_cols`` and add the partition ID as ``RANGE_COLUMN``.

    Spark resamples the boundaries whenever it plans a range shuffle, so the result is
    checkpointed to give downstream consumers and retried tasks the same ranges.
    """
    return truncate_lineage(
        df.repartitionByRange(*sort_cols).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def fit_range_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Fit a Bucketizer that writes the quantile bucket of a numeric column to ``RANGE_COLUMN``.

    The boundaries come from a sketch of the column and are then constant, so no checkpoint is
    needed. They only affect load balancing: results are exact for any boundaries.
    """
    num_buckets = 2 * get_shuffle_parallelism(df.sparkSession)
    quantiles = estimate_quantiles(
        f"{column}.sketch", [k / num_buckets for k in range(1, num_buckets)]
    )
    (bounds,) = (
        build_quantile_sketches(df, [], [column], size=16 * num_buckets)
        .select(quantiles)
        .first()
    )
    splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=RANGE_COLUMN)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<weight>`` and ``total_<weight>`` per group.

    ``df`` must be unique on ``group_cols`` and ``order_cols``, and its ``RANGE_COLUMN`` must be
    non-decreasing in ``order_cols``.
    """
    sort_order = F.desc if descending else F.asc
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy(sort_order(RANGE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = df.groupBy(*group_cols, RANGE_COLUMN).agg(
        *[F.sum(w).alias(w) for w in weight_cols]
    )
    range_offsets = range_sums.select(
        *group_cols,
        RANGE_COLUMN,
        *[
            F.coalesce(F.sum(w).over(preceding_ranges), F.lit(0)).alias(f"_before_{w}")
            for w in weight_cols
        ],
        *[F.sum(w).over(group_window).alias(f"total_{w}") for w in weight_cols],
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(*[sort_order(name) for name in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {f"running_{w}": F.sum(w).over(running_window) for w in weight_cols}
        )
        .join(range_offsets, [*group_cols, RANGE_COLUMN])
        .withColumns(
            {f"running_{w}": F.expr(f"running_{w} + _before_{w}") for w in weight_cols}
        )
        .drop(RANGE_COLUMN, *[f"_before_{w}" for w in weight_cols])
    )


def with_row_numbers(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` and the total ``n_rows``. ``order_cols`` must be a unique key."""
    ranged_df = with_range_ids(df, *order_cols).withColumn("one", F.lit(1))
    numbered_df = with_running_totals(ranged_df, [], order_cols, ["one"])
    return numbered_df.withColumnsRenamed(
        {"running_one": "row_no", "total_one": "n_rows"}
    ).drop("one")
