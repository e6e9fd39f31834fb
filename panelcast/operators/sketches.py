"""Mergeable quantile sketches (KLL: Karnin, Lang and Liberty, 2016)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SKETCH_SIZE = 65_535
MERGE_FAN_OUT = 32


def build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], size: int
) -> DataFrame:
    """Aggregate each of ``columns`` into a struct of ``sketch``, ``min`` and ``max`` per group.

    The rank error is about ``1 / size``. Each scan task builds one partial sketch per group, and
    these are merged in two stages so that a skewed group does not overload a single task.
    """
    size = min(size, MAX_SKETCH_SIZE)

    def build_summary_struct(
        name: str, sketch_expr: str, min_col: str, max_col: str
    ) -> Column:
        fields = (
            f"{sketch_expr} AS sketch, min({min_col}) AS min, max({max_col}) AS max"
        )
        return F.expr(f"struct({fields})").alias(name)

    partial_aggs = [
        build_summary_struct(n, f"kll_sketch_agg_double({n}, {size})", n, n)
        for n in columns
    ]
    merge_aggs = [
        build_summary_struct(
            n, f"kll_merge_agg_double({n}.sketch, {size})", f"{n}.min", f"{n}.max"
        )
        for n in columns
    ]
    return (
        df.select(*group_cols, *columns)
        .withColumn("_share", F.spark_partition_id() % MERGE_FAN_OUT)
        .groupBy(*group_cols, "_share")
        .agg(*partial_aggs)
        .groupBy(*group_cols)
        .agg(*merge_aggs)
    )


def estimate_quantiles(sketch_col: str, probabilities: Iterable[float]) -> Column:
    """Return the estimated quantiles as an array, or null if the sketch is empty."""
    ranks = F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    has_values = F.kll_sketch_get_n_double(sketch_col) > 0
    return F.when(has_values, F.kll_sketch_get_quantile_double(sketch_col, ranks))
