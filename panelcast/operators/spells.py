"""Detection of wet and dry spells (consecutive wet or dry days), a gaps-and-islands problem."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.windows import (
    BLOCK,
    block_window,
    assign_overlapping_blocks,
    is_core_row,
    adjacent_day_value,
)


def find_spells(panel: DataFrame) -> DataFrame:
    """Return one row per maximal run of wet or dry days. A missing day or null rain ends a run.

    A spell is ``complete`` if rainfall is known for the days before and after it. Runs are first
    aggregated into segments within blocks of days. Only segments that cross a block boundary, at
    most two per block, are then merged per station.
    """
    kind = F.when(F.col("rain_sum") > 0, "wet").otherwise("dry").alias("kind")
    observed_days = panel.dropna(subset="rain_sum").select(
        "location", "date", "rain_sum", kind
    )
    is_spell_start = ~F.col("before").eqNullSafe(F.col("kind"))
    is_spell_end = ~F.col("after").eqNullSafe(F.col("kind"))
    spell_days = (
        assign_overlapping_blocks(observed_days, back=1, ahead=1)
        .withColumns(
            {
                "before": adjacent_day_value("kind", -1),
                "after": adjacent_day_value("kind", 1),
            }
        )
        .filter(is_core_row())
        .withColumn(
            "start_date",
            F.max(F.when(is_spell_start, F.col("date"))).over(block_window()),
        )
    )
    segments = spell_days.groupBy("location", BLOCK, "start_date", "kind").agg(
        F.max("date").alias("end_date"),
        F.count("*").alias("n_days"),
        F.sum("rain_sum").alias("total_rain"),
        F.max("rain_sum").alias("max_rain"),
        F.bool_and(F.isnotnull("before") & F.isnotnull("after")).alias("complete"),
        F.bool_or(is_spell_end).alias("ended"),
    )
    # A segment that covers an entire spell gets its own window partition.
    merge_window = Window.partitionBy(
        "location", F.when(F.col("ended"), F.col("start_date"))
    )
    return (
        segments.withColumn(
            "start_date", F.max("start_date").over(merge_window.orderBy("end_date"))
        )
        .groupBy("location", "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.max("kind").alias("kind"),
            F.sum("n_days").alias("n_days"),
            F.sum("total_rain").alias("total_rain"),
            F.max("max_rain").alias("max_rain"),
            F.bool_and("complete").alias("complete"),
        )
    )
