"""Next-day rain labelling, and detection of the date gaps where the label must be null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.windows import (
    assign_overlapping_blocks,
    next_day_value,
    drop_block_overlap,
    with_neighbour_rows,
)
from panelcast.schema import LABEL


def _rain_indicator(rain: Column) -> Column:
    """Return 1 if ``rain`` is positive, else 0. A recorded day with null rain counts as dry."""
    return F.when(rain > 0, 1).otherwise(0)


def next_day_label() -> Column:
    """Return the rain indicator for the next calendar day, or null if that day has no row.

    The input must have been passed through ``assign_overlapping_blocks``.
    """
    return next_day_value(_rain_indicator(F.col("rain_sum")))


def with_label(panel: DataFrame, **next_day_sources: str) -> DataFrame:
    """Add ``rain_tomorrow`` and, for each ``name=source`` argument, that column's next-day value."""
    next_day_cols = {
        name: next_day_value(source) for name, source in next_day_sources.items()
    }
    return drop_block_overlap(
        assign_overlapping_blocks(panel, ahead=1).withColumns(
            {LABEL: next_day_label(), **next_day_cols}
        )
    )


def label_count_aggs() -> list[Column]:
    """Return aggregates that count the ``dry``, ``rain`` and ``unlabelled`` rows."""
    class_labels = {"dry": 0, "rain": 1, "unlabelled": None}
    return [
        F.count_if(F.col(LABEL).eqNullSafe(label)).alias(name)
        for name, label in class_labels.items()
    ]


def _get_rows_before_gaps(panel: DataFrame) -> DataFrame:
    """Return the rows whose next day is missing, with the station's ``next`` row if one exists."""
    rain_df = panel.select("location", "region", "date", "rain_sum")
    return (
        with_neighbour_rows(rain_df, {"next": 1}, ["rain_sum"])
        .withColumn("next_date", F.col("next.date"))
        .withColumn("date_diff_days", F.datediff("next_date", "date"))
        .filter(~F.col("date_diff_days").eqNullSafe(1))
    )


def days_without_label(panel: DataFrame) -> DataFrame:
    """Return rows that cannot be labelled: before a ``gap``, or a station's last (``horizon``)."""
    reason = (
        F.when(F.col("next_date").isNull(), "horizon").otherwise("gap").alias("reason")
    )
    return _get_rows_before_gaps(panel).select(
        "location", "region", "date", "rain_sum", reason, "next_date", "date_diff_days"
    )


def find_gaps(panel: DataFrame) -> DataFrame:
    """Return one row per gap in a station's dates, with its length and the rain on either side."""
    return (
        _get_rows_before_gaps(panel)
        .filter(F.col("next_date").isNotNull())
        .select(
            "location",
            "region",
            "date",
            "next_date",
            "date_diff_days",
            (F.col("date_diff_days") - 1).alias("missing_days"),
            "rain_sum",
            F.col("next.rain_sum").alias("next_rain_sum"),
        )
    )


def get_rows_around_gaps(panel: DataFrame, rows_per_side: int = 2) -> DataFrame:
    """Return the rows around each gap with their labels; ``step`` is the row offset from the gap."""
    # Offsets are relative to the last row before the gap. An extra row is needed for the last label.
    names_by_offset = {
        i: f"row_{i + rows_per_side}"
        for i in range(1 - rows_per_side, rows_per_side + 2)
    }
    offsets = {name: offset for offset, name in names_by_offset.items()}
    neighbours_df = with_neighbour_rows(
        panel.select("location", "date", "rain_sum"), offsets, ["rain_sum"]
    )

    def build_row_struct(offset: int) -> Column:
        row = F.col(names_by_offset[offset])
        next_row = F.col(names_by_offset[offset + 1])
        is_consecutive = F.datediff(next_row["date"], row["date"]) == 1
        return F.struct(
            F.lit(offset if offset > 0 else offset - 1).alias("step"),
            row["date"].alias("date"),
            row["rain_sum"].alias("rain_sum"),
            F.when(is_consecutive, _rain_indicator(next_row["rain_sum"])).alias(LABEL),
        )

    row_structs = F.array(
        *[build_row_struct(offset) for offset in list(names_by_offset)[:-1]]
    )
    return (
        neighbours_df.filter(F.datediff(F.col(names_by_offset[1])["date"], "date") > 1)
        .select(
            "location",
            F.date_add("date", 1).alias("gap_start"),
            row_structs.alias("entries"),
        )
        .select("location", "gap_start", F.inline("entries"))
        .filter(F.col("date").isNotNull())
    )
