"""Lag features, trailing-window features and the feature matrix."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, season
from panelcast.functions.decisions import rain_conditions
from panelcast.operators.labels import label_count_aggs, next_day_label
from panelcast.operators.windows import (
    block_window,
    assign_overlapping_blocks,
    drop_block_overlap,
    with_neighbour_rows,
)
from panelcast.schema import (
    HISTORY_FEATURES,
    HISTORY_COLUMNS,
    HISTORY_DAYS,
    HISTORY_SOURCES,
    PANEL_KEY,
    LABEL,
    MATRIX_COLUMNS,
    LagFeature,
    TrailingFeature,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def build_history_columns(
    make_frame: Callable[[int, int], WindowSpec],
    features: Sequence[LagFeature | TrailingFeature] = HISTORY_FEATURES,
) -> dict[str, Column]:
    """Build the history feature columns, keyed by name, over ``make_frame(start, end)`` frames.

    Pass a window's ``rangeBetween`` for calendar-day offsets, or ``rowsBetween`` for row offsets.
    A trailing feature is null unless every position in its frame has a non-null value.
    """
    columns = {}
    for feature in features:
        if isinstance(feature, LagFeature):
            columns[feature.name] = F.max(feature.source).over(
                make_frame(-feature.days, -feature.days)
            )
        else:
            trailing_window = make_frame(-feature.days, -1)
            value = (F.avg if feature.mean else F.sum)(feature.source).over(
                trailing_window
            )
            is_complete = F.count(feature.source).over(trailing_window) == feature.days
            columns[feature.name] = F.when(is_complete, value)
    return columns


def with_history_features(
    panel: DataFrame,
    features: Sequence[LagFeature | TrailingFeature] = HISTORY_FEATURES,
) -> DataFrame:
    """Add history features by calendar day; a missing day yields null, not an older row's value."""
    blocks = assign_overlapping_blocks(
        panel, back=max(feature.days for feature in features)
    )
    return drop_block_overlap(
        blocks.withColumns(build_history_columns(block_window().rangeBetween, features))
    )


def _build_matrix_candidates(panel: DataFrame) -> DataFrame:
    """Add the label and history features to every panel row in a single shuffle.

    Source measures are set to null on unlabelled rows, which must not feed history features.
    """
    blocks = assign_overlapping_blocks(panel, back=HISTORY_DAYS, ahead=1)
    if LABEL not in panel.columns:
        blocks = blocks.withColumn(LABEL, next_day_label())
    has_label = F.col(LABEL).isNotNull()
    masked = blocks.withColumns(
        {name: F.when(has_label, F.col(name)) for name in HISTORY_SOURCES}
    )
    return drop_block_overlap(
        masked.withColumns(build_history_columns(block_window().rangeBetween))
    )


def compute_feature_matrix(
    panel: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Build the training matrix from the labelled station days with complete history features.

    The label is derived unless the panel already has a ``rain_tomorrow`` column. ``observation``
    collects ``label_count_aggs`` over all panel rows when the matrix is first computed.
    """
    candidates = _build_matrix_candidates(panel)
    if observation is not None:
        candidates = candidates.observe(observation, *label_count_aggs())
    valid_df = candidates.filter(all_not_null([LABEL, *HISTORY_COLUMNS]))
    return valid_df.withColumns(calendar_columns()).select(MATRIX_COLUMNS)


def compute_row_funnel(panel: DataFrame) -> DataFrame:
    """Count each station's dropped and remaining rows at each step from panel to model input."""
    has_label = F.col(LABEL).isNotNull()
    has_history = all_not_null(HISTORY_COLUMNS)
    has_measures = all_not_null(
        [name for name in MATRIX_COLUMNS if name in panel.columns]
    )
    return (
        _build_matrix_candidates(panel)
        .groupBy("location")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(~has_label).alias("n_unlabeled"),
            F.count_if(has_label & ~has_history).alias("n_without_history"),
            F.count_if(has_label & has_history).alias("n_features"),
            F.count_if(has_label & has_history & has_measures).alias("n_complete"),
        )
    )


def find_lag_mismatches(
    panel: DataFrame, source_col: str, lags: Sequence[int]
) -> DataFrame:
    """Compare row and calendar lags where ``lag_no`` rows back is over ``lag_no`` days back."""
    offsets = {f"back_{lag}": -lag for lag in range(1, max(lags) + 1)}
    preceding_rows = [F.col(name) for name in offsets]

    def build_lag_comparison(lag: int) -> Column:
        # If the date `lag` days back is present, it is among the `lag` preceding rows.
        calendar_lag_candidates = [
            F.when(F.datediff("date", row["date"]) == lag, row[source_col])
            for row in preceding_rows[:lag]
        ]
        return F.struct(
            F.lit(lag).alias("lag_no"),
            preceding_rows[lag - 1]["date"].alias("source_date"),
            preceding_rows[lag - 1][source_col].alias("row_lag"),
            F.coalesce(*calendar_lag_candidates).alias("calendar_lag"),
        )

    return (
        with_neighbour_rows(panel.select(*PANEL_KEY, source_col), offsets, [source_col])
        .select(
            *PANEL_KEY, F.inline(F.array(*[build_lag_comparison(lag) for lag in lags]))
        )
        .filter(F.datediff("date", "source_date") > F.col("lag_no"))
        .withColumn("differs", ~F.col("row_lag").eqNullSafe(F.col("calendar_lag")))
    )


def with_rain_drivers(panel: DataFrame) -> DataFrame:
    """Add ``drivers``, each day's conditions that favour rain, and their count, ``n_drivers``."""
    return (
        with_history_features(
            panel, [TrailingFeature("rain_sum_3d_total", "rain_sum", 3)]
        )
        .withColumn("season", season(F.month("date")))
        .select(*panel.columns, rain_conditions().alias("drivers"))
        .withColumn("n_drivers", F.size("drivers"))
    )
