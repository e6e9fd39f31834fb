"""Queries for labels, features, splits and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.jobs.collect import export_csv
from panelcast.jobs.features import (
    build_matrix,
    encode_inputs,
    refresh_matrix,
    scale_inputs,
)
from panelcast.jobs.panel import label_panel
from panelcast.ml.leakage import audit_leakage
from panelcast.ml.preprocessing import CategoryLevels, Preprocessing
from panelcast.operators import catalog, drift, features, live, splits
from panelcast.schema import PANEL_KEY, LAG_FEATURES, TRAILING_FEATURES
from panelcast.session import cached, truncate_lineage, union_all
from panelcast.sources.polls import latest_polls, poll_days
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.compute_feature_matrix(read_table(spark, data_dir, "daily_weather"))


def label_next_day_rain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each station day with whether it rains the next calendar day and write the result."""
    return label_panel(
        read_table(spark, data_dir, "daily_weather"), Workspace(spark, output_dir)
    )


def build_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, audit and write the training matrix of labels, calendar and history features."""
    return build_matrix(
        read_table(spark, data_dir, "daily_weather"), Workspace(spark, output_dir)
    )


def refresh_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored matrix with new, revised and late-arriving days; build it if missing."""
    panel = read_table(spark, data_dir, "daily_weather")
    deliveries = read_table(spark, data_dir, "daily_deliveries")
    return refresh_matrix(panel, deliveries, Workspace(spark, output_dir))


def export_matrix_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature matrix as CSV for other tools and return the data read back from it."""
    return export_csv(
        _load_feature_matrix(spark, data_dir),
        Workspace(spark, output_dir),
        "matrix_csv",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, their cyclical encodings and the season for each station day."""
    return (
        read_table(spark, data_dir, "daily_weather")
        .select(PANEL_KEY)
        .withColumns(calendar_columns())
    )


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather features lagged by 1, 3 and 7 calendar days for each station day."""
    lagged_df = features.with_history_features(
        read_table(spark, data_dir, "daily_weather"), LAG_FEATURES
    )
    return lagged_df.select(*PANEL_KEY, *[lag.name for lag in LAG_FEATURES])


def trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing sums and means for each station day, where the window is complete."""
    trailing_df = features.with_history_features(
        read_table(spark, data_dir, "daily_weather"), TRAILING_FEATURES
    )
    return trailing_df.select(
        *PANEL_KEY, *[window.name for window in TRAILING_FEATURES]
    )


def row_lag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where row-based rain lags, as used in live scoring, differ from calendar lags."""
    lag_days = [lag.days for lag in LAG_FEATURES if lag.source == "rain_sum"]
    panel = read_table(spark, data_dir, "daily_weather")
    return features.find_lag_mismatches(panel, "rain_sum", lag_days)


def rain_driver_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conditions that favour next-day rain for each station day."""
    flagged_df = features.with_rain_drivers(
        read_table(spark, data_dir, "daily_weather")
    )
    return flagged_df.select(*PANEL_KEY, "drivers", "n_drivers")


def feature_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped between the panel and the model input, per station."""
    return features.compute_row_funnel(read_table(spark, data_dir, "daily_weather"))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's declared role with the computed feature matrix."""
    return catalog.build_catalog_report(_load_feature_matrix(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven data leakage checks on the feature matrix and its preprocessing."""
    panel = read_table(spark, data_dir, "daily_weather")
    with cached(features.compute_feature_matrix(panel)) as matrix:
        preprocessing = Preprocessing.fit(
            splits.filter_train_rows(splits.get_model_rows(matrix))
        )
        return audit_leakage(panel, matrix, preprocessing)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, date range and rain rate of each split; fail if they overlap in time."""
    split_stats = truncate_lineage(
        splits.summarize_splits(_load_feature_matrix(spark, data_dir))
    )
    boundary_dates = F.explode(F.array("first_date", "last_date")).alias("date")
    splits.require_ordered_splits(split_stats.select("split", boundary_dates))
    return split_stats


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three expanding-window cross-validation folds."""
    train_df = splits.filter_train_rows(
        splits.get_model_rows(_load_feature_matrix(spark, data_dir))
    )
    with cached(train_df.select(PANEL_KEY)) as train_keys:
        return splits.with_folds(train_keys)


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric features of all splits using training set statistics."""
    return scale_inputs(
        _load_feature_matrix(spark, data_dir), Workspace(spark, output_dir)
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the one-hot indices of each row's station, weather code and season."""
    return encode_inputs(
        _load_feature_matrix(spark, data_dir), Workspace(spark, output_dir)
    )


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name at each index of the model input vector."""
    return CategoryLevels.fit(
        splits.filter_train_rows(
            splits.get_model_rows(_load_feature_matrix(spark, data_dir))
        )
    ).slot_names()


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training set in val, test and the live polls."""
    matrix = truncate_lineage(_load_feature_matrix(spark, data_dir))
    live_days = poll_days(latest_polls(read_table(spark, data_dir, "live_polls")))
    live_inputs = truncate_lineage(
        live.model_inputs(live_days, read_table(spark, data_dir, "stations"))
    )
    holdout_df = splits.filter_holdout_rows(matrix).withColumn(
        "period", splits.split_for_year(F.col("year"))
    )
    comparison_df = union_all(
        [holdout_df, live_inputs.withColumn("period", F.lit("live"))]
    )
    return drift.compute_input_drift(
        splits.filter_train_rows(splits.get_model_rows(matrix)), comparison_df
    )
