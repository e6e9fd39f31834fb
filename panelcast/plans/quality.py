"""Data quality plans for the stored panel: validation, coverage and date gaps."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import coverage, labels, validation
from panelcast.sources.tables import read_table, table_path


def validate_panel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date ranges, regions, duplicate keys, nulls and rainfall statistics."""
    # Infer the schema from the files: an explicit schema would silently null-fill missing columns.
    return validation.validation_report(
        spark.read.parquet(table_path(data_dir, "daily_weather"))
    )


def coverage_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness and freshness for each station."""
    return coverage.compute_station_coverage(
        read_table(spark, data_dir, "daily_weather")
    )


def missing_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-years in the collection period that have no rows in the panel."""
    panel_df = read_table(spark, data_dir, "daily_weather")
    return coverage.find_missing_years(
        panel_df, read_table(spark, data_dir, "stations")
    )


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station's history to a full date spine so missing days appear as rows."""
    return coverage.fill_missing_dates(read_table(spark, data_dir, "daily_weather"))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's date gaps with their length and the rainfall before and after."""
    return labels.find_gaps(read_table(spark, data_dir, "daily_weather"))


def gap_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows around each date gap to verify that no label spans it."""
    return labels.get_rows_around_gaps(read_table(spark, data_dir, "daily_weather"))


def unlabeled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-days that have no next-day label, with the reason."""
    return labels.days_without_label(read_table(spark, data_dir, "daily_weather"))


def latest_day_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily record for each station."""
    return coverage.get_latest_per_station(read_table(spark, data_dir, "daily_weather"))
