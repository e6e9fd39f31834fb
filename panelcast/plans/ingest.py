"""Ingestion and export plans for archive responses, the hourly feed, CSV files and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs import collect, panel
from panelcast.operators import deliveries, hourly
from panelcast.schema import HOURLY_MEASURES
from panelcast.session import cached
from panelcast.sources import archive
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace


def collect_daily_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the daily panel from raw archive responses."""
    responses = read_table(spark, data_dir, "archive_responses")
    stations = read_table(spark, data_dir, "stations")
    return collect.collect_panel(responses, stations, Workspace(spark, output_dir))


def quarantine_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid archive responses and return them with the rejection reason."""
    responses = read_table(spark, data_dir, "archive_responses")
    quarantined = collect.sort_responses(responses, Workspace(spark, output_dir))
    return quarantined.drop("fetched_at", "body")


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested station-years with no valid response so they can be retried."""
    responses = read_table(spark, data_dir, "archive_responses")
    return archive.unanswered_requests(
        archive.parse_responses(responses, with_measures=False)
    )


def flatten_hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hourly arrays of valid archive responses into one row per hour."""
    readings = archive.response_hours(read_table(spark, data_dir, "archive_responses"))
    return readings.select(
        "response_id", "entry_no", "location", "observed_at", *HOURLY_MEASURES
    )


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate humidity and pressure by day, using the first reading received for each hour."""
    readings = read_table(spark, data_dir, "hourly_readings")
    return hourly.aggregate_to_daily(hourly.with_date(hourly.first_readings(readings)))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-hours in the hourly feed per region and day."""
    readings = read_table(spark, data_dir, "hourly_readings")
    coverage = hourly.compute_feed_coverage(
        readings, read_table(spark, data_dir, "stations")
    )
    return coverage.withColumnsRenamed(
        {"n_stations": "approx_stations", "n_station_hours": "approx_station_hours"}
    )


def import_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse panel CSV lines into typed rows and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "daily_csv_lines")
    return collect.import_csv(lines, Workspace(spark, output_dir))


def export_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as CSV and return the rows read back from the exported files."""
    panel_df = read_table(spark, data_dir, "daily_weather")
    return collect.export_csv(panel_df, Workspace(spark, output_dir), "panel_csv")


def dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery for each station-day and count the duplicates dropped."""
    deliveries_df = read_table(spark, data_dir, "daily_deliveries")
    return deliveries.first_deliveries(deliveries_df, n_dropped=F.count("*") - 1)


def upsert_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, revised and late-arriving records into a stored copy of the panel."""
    panel_df = read_table(spark, data_dir, "daily_weather")
    deliveries_df = read_table(spark, data_dir, "daily_deliveries")
    return panel.apply_deliveries(panel_df, deliveries_df, Workspace(spark, output_dir))


def extend_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing days from the archive and write the panel; existing rows take precedence."""
    parsed = archive.parse_responses(read_table(spark, data_dir, "archive_responses"))
    collected = archive.collected_days(parsed, read_table(spark, data_dir, "stations"))
    panel_df = read_table(spark, data_dir, "daily_weather")
    workspace = Workspace(spark, output_dir)
    with cached(collected.select(panel_df.columns)) as archive_days:
        return panel.merge_collected(panel_df, archive_days, workspace)


def panel_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored panel against the latest deliveries and list the changed columns."""
    new_panel = deliveries.delivered_panel(
        read_table(spark, data_dir, "daily_deliveries")
    )
    return deliveries.version_diff(
        read_table(spark, data_dir, "daily_weather"), new_panel
    )


def station_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that delivered regions and coordinates are consistent and match the stations table."""
    deliveries_df = read_table(spark, data_dir, "daily_deliveries")
    return deliveries.metadata_consistency(
        deliveries_df, read_table(spark, data_dir, "stations")
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting deliveries per station before merging into the panel."""
    return deliveries.duplicate_counts(read_table(spark, data_dir, "daily_deliveries"))
