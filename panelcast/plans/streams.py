"""Streaming job entry points. Each processes the available files and returns its output table.

A backlog is read in micro-batches of about ``batch_bytes``, so a failure only reprocesses one
batch. When rerun with the same ``output_dir``, a job reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.decisions import DEFAULT_THRESHOLD, validate_threshold
from panelcast.ml.learners import DEFAULT_MODEL
from panelcast.plans._training import get_serving_model
from panelcast.sources.tables import BATCH_BYTES, read_table, stream_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming import deliveries, hourly, live, responses


def stream_collect_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the daily panel from incoming archive responses."""
    archive_responses = stream_table(spark, data_dir, "archive_responses", batch_bytes)
    stations = read_table(spark, data_dir, "stations")
    return responses.collect_panel(
        archive_responses, stations, Workspace(spark, output_dir)
    )


def stream_hourly_to_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain daily humidity and pressure aggregates, including late and re-sent readings."""
    readings = stream_table(spark, data_dir, "hourly_readings", batch_bytes)
    return hourly.maintain_daily_summaries(readings, Workspace(spark, output_dir))


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit each station day once, when it closes, and route late readings to corrections."""
    readings = stream_table(spark, data_dir, "hourly_readings", batch_bytes)
    return hourly.append_closed_days(readings, Workspace(spark, output_dir))


def stream_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate deliveries by station day, keeping the earliest."""
    daily_deliveries = stream_table(spark, data_dir, "daily_deliveries", batch_bytes)
    return deliveries.deduplicate_deliveries(
        daily_deliveries, Workspace(spark, output_dir)
    )


def stream_next_day_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Label each delivered day once the next day arrives, and update the label on revision."""
    daily_deliveries = stream_table(spark, data_dir, "daily_deliveries", batch_bytes)
    return deliveries.labels(daily_deliveries, Workspace(spark, output_dir))


def stream_trailing_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain lag and trailing-window features, including for late and revised days."""
    daily_deliveries = stream_table(spark, data_dir, "daily_deliveries", batch_bytes)
    return deliveries.maintain_history_features(
        daily_deliveries, Workspace(spark, output_dir)
    )


def stream_live_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert overlapping live polls into one row per station day, keeping the latest poll."""
    polls = stream_table(spark, data_dir, "live_polls", batch_bytes)
    return live.upsert_live_panel(polls, Workspace(spark, output_dir))


def stream_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    model: str = DEFAULT_MODEL,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score every live poll as it arrives and log its decision and advisory exactly once."""
    validate_threshold(threshold)
    polls = stream_table(spark, data_dir, "live_polls", batch_bytes)
    stations = read_table(spark, data_dir, "stations")
    serving_model = get_serving_model(spark, data_dir, output_dir, model)
    return live.append_forecast_log(
        polls, stations, serving_model, Workspace(spark, output_dir), threshold
    )


def stream_verify_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    model: str = DEFAULT_MODEL,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Verify live forecasts against the rainfall in later polls, and re-verify on revision."""
    validate_threshold(threshold)
    polls = stream_table(spark, data_dir, "live_polls", batch_bytes)
    stations = read_table(spark, data_dir, "stations")
    serving_model = get_serving_model(spark, data_dir, output_dir, model)
    return live.maintain_verified_forecasts(
        polls, stations, serving_model, Workspace(spark, output_dir), threshold
    )
