"""Streaming jobs over live polls: the latest daily panel, forecast logging and verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.decisions import DEFAULT_THRESHOLD
from panelcast.ml.forecasts import poll_forecasts
from panelcast.ml.model import RainModel
from panelcast.operators.keys import last_per_key
from panelcast.schema import HOURLY_SUMMARIES, PANEL_KEY, LIVE_MEASURES
from panelcast.session import cached
from panelcast.sources.polls import (
    POLL_ORDER,
    poll_days,
    unusable_polls,
    usable_polls,
    without_hours,
)
from panelcast.sources.workspace import Workspace, partition_by_day
from panelcast.streaming.runner import merge_batches


def _keep_latest_poll_per_day(days: DataFrame) -> DataFrame:
    return last_per_key(days, PANEL_KEY, POLL_ORDER)


def upsert_live_panel(
    polls: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert one row per station day from the latest poll that covers it.

    Each unusable poll is quarantined once, with its rejection reason.
    """
    panel = workspace.table("live_panel", partition_by_day())
    quarantine = workspace.table("unusable_polls", partition_by_day("fetched_at"))

    def merge_batch(batch: DataFrame) -> None:
        quarantine.append_new(unusable_polls(batch), ["poll_id"])
        panel.upsert(
            _keep_latest_poll_per_day(poll_days(usable_polls(batch))),
            PANEL_KEY,
            _keep_latest_poll_per_day,
        )

    merged = merge_batches(polls, merge_batch, panel, workspace, trigger_interval)
    return merged.select(
        *PANEL_KEY, "poll_id", "fetched_at", *LIVE_MEASURES, *HOURLY_SUMMARIES
    )


def append_forecast_log(
    polls: DataFrame,
    stations: DataFrame,
    model: RainModel,
    workspace: Workspace,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append one forecast per poll, skipping polls that are already logged."""
    forecast_log = workspace.table("forecast_log", partition_by_day("fetched_at"))
    workspace.report("forecast_log", model=model.learner.name, threshold=threshold)

    def merge_batch(batch: DataFrame) -> None:
        forecast_log.append_new(
            poll_forecasts(batch, stations, model, threshold), ["poll_id"]
        )

    return merge_batches(
        polls, merge_batch, forecast_log, workspace, trigger_interval
    ).drop("fetched_at")


def _get_latest_observations(polls: DataFrame) -> DataFrame:
    """Return the latest rainfall per station day, using only polls fetched after the day ended."""
    days = poll_days(without_hours(usable_polls(polls))).select(
        *PANEL_KEY, *POLL_ORDER, "rain_sum"
    )
    is_day_complete = F.col("fetched_at").cast("date") > F.col("date")
    return _keep_latest_poll_per_day(
        days.filter(is_day_complete & F.isnotnull("rain_sum"))
    )


def _evaluate_forecasts(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    actuals = observations.select(
        "location",
        F.col("date").alias("forecast_date"),
        F.col("poll_id").alias("observed_poll_id"),
        F.col("rain_sum").alias("observed_rain"),
        (F.col("rain_sum") > 0).cast("int").alias("y_true"),
    )
    is_correct = F.col("predicted") == F.col("y_true")
    is_positive = F.col("predicted") == 1
    result = F.concat(
        F.when(is_correct, "T").when(~is_correct, "F"),
        F.when(is_positive, "P").otherwise("N"),
    )
    return forecasts.join(actuals, ["location", "forecast_date"], "left").select(
        *forecasts.columns,
        *actuals.columns[2:],
        F.coalesce(result, F.lit("pending")).alias("result"),
    )


def maintain_verified_forecasts(
    polls: DataFrame,
    stations: DataFrame,
    model: RainModel,
    workspace: Workspace,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Store each poll's forecast immediately and update its ``result`` once rainfall is reported.

    Each batch evaluates its own forecasts and re-evaluates the stored ones for the days it has
    observations for. Forecasts and observations can therefore arrive in either order, and an
    observation can be revised any number of times.
    """
    observations_table = workspace.table("observed_rain", partition_by_day())
    verified_table = workspace.table(
        "verified_forecasts", partition_by_day("forecast_date")
    )
    workspace.report(
        "verified_forecasts", model=model.learner.name, threshold=threshold
    )
    forecast_columns = ["poll_id", "location", "forecast_date", "prob", "predicted"]

    def merge_batch(batch: DataFrame) -> None:
        batch_forecasts = poll_forecasts(batch, stations, model, threshold)
        affected_forecasts = batch_forecasts.filter(F.col("outcome") == "ok").select(
            forecast_columns
        )
        with cached(_get_latest_observations(batch)) as observations:
            observations_table.upsert(
                observations, PANEL_KEY, _keep_latest_poll_per_day
            )
            if verified_table.exists():
                observed_keys = observations.select(
                    "location", F.col("date").alias("forecast_date")
                )
                existing_forecasts = verified_table.read(
                    verified_table.periods_of(observed_keys)
                ).join(observed_keys, observed_keys.columns, "semi")
                new_forecasts = affected_forecasts.join(
                    existing_forecasts, "poll_id", "left_anti"
                )
                affected_forecasts = existing_forecasts.select(
                    forecast_columns
                ).unionByName(new_forecasts)
            with cached(affected_forecasts):
                partitions = observations_table.periods_of(
                    affected_forecasts.withColumnRenamed("forecast_date", "date")
                )
                verified_table.upsert(
                    _evaluate_forecasts(
                        affected_forecasts, observations_table.read(partitions)
                    ),
                    ["poll_id"],
                )

    return merge_batches(
        polls, merge_batch, verified_table, workspace, trigger_interval
    )
