"""Daily humidity and pressure aggregates from the hourly stream, in upsert or append-only mode."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.hourly import (
    ARRIVAL_ORDER,
    HOUR_KEY,
    first_readings,
    aggregate_to_daily,
    with_date,
)
from panelcast.operators.keys import first_per_key
from panelcast.schema import PANEL_KEY
from panelcast.session import cached
from panelcast.sources.folders import OutputFolder
from panelcast.sources.workspace import Workspace, partition_by_day
from panelcast.streaming.runner import merge_batches, iter_triggers

DAYS_UNTIL_CLOSED = 2


def _summarize_logged_readings(logged_readings: DataFrame) -> DataFrame:
    # Readings are already deduplicated within each batch, so a whole day fits in one task.
    deduplicated = first_per_key(
        logged_readings.repartition(*PANEL_KEY),
        [*PANEL_KEY, "observed_at"],
        ARRIVAL_ORDER,
    )
    return aggregate_to_daily(deduplicated)


def maintain_daily_summaries(
    readings: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain a table of daily aggregates, handling late and duplicate hourly readings.

    Each batch appends its first reading per hour to a log. The affected days are then recomputed
    from the deduplicated log, so replaying a batch does not change the result.
    """
    reading_log = workspace.table("reading_log", partition_by_day())
    daily_table = workspace.table("daily_readings", partition_by_day())

    def merge_batch(batch: DataFrame) -> None:
        reading_log.append(with_date(first_readings(batch)), first_readings)
        with cached(with_date(batch).select(PANEL_KEY).distinct()) as affected_keys:
            logged_readings = reading_log.read(
                reading_log.periods_of(affected_keys)
            ).join(affected_keys, PANEL_KEY, "left_semi")
            daily_table.upsert(_summarize_logged_readings(logged_readings), PANEL_KEY)

    return merge_batches(
        readings, merge_batch, daily_table, workspace, trigger_interval
    )


class _DayCloser:
    """Persistent state for :func:`append_closed_days`. Each step is safe to retry after a restart.

    The metadata in ``calendar`` holds the latest arrival date and the dates whose staged readings
    have not been published yet.
    """

    def __init__(self, workspace: Workspace):
        self.staged = workspace.table("on_time_readings", partition_by_day())
        self.days = workspace.table("closed_days", partition_by_day())
        self.corrections = workspace.table(
            "corrections", partition_by_day("received_at")
        )
        self.calendar = OutputFolder(workspace.spark, workspace.path("open_days"))

    def stage(self, batch: DataFrame) -> None:
        """Stage a batch's on-time readings by date and route late ones to ``corrections``."""
        dated_readings = with_date(batch)
        arrival_date = F.col("received_at").cast("date")
        is_on_time = F.datediff(arrival_date, "date") < DAYS_UNTIL_CLOSED
        on_time_dates = F.collect_set(F.when(is_on_time, F.col("date")))
        latest_arrival_date, batch_dates = dated_readings.agg(
            F.max(arrival_date), on_time_dates
        ).first()
        state = self.calendar.published() or {"today": str(dt.date.min), "open": []}
        latest_arrival_date = max(
            state["today"], str(latest_arrival_date or dt.date.min)
        )
        self.calendar.publish(
            {
                "today": latest_arrival_date,
                "open": sorted({*state["open"], *map(str, batch_dates)}),
            }
        )

        on_time_readings = first_readings(dated_readings.filter(is_on_time))
        late_readings = dated_readings.filter(~is_on_time).distinct()
        if self.days.exists():
            late_readings = late_readings.unionByName(self._missed(on_time_readings))
        # Write corrections first: once a reading is staged, _missed no longer detects it.
        self.corrections.append_new(late_readings.drop("date"), ["reading_id"])
        self.staged.append(on_time_readings, first_readings)

    def close(self) -> None:
        """Publish the staged station days whose cutoff is on or before the latest arrival date."""
        state = self.calendar.note()
        latest_arrival_date = dt.date.fromisoformat(state["today"])
        age_by_date = {
            date: (latest_arrival_date - dt.date.fromisoformat(date)).days
            for date in state["open"]
        }
        dates_to_close = {
            date for date, age in age_by_date.items() if age >= DAYS_UNTIL_CLOSED
        }
        self.days.append_new(
            _summarize_logged_readings(self.staged.read(dates_to_close)), PANEL_KEY
        )
        self.calendar.publish(
            {**state, "open": sorted(age_by_date.keys() - dates_to_close)}
        )

    def _missed(self, on_time_readings: DataFrame) -> DataFrame:
        """Return on-time readings that would have been used had their day not been published."""
        partitions = self.days.periods_of(on_time_readings)
        arrival_order = F.struct(*ARRIVAL_ORDER)
        earliest_staged = (
            self.staged.read(partitions)
            .groupBy(HOUR_KEY)
            .agg(F.min(arrival_order).alias("counted"))
        )
        closed_day_readings = on_time_readings.join(
            self.days.read(partitions), PANEL_KEY, "left_semi"
        )
        joined = closed_day_readings.join(earliest_staged, HOUR_KEY, "left")
        return joined.filter(
            F.isnull("counted") | (arrival_order < F.col("counted"))
        ).drop("counted")


def append_closed_days(
    readings: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Append each station day once, when the latest arrival time reaches 00:00 two days later.

    All available input is staged by date, batch by batch, before any day is closed. The result is
    therefore independent of file and row order in a backlog, and no state is held in memory.
    Readings received after their day's cutoff go to the ``corrections`` table instead, as do
    readings received on time but ingested after their station day was published.
    """
    closer = _DayCloser(workspace)
    for _ in iter_triggers(workspace.spark, trigger_interval):
        merge_batches(readings, closer.stage, closer.staged, workspace)
        closer.close()
    return closer.days.read()
