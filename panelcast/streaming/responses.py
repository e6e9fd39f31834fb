"""Streaming ingestion of archive responses into the panel."""

from pyspark.sql import DataFrame

from panelcast.schema import PANEL_KEY, PANEL_COLUMNS
from panelcast.session import cached
from panelcast.sources import archive
from panelcast.sources.workspace import Workspace, by_month, partition_by_year
from panelcast.streaming.runner import merge_batches


def collect_panel(
    responses: DataFrame,
    stations: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert one row per station day from the earliest fetch, regardless of ingestion order.

    Each rejected response is appended to a quarantine table once.
    """
    panel = workspace.table("streamed_panel", partition_by_year())
    quarantine = workspace.table("streamed_quarantine", by_month("fetched_at"))

    def merge_batch(batch: DataFrame) -> None:
        with cached(archive.parse_responses(batch)) as parsed:
            quarantine.append_new(archive.rejected(parsed), ["response_id"])
            panel.upsert(
                archive.collected_days(parsed, stations),
                PANEL_KEY,
                archive.earliest_fetch,
            )

    merged = merge_batches(responses, merge_batch, panel, workspace, trigger_interval)
    return merged.select(*PANEL_COLUMNS, "response_id")
