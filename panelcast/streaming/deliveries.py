"""Tables derived from the daily deliveries stream: deduplicated rows, labels and history features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.operators.deliveries import (
    DELIVERY_ORDER,
    first_deliveries,
    latest_deliveries,
)
from panelcast.operators.features import with_history_features
from panelcast.operators.incremental import WindowedTransform
from panelcast.operators.labels import with_label
from panelcast.schema import HISTORY_COLUMNS, HISTORY_DAYS, HISTORY_SOURCES, PANEL_KEY
from panelcast.session import cached
from panelcast.sources.workspace import Workspace, by_month
from panelcast.streaming.runner import merge_batches


def deduplicate_deliveries(
    deliveries: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Keep the earliest delivery for each station day, regardless of processing order."""
    table = workspace.table("first_deliveries", by_month())

    def merge_batch(batch: DataFrame) -> None:
        table.upsert(first_deliveries(batch), PANEL_KEY, first_deliveries)

    return merge_batches(deliveries, merge_batch, table, workspace, trigger_interval)


def labels(
    deliveries: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Label each day when the next day arrives, and relabel it when the next day is revised."""

    def compute_labels(panel: DataFrame) -> DataFrame:
        return with_label(panel, label_delivery_id="delivery_id").drop(*DELIVERY_ORDER)

    transform = WindowedTransform(compute_labels, ahead=1)
    return _maintain_derived_table(
        deliveries,
        ["rain_sum"],
        transform,
        "next_day_labels",
        workspace,
        trigger_interval,
    )


def maintain_history_features(
    deliveries: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain lag and trailing-window features; a late day also updates the next seven days."""

    def compute_features(panel: DataFrame) -> DataFrame:
        return with_history_features(panel).select(*PANEL_KEY, *HISTORY_COLUMNS)

    transform = WindowedTransform(compute_features, back=HISTORY_DAYS)
    return _maintain_derived_table(
        deliveries,
        HISTORY_SOURCES,
        transform,
        "trailing_features",
        workspace,
        trigger_interval,
    )


def _maintain_derived_table(
    deliveries: DataFrame,
    measures: Sequence[str],
    transform: WindowedTransform,
    table_name: str,
    workspace: Workspace,
    trigger_interval: str | None,
) -> DataFrame:
    """Append each batch's ``measures`` to a log table and recompute the affected rows from it."""
    log_table = workspace.table(f"{table_name}_log", by_month())
    derived_table = workspace.table(table_name, by_month())
    dedup_transform = transform._replace(
        derive=lambda df: transform.derive(latest_deliveries(df))
    )

    def merge_batch(batch: DataFrame) -> None:
        with cached(latest_deliveries(batch)) as changes:
            log_table.append(changes, latest_deliveries)
            window_inputs = log_table.read(
                log_table.periods_of(transform.needed_for(changes))
            )
            derived_table.upsert(
                dedup_transform.recompute(window_inputs, changes), PANEL_KEY
            )

    input_stream = deliveries.select(*PANEL_KEY, *DELIVERY_ORDER, *measures)
    return merge_batches(
        input_stream, merge_batch, derived_table, workspace, trigger_interval
    )
