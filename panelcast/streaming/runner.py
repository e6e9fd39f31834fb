"""Helpers for running streaming queries that resume from a checkpoint."""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import create_local_dataframe
from panelcast.sources.workspace import Table, Workspace


def iter_triggers(spark: SparkSession, trigger_interval: str | None) -> Iterator[None]:
    """Yield once, then after every ``trigger_interval`` (such as ``"1 minute"``) if one is set."""
    yield
    while trigger_interval:
        (delay,) = spark.sql(f"SELECT INTERVAL {trigger_interval}").first()
        time.sleep(delay.total_seconds())
        yield


def merge_batches(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    table: Table,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Call ``merge_batch`` on each micro-batch to update ``table``, then return its contents.

    By default the query processes all available data and terminates. With a ``trigger_interval``
    such as ``"1 minute"``, it runs until stopped. Checkpoints are stored in the workspace.

    Spark may replay the last batch after a restart, so ``merge_batch`` must be idempotent. Rows can
    arrive years late, beyond any practical watermark, so state is kept in the table itself rather
    than in Spark's state store.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: merge_batch(batch))
        .option("checkpointLocation", workspace.path(f"progress/{table.folder.name}"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        merge_batch(create_local_dataframe(workspace.spark, [], stream.schema.toDDL()))
    return table.read()
