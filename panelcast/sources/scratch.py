"""Intermediate tables, materialized to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import truncate_lineage, new_scratch_folder
from panelcast.sources.folders import resolve_hadoop_path

MAX_BROADCAST_ROWS = 500_000


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_folder(spark: SparkSession, owned_dir: str) -> None:
    fs, path = resolve_hadoop_path(spark, owned_dir)
    fs.delete(path, True)


def materialize(rows: DataFrame, options: Mapping | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table with the given writer ``options`` and read it back.

    The table is not cleaned up automatically.
    """
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession), options)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if there are at most ``max_rows`` rows.

    Triggers a count and assumes the rows are narrow.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows``, preserving partitioning and order; delete the checkpoint on exit."""
    checkpointed_df = truncate_lineage(rows)
    try:
        yield checkpointed_df
    finally:
        _delete_folder(
            rows.sparkSession,
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )


class Scratch:
    """Context manager for a temporary directory of intermediate tables, deleted on exit.

    Results that outlive the block must not depend on these tables: ``materialize`` them first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        _delete_folder(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the scratch directory and read them back, truncating their lineage."""
        return _write_and_reload(rows, self.new_path())
