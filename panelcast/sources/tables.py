"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import TABLE_SCHEMAS
from panelcast.sources.folders import OutputFolder

BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table's files, oldest first.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def get_table_fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a short hash that changes when files in the given tables are added or rewritten."""
    file_stats = [
        OutputFolder(spark, table_path(data_dir, name)).state() for name in table_names
    ]
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]
