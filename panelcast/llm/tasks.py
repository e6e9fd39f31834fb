"""Helpers for running this package's Arrow and NumPy code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import slices_by_cost
from panelcast.sources.shipping import ship_package

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# For tables with multi-megabyte rows, where Parquet must check its buffer size after every row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 16,
}


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already set.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 8_000_000)


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields one array per ``schema_ddl`` column."""
    _configure_session(df.sparkSession)
    schema = _arrow_schema(schema_ddl)

    def process_partition(batches):
        yield from (_record_batch(columns, schema) for columns in func(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group; it returns one array per ``schema_ddl`` column.

    Groups must be bounded in size. The partition count is set explicitly because small inputs can
    be compute-heavy here, and adaptive query execution would otherwise coalesce them into one task.
    """
    spark = df.sparkSession
    _configure_session(spark)
    schema = _arrow_schema(schema_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_record_batch(func(group), schema)])

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema_ddl)
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each; an oversized text gets its own slice."""
    return slices_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``max_bytes``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per text, as an Arrow UDF over size-bounded slices."""
    _configure_session(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
            or [func(texts)]
        )

    # Mark as nondeterministic so the optimizer neither duplicates the call nor inlines it in a filter.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()
