"""Write a corpus as a single stream of bit-packed token IDs, and read it back.

The stream is split into files in the ``packed_file`` format. A Parquet manifest in the same
directory records each file's offset in the stream. The manifest is written last, so a directory
without one is incomplete.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import to_binary_array
from panelcast.llm.files import create_file, qualify_uri, make_output_folder, open_file
from panelcast.llm.packed_file import PackedReader, PackedWriter, bit_width
from panelcast.llm.tasks import map_batches, slice_batches
from panelcast.llm.tokenizing import Encoding
from panelcast.operators.ordering import RANGE_COLUMN, with_running_totals
from panelcast.session import get_shuffle_parallelism
from panelcast.sources.scratch import Scratch

MANIFEST_COLUMNS = "file string, start long, n_tokens long, n_documents long"


def write_tokens(
    documents_df: DataFrame,
    output_dir: str,
    encoding: Encoding,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize ``text``, write the tokens in ascending ``doc_id`` order and return the manifest.

    Documents are range-partitioned by ID in a single shuffle. Each task encodes its partition and
    writes files of about ``file_bytes``; a retried task rewrites the same files. ``output_dir``
    must be new or empty and accessible to all executors.

    Null or empty text encodes to just the end-of-text ID, and long texts are never truncated. All
    rows are written, including duplicates: null IDs sort first, and ties are broken by a hash of
    the text. Empty input yields an empty manifest. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    output_dir = make_output_folder(spark, output_dir)
    get_encoder = encoding.shared(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        blocks = slice_batches(batches)
        for file_index, first_block in enumerate(blocks):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}.ids"
            with create_file(f"{output_dir}/{file_name}") as stream:
                writer = PackedWriter(stream, bit_width(get_encoder().largest_id))
                for block in chain([first_block], blocks):
                    writer.add_block(
                        block["doc_id"], *get_encoder().encode(block["text"])
                    )
                    if writer.n_bytes >= file_bytes:
                        break
                writer.finish()
            yield [partition_id], [file_name], [writer.n_ids], [writer.n_documents]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = (
        documents_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema_ddl = f"{RANGE_COLUMN} int, file string, n_tokens long, n_documents long"
    with Scratch(spark) as scratch:
        files_df = scratch.store(map_batches(sorted_df, write_partition, schema_ddl))
        totals_df = with_running_totals(files_df, [], ["file"], ["n_tokens"])
        start = (F.col("running_n_tokens") - F.col("n_tokens")).alias("start")
        totals_df.select("file", start, "n_tokens", "n_documents").write.parquet(
            f"{output_dir}/manifest"
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the manifest: one row per file with its name, start offset, token and document counts."""
    return spark.read.schema(MANIFEST_COLUMNS).parquet(f"{token_dir}/manifest")


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Unpack the files into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the document's token offset in the stream. ``ids`` holds little-endian unsigned
    32-bit integers that can be loaded with ``numpy.frombuffer``.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{token_dir}/{entry['file']}") as file:
                for doc_ids, token_ids, offsets in PackedReader(file).blocks():
                    ids_per_document = to_binary_array(token_ids, offsets - offsets[0])
                    yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                        offsets
                    ), ids_per_document

    manifest_df = read_manifest(spark, token_dir).select("file", "start")
    token_dir = qualify_uri(spark, token_dir)
    n_partitions = max(1, min(manifest_df.count(), get_shuffle_parallelism(spark)))
    schema_ddl = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(manifest_df.repartition(n_partitions), read_files, schema_ddl)


def token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column from ``read_tokens`` with a CRC-32 to verify or compare outputs."""
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
