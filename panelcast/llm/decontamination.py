"""Detect benchmark contamination in a corpus using a distributed positional inverted index.

The index is partitioned by document: each row is a self-contained ``postings`` segment. Building
it needs no shuffle, frequent terms add no skew beyond that of the text itself, and a stored index
can be queried with any later benchmark without rescanning the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    from_binary_array,
    offsets_of,
    to_binary_array,
    to_list_array,
)
from panelcast.llm.postings import Segment, Windows
from panelcast.llm.tasks import LARGE_ROW_OPTIONS, map_batches, slice_batches
from panelcast.llm.words import ALPHANUMERIC_RULE
from panelcast.session import get_shuffle_parallelism
from panelcast.sources.scratch import broadcast_if_small, materialize

INDEX_COLUMNS = (
    "doc_ids array<long>, doc_lengths binary, terms binary, term_lengths binary,"
    " term_counts binary, positions binary"
)
NUMBER = np.dtype("<u4")
BLOCK_BYTES = 1 << 20
MAX_BROADCAST_BLOCKS = 32


def build_index(
    documents: DataFrame, folder: str, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Index the full ``text`` of each document, write the index to a new ``folder`` and return it.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null or empty
    text has no words, and a text larger than ``segment_bytes`` gets its own segment. Empty input
    produces an empty index. Other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, segment_bytes):
            segment = Segment.of(ALPHANUMERIC_RULE.split(batch["text"]))
            term_bytes, term_byte_offsets = from_binary_array(segment.terms, np.uint8)
            arrays = [
                np.diff(segment.doc_offsets).astype(NUMBER),
                term_bytes,
                np.diff(term_byte_offsets).astype(NUMBER),
                np.diff(segment.term_offsets).astype(NUMBER),
                segment.positions.astype(NUMBER),
            ]
            doc_ids = to_list_array(batch["doc_id"], [0, len(batch)])
            yield [
                doc_ids,
                *[to_binary_array(values, [0, len(values)]) for values in arrays],
            ]

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    segments = map_batches(texts, build_segments, INDEX_COLUMNS)
    segments_with_id = segments.withColumn("segment", F.monotonically_increasing_id())
    segments_with_id.write.options(**LARGE_ROW_OPTIONS).parquet(folder)
    return read_index(documents.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by ``build_index``."""
    return spark.read.schema(f"{INDEX_COLUMNS}, segment long").parquet(folder)


def _segment_from_row(row: pa.RecordBatch) -> Segment:
    def read_uint32(column: str) -> np.ndarray:
        return from_binary_array(row[column], NUMBER)[0]

    terms = to_binary_array(
        from_binary_array(row["terms"], np.uint8)[0],
        offsets_of(read_uint32("term_lengths")),
    )
    term_offsets, doc_offsets = map(
        offsets_of, [read_uint32("term_counts"), read_uint32("doc_lengths")]
    )
    return Segment(terms, term_offsets, read_uint32("positions"), doc_offsets)


def _join_benchmark_blocks(
    index: DataFrame, benchmark: DataFrame, block_bytes: int
) -> DataFrame:
    """Join every segment with every benchmark block of about ``block_bytes``.

    Up to ``MAX_BROADCAST_BLOCKS`` blocks are broadcast. Above that, a salted join is used: blocks
    are replicated for each salt value (``lane``) and segments are hashed across those values.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks = n_bytes // block_bytes + 1
    blocks = items.groupBy(
        F.pmod(F.hash("item_id", "text"), n_blocks).alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("item_id", "text"))).alias("items"))
    exploded_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        return exploded_index.join(F.broadcast(blocks), "block", "left")
    n_salts = get_shuffle_parallelism(index.sparkSession)
    salted_blocks = blocks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_index = exploded_index.withColumn("lane", F.pmod(F.hash("segment"), n_salts))
    return salted_index.join(salted_blocks, ["block", "lane"], "left")


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``matches`` for each indexed document.

    A match is ``(start, end, item_id)``: the zero-based, end-exclusive word span covered by
    overlapping occurrences of that item's windows. A window is ``window_size`` consecutive words
    of an item's ``text``, or the whole item if it is shorter. With ``slop`` 0 it must occur as an
    exact phrase; otherwise up to ``slop`` other words may appear between its words.

    Items with no words or a null ``item_id`` match nothing, and duplicate items count once.
    """
    if window_size < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last_block = None
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            if row["block"] != last_block:
                last_block, (item_ids, texts) = (
                    row["block"],
                    row["items"].flatten().flatten(),
                )
                windows = Windows.of(ALPHANUMERIC_RULE.split(texts), window_size)
            segment = _segment_from_row(row)
            spans = segment.search(windows, slop)
            item_indices, starts, ends = spans[:, np.argsort(spans[1])]
            doc_starts = segment.doc_offsets[segment.document_at(starts)]
            matches = pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts, item_ids.take(item_indices)],
                ["start", "end", "item_id"],
            )
            n_words = np.diff(segment.doc_offsets)
            yield (
                pa.repeat(row["segment"][0], len(n_words)),
                np.arange(len(n_words)),
                row["doc_ids"].flatten(),
                n_words,
                to_list_array(matches, np.searchsorted(starts, segment.doc_offsets)),
            )

    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        "segment long, place long, doc_id long, n_words long,"
        f" matches array<struct<start:long,end:long,item_id:{item_type}>>"
    )
    block_matches = map_batches(
        _join_benchmark_blocks(index, benchmark, block_bytes), search_segments, schema
    )
    return (
        block_matches.groupBy("segment", "place", "doc_id", "n_words")
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
        .drop("segment", "place")
    )


def _count_covered_words(matches: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], match["start"]), max_end
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, make_state(zero, zero), merge_match, lambda acc: acc["covered"]
    )


def add_contamination_columns(doc_matches: DataFrame) -> DataFrame:
    """Add ``n_hit`` (matched words), ``item_ids`` and ``contaminated`` to ``find_matches`` output."""
    return doc_matches.withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "item_ids": F.sort_array(F.array_distinct("matches.item_id")),
            "contaminated": F.size("matches") > 0,
        }
    )


def drop_contaminated(documents: DataFrame, doc_matches: DataFrame) -> DataFrame:
    """Drop documents with a match, along with all rows sharing their ``doc_id`` (null-safe)."""
    contaminated_ids = materialize(
        doc_matches.filter(F.size("matches") > 0).select("doc_id").distinct()
    )
    join_condition = documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return documents.join(
        broadcast_if_small(contaminated_ids), join_condition, "left_anti"
    )
