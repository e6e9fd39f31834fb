"""Generate small candidate groups for the Jaccard join, with no false negatives.

1. Pruning: a set cannot link if too many of its shingles are unique to it. This eliminates most of
   a corpus at the cost of shuffling a few bytes per shingle.
2. Prefix filtering: order shingles globally, rarest first. Two linked sets share a shingle in a
   short prefix of both, and boilerplate is too frequent to appear in many prefixes.
3. Blocking: sets that share a prefix shingle get the same blocking key (``leader``), their minimum
   node id. Near-duplicates share many shingles but few keys, so they are paired a few times
   instead of once per shingle.

Both counts use only the *probed* shingles: those in the lower half of the hash range, plus any
needed to fill a prefix. Probed shingles sort first, so the filters remain exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    from_binary_array,
    parent_indices,
    run_start_mask,
    to_binary_array,
)
from panelcast.llm.shingles import ShingleSets, SimilaritySettings
from panelcast.llm.tasks import map_batches, map_groups, slice_batches
from panelcast.session import get_shuffle_parallelism
from panelcast.sources.scratch import Scratch

SHINGLES_PER_BUCKET = 4_000_000
# Sentinel set key for a shingle already known to occur in multiple sets.
SHARED = 0


def _pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> list:
    """Return one row per bucket, with its values from each column packed as raw bytes."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(run_starts, len(order))
    return [
        buckets[order[run_starts]],
        *[to_binary_array(column[order], offsets) for column in columns],
    ]


def _find_singletons(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and the distinct duplicated values."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_last = np.roll(is_first, -1)
    is_singleton = np.zeros(len(values), bool)
    is_singleton[order] = is_first & is_last
    return is_singleton, values[order[is_first & ~is_last]]


def count_unique_shingles(
    texts: DataFrame, n_shingles: int, similarity: SimilaritySettings
) -> DataFrame:
    """Count the probed shingles unique to each set (``n_private``), grouped by ``key``.

    ``key`` is the first half of the set's digest. Within a bucket, a shingle is identified by 32
    more bits of its hash. A collision can only make it look shared, so the count is a lower bound.
    Each shingle is emitted once per batch, however many texts contain it. ``n_shingles`` is the
    corpus total and determines the number of buckets.
    """
    n_buckets = max(
        get_shuffle_parallelism(texts.sparkSession), n_shingles // SHINGLES_PER_BUCKET
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.words)
            keys = sets.digests()[:, 0]
            set_indices = parent_indices(sets.offsets)
            is_first_copy = np.zeros(len(sets), bool)
            is_first_copy[np.unique(keys, return_index=True)[1]] = True
            probed = np.flatnonzero((sets.values < 0) & is_first_copy[set_indices])
            is_singleton, duplicates = _find_singletons(sets.values[probed])
            shingles = np.append(sets.values[probed[is_singleton]], duplicates)
            set_keys = np.append(
                keys[set_indices[probed[is_singleton]]],
                np.full(len(duplicates), SHARED),
            )
            yield _pack_by_bucket(
                (shingles >> 32) % n_buckets, shingles.astype(np.int32), set_keys
            )

    def count_in_bucket(bucket: pa.Table) -> list:
        is_singleton, _ = _find_singletons(
            from_binary_array(bucket["shingles"], np.int32)[0]
        )
        set_keys = from_binary_array(bucket["keys"], np.int64)[0][is_singleton]
        keys, counts = np.unique(set_keys[set_keys != SHARED], return_counts=True)
        return _pack_by_bucket(keys % n_buckets, keys, counts.astype(np.int32))

    def sum_counts(bucket: pa.Table) -> tuple:
        keys, key_indices = np.unique(
            from_binary_array(bucket["keys"], np.int64)[0], return_inverse=True
        )
        counts = from_binary_array(bucket["counts"], np.int32)[0]
        return keys, np.bincount(key_indices, counts).astype(np.int64)

    bucketed = map_batches(
        texts, bucket_shingles, "bucket long, shingles binary, keys binary"
    )
    partial_schema = "bucket long, keys binary, counts binary"
    partial_counts = map_groups(bucketed, ["bucket"], count_in_bucket, partial_schema)
    return map_groups(
        partial_counts, ["bucket"], sum_counts, "key long, n_private long"
    )


def compute_blocking_keys(
    sets: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Return the sorted blocking keys (``leaders``) of each ``node`` that may link.

    Linked nodes share at least one key. ``sets`` contains ``node``, ``size`` and the sorted
    ``shingles``. Aggregates are materialized before being joined back, so that adaptive query
    execution can split the skewed partitions of frequent shingles.
    """
    prefix_length = F.expr(f"size * {100 - similarity.percent} div 100 + 1").cast("int")
    in_lower_half = F.col("shingle") < 0
    probed = (
        sets.select("node", prefix_length.alias("length"), F.posexplode("shingles"))
        .withColumnRenamed("col", "shingle")
        .filter(in_lower_half | (F.col("pos") < F.col("length")))
        .drop("pos")
    )
    counts = scratch.store(
        probed.filter(in_lower_half).groupBy("shingle").count().filter("count > 1")
    )

    frequency = (
        F.when(in_lower_half, F.coalesce("count", F.lit(1)))
        .otherwise(2**63 - 1)
        .alias("rarity")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct(frequency, "shingle")))
    prefixes = scratch.store(
        probed.join(counts.hint("shuffle_hash"), "shingle", "left")
        .repartition("node")
        .groupBy("node", "length")
        .agg(sorted_shingles.alias("in_order"))
        .select("node", F.inline(F.slice("in_order", 1, "length")))
        .filter(F.col("rarity") > 1)
        .drop("rarity")
    )
    shingle_keys = prefixes.groupBy("shingle").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_keys = scratch.store(shingle_keys.filter(F.col("n") > 1).drop("n"))
    node_keys = (
        prefixes.join(shared_keys, "shingle").select("node", "leader").distinct()
    )
    return node_keys.groupBy("node").agg(
        F.sort_array(F.collect_list("leader")).alias("leaders")
    )
