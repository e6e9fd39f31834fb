"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Texts with identical shingle sets are first collapsed into one node. ``jaccard_candidates`` blocks
the nodes into candidate groups, ``jaccard_tiles`` compares each group in size-banded tiles, and
``components`` finds the connected components of the resulting links. The only approximation is
that shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import to_list_array
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_candidates import (
    compute_blocking_keys,
    count_unique_shingles,
)
from panelcast.llm.jaccard_tiles import (
    BLOCK_WEIGHT,
    compare_tiles,
    find_hot_keys,
    build_group_members,
    mark_dominant_component,
    build_strata,
    assign_tiles,
)
from panelcast.llm.shingles import ShingleSets, SimilaritySettings
from panelcast.llm.tasks import map_batches, slice_batches
from panelcast.sources.scratch import Scratch, broadcast_if_small, materialize

# The two halves of a shingle set's digest.
_DIGEST_COLUMNS = ["key", "check"]


def _compute_set_digests(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size`` and digest of its shingle set."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.words)
            yield batch["doc_id"], sets.sizes, *sets.digests().T

    return map_batches(
        texts, digest_batches, "doc_id long, size long, key long, check long"
    )


def _build_nodes(digests: DataFrame) -> DataFrame:
    """Build one node per distinct non-empty set, with its row count and minimum ``doc_id``."""
    return (
        digests.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _filter_candidate_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Return the nodes that overlap the rest of the corpus enough to link, with ``shingles``."""
    n_shingles = nodes.agg(F.sum("size")).first()[0] or 0
    nodes_with_counts = nodes.join(
        count_unique_shingles(texts, n_shingles, similarity), "key", "left"
    )
    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    # Sets with colliding keys were counted together, so their count cannot be used for pruning.
    has_collision = F.count("*").over(Window.partitionBy("key")) > 1
    may_link = (
        similarity.reached(max_overlap, F.col("size"), max_overlap) | has_collision
    )
    candidates = scratch.store(
        nodes_with_counts.withColumn("may_link", may_link).filter("may_link")
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.words)
            yield *sets.digests().T, to_list_array(sets.values, sets.offsets)

    candidate_ids = broadcast_if_small(
        candidates.select(F.col("first_id").alias("doc_id"))
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").select("text")
    sets = map_batches(
        candidate_texts, shingle_batches, "key long, check long, shingles array<long>"
    )
    candidate_sets = sets.dropDuplicates(_DIGEST_COLUMNS).join(
        candidates, _DIGEST_COLUMNS
    )
    return scratch.store(candidate_sets.select("node", "size", "n_rows", "shingles"))


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select("node", "root").filter("node != root")


def _find_links(
    sets: DataFrame,
    similarity: SimilaritySettings,
    scratch: Scratch,
    block_weight: int,
    spanning: bool,
) -> DataFrame:
    """Find all links with ``compare_tiles`` or, if ``spanning``, enough to preserve connectivity.

    In spanning mode the first pass compares only adjacent blocks, which connects most of a large
    near-duplicate cluster. A second pass compares the members outside the group's largest
    component with every other member, so no connection is lost.
    """

    def compute_tile_links(tiles: DataFrame) -> DataFrame:
        tiles_with_sets = scratch.store(tiles).join(sets, "node")
        return scratch.store(compare_tiles(tiles_with_sets, similarity, spanning))

    keyed_nodes = compute_blocking_keys(sets, similarity, scratch).join(
        sets.select("node", "size"), "node"
    )
    members = scratch.store(build_group_members(keyed_nodes, similarity))
    strata = scratch.store(build_strata(members, block_weight))
    links = compute_tile_links(assign_tiles(members, strata, adjacent_only=spanning))
    hot_keys = find_hot_keys(strata)
    if not spanning or hot_keys.isEmpty():
        return links

    labels = scratch.store(connected_components(_links_to_edges(links), scratch))
    members = scratch.store(
        mark_dominant_component(members.join(hot_keys, "leader"), labels, scratch)
    )
    strata = scratch.store(build_strata(members, block_weight))
    return links.unionByName(compute_tile_links(assign_tiles(members, strata)))


def jaccard_join(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_weight: int = BLOCK_WEIGHT,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including its own,
    and ``n_links`` counts the other rows it links to directly. The full text is split on ASCII
    whitespace, with A to Z lowercased. ``block_weight`` limits the shingles per block (half a
    tile) and does not affect the result.

    Counting links is quadratic in the size of a group of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found without
    comparing texts that are already connected.

    A null or blank text has no shingles and no links. Duplicate rows are all returned and link to
    each other. A row with a null id has no links and a null component. The similarity threshold is
    inclusive. Empty input produces empty output. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        digests = scratch.store(_compute_set_digests(texts, similarity))
        nodes = scratch.store(_build_nodes(digests))
        sets = _filter_candidate_sets(texts, nodes, similarity, scratch)
        links = _find_links(
            sets, similarity, scratch, block_weight, spanning=not count_links
        )

        linked_nodes = scratch.store(
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(connected_components(_links_to_edges(links), scratch), "node")
            .join(nodes.select("node", "first_id"), "node")
        )
        component_ids = scratch.store(
            linked_nodes.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
        )
        node_results = nodes.join(
            linked_nodes.drop("first_id").join(component_ids, "label"), "node", "left"
        )

        doc_results = digests.join(node_results, [*_DIGEST_COLUMNS, "size"], "left")
        has_id = F.col("doc_id").isNotNull()
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("n_rows") - 1, F.lit(0)
        )
        result = doc_results.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_id, F.coalesce("smallest_id", "first_id", "doc_id")).alias(
                "component_id"
            ),
            F.when(has_id, n_links).otherwise(0).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"))


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` equals their ``component_id``.

    ``components`` is the output of ``jaccard_join``. Rows with the same id and text are
    deduplicated. Rows with a null id are all kept.
    """
    id_status = components.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    id_status = id_status.agg(
        F.bool_or(F.expr("doc_id = component_id")).alias("stays"), F.count("*")
    )
    flagged_ids = materialize(
        id_status.toDF("doc_id", "stays", "n_rows").filter("not stays or n_rows > 1")
    )
    unflagged_docs = documents.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = broadcast_if_small(flagged_ids.filter("stays").select("doc_id"))
    duplicate_docs = documents.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = unflagged_docs.unionByName(
        duplicate_docs.dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.select(*[f"`{name}`" for name in documents.columns])
