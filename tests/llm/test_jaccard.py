import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import jaccard_join, deduplicate_by_component
from panelcast.llm.jaccard_tiles import (
    build_bitmaps,
    build_group_members,
    mark_dominant_component,
    build_strata,
    assign_tiles,
)
from panelcast.llm.shingles import ShingleSets, SimilaritySettings
from panelcast.session import create_local_dataframe
from panelcast.sources.scratch import Scratch
from tests.llm.corpus import documents, sort_rows, random_text, collect_sorted_tuples


def _shingles(text, n):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    n_shingles = max(len(words) - n + 1, bool(words))
    return {tuple(words[start : start + n]) for start in range(n_shingles)}


def _brute_force_components(rows, similarity):
    shingle_sets = [_shingles(text, similarity.words) for _, text in rows]
    components, n_links = [doc_id for doc_id, _ in rows], [0] * len(rows)
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return sort_rows(
        zip([doc_id for doc_id, _ in rows], map(len, shingle_sets), components, n_links)
    )


def _apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = ["new"] * rng.randrange(2)
    return " ".join(words)


def _make_corpus():
    base_text = random_text(1, 150)
    window_words = random_text(2, 400).split()
    long_text = random_text(3, 420_000)
    boundary_words = [f"limit{n}" for n in range(104)]
    texts = [
        *[_apply_random_edits(base_text, seed, seed % 7) for seed in range(70)],
        *[" ".join(window_words[start : start + 100]) for start in range(0, 300, 12)],
        *[" ".join(boundary_words[:n]) for n in (104, 79, 60)],
        *[
            random_text(4, 60) + " " + random_text(seed, seed % 30)
            for seed in range(100, 140)
        ],
        *[random_text(seed, 3 + seed % 9, vocabulary=2) for seed in range(200, 240)],
        *[
            long_text,
            _apply_random_edits(long_text, 0, 50),
            base_text.upper(),
            "ÉTÉ",
            "été",
            "a  b",
            "A\tb\n",
            "a b c",
        ],
        *[None, None, "", " \n"],
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (-1, "said twice"),
        (-1, "said twice"),
        (None, base_text),
        (None, base_text),
    ]


ROWS = _make_corpus()


@pytest.fixture(scope="module")
def joined(spark):
    return jaccard_join(documents(spark, ROWS))


def test_jaccard_join_matches_brute_force(joined):
    assert collect_sorted_tuples(joined) == _brute_force_components(
        ROWS, SimilaritySettings()
    )


def test_jaccard_join_matches_brute_force_with_small_tiles_and_custom_similarity(
    spark, spread_out
):
    rows = [row for row in ROWS if len(row[1] or "") < 10_000]
    similarity = SimilaritySettings(2, 40)
    rows += [(-2, random_text(1, 140)), (-2, random_text(1, 140).upper())]
    joined_df = jaccard_join(documents(spark, rows), similarity, block_weight=5_000)
    assert collect_sorted_tuples(joined_df) == _brute_force_components(rows, similarity)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(2, 40)]
)
def test_components_are_unchanged_when_link_counting_is_disabled(spark, similarity):
    rows = [row for row in ROWS if len(row[1] or "") < 10_000]
    joined_df = jaccard_join(
        documents(spark, rows), similarity, block_weight=500, count_links=False
    )
    assert collect_sorted_tuples(joined_df) == sort_rows(
        row[:3] for row in _brute_force_components(rows, similarity)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark, joined):
    corpus_df = documents(spark, ROWS)
    deduplicated_df = deduplicate_by_component(corpus_df, joined)
    component_ids = {component for _, _, component, _ in collect_sorted_tuples(joined)}
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "size") == sort_rows(
        (doc_id, "mine") for doc_id in [*component_ids, None]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_jaccard_join_handles_empty_input(spark, count_links):
    assert jaccard_join(documents(spark, []), count_links=count_links).isEmpty()


def test_bitmaps_upper_bound_overlap_and_prune_dissimilar_pairs():
    texts = [
        random_text(0, 200),
        _apply_random_edits(random_text(0, 200), 1, 5),
        random_text(9, 200),
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    hamming_distances = np.bitwise_count(
        build_bitmaps(shingle_sets) ^ build_bitmaps(shingle_sets)[0]
    ).sum(axis=1, dtype=int)
    max_overlap = (shingle_sets.sizes + shingle_sets.sizes[0] - hamming_distances) // 2
    assert all(
        max_overlap
        >= [len(_shingles(texts[0], 5) & _shingles(text, 5)) for text in texts]
    )
    assert SimilaritySettings().reached(
        max_overlap, shingle_sets.sizes, shingle_sets.sizes[0]
    ).tolist() == [True, True, False]


def _make_single_group(spark, n_nodes, size_expr):
    columns = ["id AS node", f"{size_expr} AS size", "array(0L) AS leaders"]
    return build_group_members(
        spark.range(n_nodes).selectExpr(*columns), SimilaritySettings()
    )


def _nodes_by_tile(members_df, block_weight, adjacent_only=False):
    tiles = assign_tiles(
        members_df, build_strata(members_df, block_weight), adjacent_only
    ).toPandas()
    return tiles.groupby(["stratum", "block", "other_stratum", "other_block"])["node"]


def test_large_group_is_split_into_bounded_tiles_stratified_by_size(spark):
    nodes = _nodes_by_tile(
        _make_single_group(spark, 3000, "if(id < 9, 750, 50)"), block_weight=90_000
    )
    assert nodes.size().max() < 750
    assert not ((nodes.min() < 9) & (nodes.max() >= 9)).any()


def test_adjacent_only_assigns_each_member_to_at_most_three_tiles(spark):
    nodes = _nodes_by_tile(
        _make_single_group(spark, 3000, 50), block_weight=9_000, adjacent_only=True
    )
    assert nodes.ngroups == 100 + 99
    assert nodes.size().sum() <= 3 * 3000


def test_only_members_outside_dominant_component_are_replicated_across_tiles(spark):
    labels_df = spark.range(2, 3000).selectExpr(
        "id AS node", "if(id < 4, 2L, 4L) AS label"
    )
    with Scratch(spark) as scratch:
        nodes = _nodes_by_tile(
            mark_dominant_component(
                _make_single_group(spark, 3000, 50), labels_df, scratch
            ),
            9_000,
        )
    tiles = nodes.agg(set)
    assert len(tiles) == 100 + 1
    assert all(tile >= {0, 1, 2, 3} for tile in tiles)
    assert sorted(node for tile in tiles for node in tile if node >= 4) == list(
        range(4, 3000)
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, spread_out
):
    edges = [(n, n + 1) for n in range(60)] + [(1000, n) for n in range(1001, 1300)]
    with Scratch(spark) as scratch:
        labels = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert len(labels) == 361
    assert len({(node < 1000, label) for node, label in labels.items()}) == 2
    assert labels[0] != labels[1000]
