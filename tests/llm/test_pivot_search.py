import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import pivot_search
from panelcast.llm.pivot_index import IndexSettings, build_pivot_index, quantise
from panelcast.llm.pivot_search import search_top_k
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_BLOCK_SETTINGS = IndexSettings(
    n_pivots=12, n_annuli=3, sample_rows=200, block_rows=20
)


def _brute_force_top_k(rows, queries, k):
    def dot_product(left, right):
        return sum(a * b for a, b in zip_longest(left, right, fillvalue=0))

    return sort_rows(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-dot_product(query, vector), candidate_id)
                for candidate_id, vector in rows
                if candidate_id != query_id
            )[:k],
            1,
        )
    )


def _make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.eye(6, dtype=int)[rng.integers(6, size=n_rows)]
    return list(enumerate((centroids + rng.integers(-30, 30, (n_rows, 6))).tolist()))


def test_search_matches_brute_force_on_edge_cases(spark, spread_out):
    scattered_vectors = (
        np.random.default_rng(1).integers(-3, 4, (150, 6)) * np.arange(150)[:, None]
    )
    rows = _make_clustered_vectors(300) + list(
        enumerate(scattered_vectors.tolist(), 300)
    )
    rows += [(n, [0, 0, 0, 0, 0, -2000]) for n in range(500, 700)]
    rows += [(700, [0] * 6), (710, [900]), (720, []), rows[0]]
    invalid_rows = [
        (None, [5000] * 6),
        (800, None),
        (810, [5000, None]),
        (820, [2**40] * 6),
    ]
    vectors_df = documents(spark, rows + invalid_rows, VECTOR_SCHEMA)
    top_k_df = search_top_k(
        build_pivot_index(vectors_df, SMALL_BLOCK_SETTINGS),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
    )
    assert collect_sorted_tuples(top_k_df) == _brute_force_top_k(
        rows, [row for row in rows if row[0] % 10 == 0], 5
    )


def test_bounds_prune_most_blocks_for_clustered_vectors(spark, monkeypatch):
    original_probes = pivot_search._probes
    probe_counts = []

    def spy_probes(*args):
        probe_counts.append(original_probes(*args).count())
        return original_probes(*args)

    monkeypatch.setattr(pivot_search, "_probes", spy_probes)
    rows = _make_clustered_vectors(1200)
    index = build_pivot_index(
        documents(spark, rows, VECTOR_SCHEMA), SMALL_BLOCK_SETTINGS
    )
    top_k_df = search_top_k(index, documents(spark, rows[:1], VECTOR_SCHEMA), 5)
    assert collect_sorted_tuples(top_k_df) == _brute_force_top_k(rows, rows[:1], 5)
    assert sum(probe_counts) < index.blocks.count() / 2


@pytest.mark.parametrize("n_rows", [0, 3])
def test_search_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(
    spark, n_rows
):
    rows = [(n, [2_000_000_001, n + 1]) for n in range(n_rows)]
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_tuples(
        search_top_k(build_pivot_index(vectors_df), vectors_df, 5)
    ) == _brute_force_top_k(rows, rows, 5)


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], [1e30], None]
    embeddings_df = documents(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    quantised = collect_sorted_tuples(
        embeddings_df.select("vec_id", quantise(F.col("embedding"), 256))
    )
    assert [vector for _, vector in quantised] == [[128, -1], *[None] * 5]
