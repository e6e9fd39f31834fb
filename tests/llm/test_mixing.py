from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.mixing import (
    MixLevel,
    MixRecipe,
    allocate_leaf_budgets,
    mix_documents,
    plan_mix,
)
from panelcast.llm.settings import DOMAIN_WEIGHTS
from panelcast.session import create_local_dataframe
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, lang string, source string, text string"
LEVELS = [
    MixLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixLevel("lang"),
    MixLevel("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "big"): 10_000,
    ("books", "en", "rare"): 10,
    ("books", "en", "common"): 400,
    ("books", None, "other"): 300,
    ("spam", "en", "ads"): 5_000,
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(
            41, {"big": 20, "rare": 5, "common": 5, "other": 11}, id="no shortage"
        ),
        pytest.param(
            1000, {"big": 500, "rare": 10, "common": 240, "other": 250}, id="to sibling"
        ),
        pytest.param(
            1400, {"big": 700, "rare": 10, "common": 390, "other": 300}, id="to cousin"
        ),
        pytest.param(
            2000, {"big": 1290, "rare": 10, "common": 400, "other": 300}, id="to root"
        ),
        pytest.param(
            10**9, {"big": 10_000, "rare": 10, "common": 400, "other": 300}, id="all"
        ),
    ],
)
def test_unfilled_budget_is_reallocated_to_nearest_leaves(spark, total, expected):
    available_df = create_local_dataframe(
        spark, AVAILABLE_TOKENS.items(), "leaf array<string>, available long"
    )
    budgets_df = allocate_leaf_budgets(
        available_df, MixRecipe(LEVELS, total_tokens=total)
    )
    assert {row.leaf[-1]: row.budget for row in budgets_df.collect()} == expected


ROWS = [
    *[(n, "en", "hot", "x" * (5 + n % 7)) for n in range(300)],
    *[(n, "de", None, "x" * 10) for n in range(300, 310)],
    *[
        (None, None, "odd", "x" * 50),
        (400, None, "odd", "x" * 25),
        (400, None, "odd", "x" * 25),
    ],
    *[
        (401, "en", "hot", None),
        (402, "en", "hot", ""),
        (403, "fr", "tome", "x" * 3_000_000),
    ],
]
RECIPE = MixRecipe(
    [MixLevel("lang"), MixLevel("source")], total_tokens=980, max_epochs=3, seed=7
)


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        documents(spark, ROWS, DOCUMENT_SCHEMA), RECIPE, F.length("text")
    ).collect()


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_reached(spark, plan):
    grouped_docs = (
        documents(spark, ROWS, DOCUMENT_SCHEMA)
        .filter("text != ''")
        .groupBy("doc_id", "source")
    )
    candidates_df = (
        grouped_docs.agg(F.sum(F.length("text")).alias("n"))
        .withColumn("epoch", F.explode(F.lit([0, 1, 2]).cast("array<long>")))
        .orderBy("epoch", F.xxhash64(F.lit(RECIPE.seed), "epoch", "doc_id"))
    )
    tokens_used, expected = Counter(), []
    for doc_id, source, n_tokens, epoch in candidates_df.collect():
        if tokens_used[source] < 245:
            expected.append(
                (doc_id, epoch, n_tokens, min(n_tokens, 245 - tokens_used[source]))
            )
            tokens_used[source] += n_tokens
    actual = [
        (row.doc_id, row.epoch, row.n_tokens, row.tokens_in_budget) for row in plan
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_mix_documents_repeats_rows_as_planned_regardless_of_partitioning(
    spark, plan, spread_out
):
    corpus_df = documents(spark, ROWS[::-1], DOCUMENT_SCHEMA).repartition(5)
    mixed_df = mix_documents(corpus_df, RECIPE, F.length("text"))
    assert mixed_df.dtypes == corpus_df.dtypes
    expected_counts = Counter(row.doc_id for row in plan)
    expected_counts[400] *= 2
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "key")) == {
        (doc_id, "mine"): count for doc_id, count in expected_counts.items()
    }


def test_mix_documents_handles_empty_input(spark):
    recipe = replace(RECIPE, total_tokens=None)
    assert mix_documents(
        documents(spark, [], DOCUMENT_SCHEMA), recipe, F.length("text")
    ).isEmpty()


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="not negative"):
        MixLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="needs a level"):
        MixRecipe([])


def test_source_mix_matches_domain_weights(spark, small_tables):
    tokens_by_domain = (
        queries.source_mix(spark, small_tables)
        .groupBy("domain")
        .sum("tokens_in_budget")
    )
    tokens_by_domain = dict(tokens_by_domain.collect())
    shares = {
        domain: n_tokens / sum(tokens_by_domain.values())
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=1e-5)
