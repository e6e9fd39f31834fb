"""Mix sources to target weights using hierarchical token budgets, e.g. domain, language, source.

A node's capacity is ``max_epochs`` times the tokens in its subtree. Each parent splits its budget
among its children by weight, and any shortfall is redistributed to the child's siblings. It reaches
the parent's siblings only when all children are at capacity. Each leaf then samples documents until
its budget is met, epoch by epoch, with a separate seeded shuffle for each epoch.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_range_ids, with_running_totals
from panelcast.sources.scratch import Scratch, broadcast_if_small, materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the column that identifies its nodes and their relative weights.

    Null or unlisted names get the ``default`` weight. A weight of 0 excludes the whole subtree.
    If the documents lack the column, ``names`` is an expression that derives it from other columns.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    names: Column | None = None

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight(self, name: Column) -> Column:
        """Return the weight of the node called ``name``."""
        cases = [
            F.when(name == key, float(weight)) for key, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """The hierarchy levels, from top to bottom, and the total token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens. It is
    capped at what the corpus can supply in ``max_epochs``.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError("a recipe needs a level, and no amount may be negative")

    def leaf(self) -> Column:
        """Return a document's leaf path as an array with one node name per level."""
        names = [
            F.col(lv.column) if lv.names is None else lv.names for lv in self.levels
        ]
        return F.array(*[name.cast("string") for name in names])


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split ``parent_budget`` by water-filling: each child gets ``min(capacity, rate * weight)``.

    Children saturate in order of capacity per unit weight. Each child gives a candidate rate by
    assuming that all earlier children are saturated, and the largest candidate is the true rate.
    Budgets are rounded to whole tokens with the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    fill_order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    saturated = F.sum("capacity").over(
        fill_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_order = siblings.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("node")
    )
    active_weight = F.sum("weight").over(
        reverse_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_room = F.col("whole") < F.col("capacity")
    by_fraction = siblings.orderBy(
        has_room.desc(), F.desc(F.col("exact") - F.col("whole")), "node"
    )
    unallocated = F.col("parent_budget") - F.sum("whole").over(siblings)
    round_up = has_room & (F.row_number().over(by_fraction) <= unallocated)
    rate = (F.col("parent_budget") - F.coalesce(saturated, F.lit(0))) / active_weight
    return (
        children_df.withColumn("rate", rate)
        .withColumn(
            "exact", F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
        )
        .withColumn("whole", F.floor("exact"))
        .select("node", (F.col("whole") + round_up.cast("long")).alias("budget"))
    )


def allocate_leaf_budgets(supply_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add a ``budget`` column to a table of ``leaf`` paths and their ``available`` tokens.

    Leaves with zero weight or zero capacity are dropped.
    """
    total = recipe.total_tokens
    if total is None:
        total = int(
            recipe.corpus_share * (supply_df.agg(F.sum("available")).first()[0] or 0)
        )
    leaves_df = supply_df.withColumn(
        "capacity", F.floor(F.col("available") * recipe.max_epochs)
    )
    leaves_df = leaves_df.filter(F.col("capacity") > 0)
    for depth, level in enumerate(recipe.levels):
        leaves_df = leaves_df.filter(level.weight(F.col("leaf")[depth]) > 0)

    budgets_df = None
    for depth, level in enumerate(recipe.levels):
        children_df = (
            leaves_df.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", level.weight(F.col("node")[depth]))
        )
        if budgets_df is None:
            children_df = children_df.withColumn(
                "parent_budget", F.lit(total).cast("long")
            )
        else:
            children_df = children_df.join(
                budgets_df.toDF("parent", "parent_budget"), "parent"
            )
        budgets_df = _allocate_sibling_budgets(children_df)
    return supply_df.join(budgets_df.toDF("leaf", "budget"), "leaf")


def plan_mix(documents: DataFrame, recipe: MixRecipe, token_count: Column) -> DataFrame:
    """Return the sampling plan, with one row per sampled document and epoch.

    The columns are ``doc_id``, the level columns, ``epoch``, ``n_tokens``, ``tokens_in_budget`` and
    ``leaf_budget``. ``token_count`` gives a document's size. Documents are never truncated, so a
    leaf can exceed its budget by less than its last document; ``tokens_in_budget`` counts the
    tokens that fit. The plan depends on the rows and the seed, not on partitioning.

    Null is a valid node name and id. Documents with a null or non-positive size are never sampled.
    Rows with the same id in the same leaf count as one document with their sizes summed. Empty
    input gives an empty plan. Other columns are ignored.
    """
    sized_df = documents.select(
        "doc_id", recipe.leaf().alias("leaf"), token_count.alias("n_tokens")
    )
    doc_tokens_df = (
        sized_df.filter(F.col("n_tokens") > 0)
        .groupBy("leaf", "doc_id")
        .agg(F.sum("n_tokens").cast("long").alias("n_tokens"))
    )
    with Scratch(documents.sparkSession) as scratch:
        doc_tokens_df = scratch.store(doc_tokens_df)
        supply_df = scratch.store(
            doc_tokens_df.groupBy("leaf").agg(F.sum("n_tokens").alias("available"))
        )
        budgets_df = scratch.store(allocate_leaf_budgets(supply_df, recipe))
        # Full epochs include every document, so only the last epoch's order matters.
        shuffled_df = (
            doc_tokens_df.join(broadcast_if_small(budgets_df), "leaf")
            .withColumn("last_epoch", F.expr("budget div available"))
            .withColumn("turn", F.xxhash64(F.lit(recipe.seed), "last_epoch", "doc_id"))
        )
        ranged_df = with_range_ids(shuffled_df, "leaf", "turn", "doc_id")

    cumulative_df = with_running_totals(
        ranged_df, ["leaf"], ["turn", "doc_id"], ["n_tokens"]
    )
    remaining = F.col("budget") % F.col("available") - (
        F.col("running_n_tokens") - F.col("n_tokens")
    )
    n_epochs = F.col("last_epoch") + (remaining > 0).cast("long")
    samples_df = cumulative_df.filter(n_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
    )
    capped_tokens = F.when(
        F.col("epoch") == F.col("last_epoch"), F.least(remaining, "n_tokens")
    )
    return samples_df.select(
        "doc_id",
        *[
            F.col("leaf")[depth].alias(level.column)
            for depth, level in enumerate(recipe.levels)
        ],
        "epoch",
        "n_tokens",
        capped_tokens.otherwise(F.col("n_tokens")).alias("tokens_in_budget"),
        F.col("budget").alias("leaf_budget"),
    )


def mix_documents(
    documents: DataFrame, recipe: MixRecipe, token_count: Column
) -> DataFrame:
    """Return the documents with all columns, each repeated as often as ``plan_mix`` samples it."""

    def build_join_key(leaf: Column) -> Column:
        return F.struct("doc_id", F.xxhash64(F.to_json(leaf)).alias("leaf")).alias(
            "key"
        )

    planned_leaf = F.array(*[level.column for level in recipe.levels])
    counts_df = materialize(
        plan_mix(documents, recipe, token_count)
        .groupBy(build_join_key(planned_leaf))
        .count()
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), build_join_key(recipe.leaf())
    )
    sampled_df = keyed_df.join(broadcast_if_small(counts_df), "key")
    return sampled_df.select(
        F.inline(F.array_repeat("row", F.col("count").cast("int")))
    )
