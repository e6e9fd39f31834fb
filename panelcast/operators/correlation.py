"""Pearson correlations with pairwise deletion: each pair uses all rows where both are non-null."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import create_local_dataframe


def _sql_array(expressions: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def compute_pairwise_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n_rows`` and ``correlation`` (null if either column is constant) for each pair.

    Rows are pre-aggregated by null bitmask, which costs one multiplication per row and pair.
    Each pair then combines the few groups in which both of its columns are non-null. Measures are
    mean-centred first, so that a large mean causes no precision loss in the sums of products.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs = [(columns.index(a), columns.index(b)) for a, b in pairs]
    product_pairs = sorted(
        {(min(pair), max(pair)) for pair in index_pairs if pair[0] != pair[1]}
    )
    product_pairs = [(i, i) for i in range(len(columns))] + product_pairs

    measures = [
        name for name, dtype in rows.dtypes if name in columns and dtype == "double"
    ]
    means = dict(
        zip(
            measures,
            rows.agg(_sql_array([f"avg({name})" for name in measures])).first()[0],
        )
    )
    centred = [f"({name} - {means.get(name) or 0.0!r}D)" for name in columns]
    null_mask = " + ".join(
        f"int({name} IS NULL) * {2**i}" for i, name in enumerate(columns)
    )
    partial_aggs = rows.groupBy(F.expr(null_mask)).agg(
        F.count("*").alias("n"),
        _sql_array([f"min(double({name}))" for name in columns]).alias("lows"),
        _sql_array([f"max(double({name}))" for name in columns]).alias("highs"),
        _sql_array([f"sum({expr})" for expr in centred]).alias("sums"),
        _sql_array(
            [f"sum({centred[i]} * {centred[j]})" for i, j in product_pairs]
        ).alias("products"),
    )

    pair_lookups = _sql_array(
        [
            f"struct({pair_no} AS pair_no, {a} AS a, {b} AS b,"
            f" {product_pairs.index((min(a, b), max(a, b)))} AS ab)"
            for pair_no, (a, b) in enumerate(index_pairs)
        ]
    )

    def co_moment(a: str, b: str, ab: str) -> Column:
        return F.expr(f"sum(products[{ab}]) - sum(sums[{a}]) * sum(sums[{b}]) / sum(n)")

    both_vary = F.expr("min(lows[a]) < max(highs[a]) AND min(lows[b]) < max(highs[b])")
    moment_product = co_moment("a", "a", "a") * co_moment("b", "b", "b")
    unclamped = co_moment("a", "b", "ab") / F.sqrt(moment_product)
    pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), unclamped))
    correlations = (
        partial_aggs.select("*", F.inline(pair_lookups))
        .filter("sums[a] IS NOT NULL AND sums[b] IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            F.sum("n").alias("n_rows"),
            F.when(both_vary & (moment_product > 0), pearson).alias("correlation"),
        )
    )
    pair_names = create_local_dataframe(
        rows.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        "pair_no int, measure_a string, measure_b string",
    )
    joined = pair_names.join(F.broadcast(correlations), "pair_no", "left")
    return joined.drop("pair_no").fillna(0, "n_rows")


def correlation_table(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix of ``measures`` in long format, including the diagonal."""
    return compute_pairwise_correlations(rows, list(product(measures, repeat=2)))


def ranked_by_target(
    rows: DataFrame, measures: Sequence[str], target: str
) -> DataFrame:
    """Rank the measures by correlation with ``target``, from most negative to most positive."""
    rank_window = Window.orderBy(F.asc_nulls_last("correlation"), "measure_a")
    return compute_pairwise_correlations(
        rows, [(name, target) for name in measures]
    ).select(
        F.col("measure_a").alias("measure"),
        "n_rows",
        "correlation",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def near_duplicates(
    rows: DataFrame, measures: Sequence[str], threshold: float = 0.995
) -> DataFrame:
    """Return the pairs whose absolute correlation is at least ``threshold``.

    ``drop_measure`` names the measure of each pair that comes first in ``measures``.
    """
    correlations = compute_pairwise_correlations(rows, list(combinations(measures, 2)))
    correlated_pairs = correlations.filter(F.abs("correlation") >= threshold).collect()
    unequal_aggs = _sql_array(
        [f"count_if({pair.measure_a} != {pair.measure_b})" for pair in correlated_pairs]
    )
    unequal_counts = rows.agg(unequal_aggs).first()[0] if correlated_pairs else []
    return create_local_dataframe(
        rows.sparkSession,
        [
            (a, b, n, count, r, a)
            for (a, b, n, r), count in zip(
                correlated_pairs, unequal_counts, strict=True
            )
        ],
        "measure_a string, measure_b string, n_rows bigint, n_unequal bigint,"
        " correlation double, drop_measure string",
    )
