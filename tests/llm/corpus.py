"""Helpers for building small test corpora. All text is synthetic."""

import random

from panelcast.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use internally. Input columns with the same names must still work.
CLASHING_COLUMNS = [
    "row",
    "key",
    "size",
    "count",
    "score",
    "node",
    "leaf",
    "serial",
    "n_tokens",
    "block",
]


def random_text(seed, n_words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from ``rows``, with ``CLASHING_COLUMNS`` added."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
