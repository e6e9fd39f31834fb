"""Deduplication, filtering and validation by key.

Deduplication uses an aggregation rather than a window function: with map-side partial aggregation,
even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.sources.scratch import broadcast_if_small


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``, plus any per-key ``extra_aggs``."""
    return _select_row_per_key(F.min, df, key_cols, order_cols, extra_aggs)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``, plus any per-key ``extra_aggs``."""
    return _select_row_per_key(F.max, df, key_cols, order_cols, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sortable_row = F.struct(
        *order_cols,
        *[name for name in df.columns if name not in [*key_cols, *order_cols]],
    )
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(sortable_row).alias("picked"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return deduplicated.select(
        *[c if c in key_cols else f"picked.{c}" for c in df.columns], *extra_aggs
    )


def filter_by_station_days(
    df: DataFrame, station_days: DataFrame, listed: bool = True
) -> DataFrame:
    """Semi-join ``df`` with ``station_days`` on location and date; anti-join if ``listed=False``.

    The dates are encoded as bitmaps, with one row per station and 1,024 days. These are usually
    small enough to broadcast, which avoids shuffling the wide rows; otherwise the join shuffles.
    """
    word_index = "shiftright(unix_date(date), 6)"
    bit_index = "unix_date(date) & 63"
    bitmaps = (
        station_days.filter(F.isnotnull("date"))
        .groupBy(F.col("location").alias("_station"), F.expr(word_index).alias("_word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits"))
        .groupBy("_station", F.shiftright("_word", 4).alias("_span"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_words"
            )
        )
    )
    join_condition = F.expr(
        f"location = _station AND shiftright({word_index}, 4) = _span"
    )
    is_bit_set = F.expr(
        f"bit_get(try_element_at(_words, {word_index}), {bit_index}) <=> 1"
    )
    joined = df.join(broadcast_if_small(bitmaps), join_condition, "left")
    return joined.filter(is_bit_set == listed).select(df.columns)


def count_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return a single row with ``repeated_keys``, the row count minus the distinct station days.

    Each station's dates are encoded in 64-bit masks, so one shuffled row covers up to 64 days.
    """
    duplicate_counts = panel.groupBy(
        "location", F.shiftright(F.unix_date("date"), 6)
    ).agg(
        F.expr(
            "count(*) - bit_count(bit_or(shiftleft(1L, unix_date(date) & 63)))"
        ).alias("extra")
    )
    return duplicate_counts.agg(F.zeroifnull(F.sum("extra")).alias("repeated_keys"))


def require_unique_keys(panel: DataFrame) -> None:
    """Raise ``DataError`` if the panel has duplicate (location, date) keys."""
    n_duplicates = count_duplicate_keys(panel).first().repeated_keys
    if n_duplicates:
        raise DataError(
            f"{n_duplicates} rows repeat the location and date of another row"
        )


def compute_fingerprint(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, int | None]:
    """Return the row count and an order-independent checksum, to compare tables without a join.

    Assumes distinct rows, since duplicates cancel out in the XOR checksum.
    """
    row_hash = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    return tuple(df.agg(F.count("*"), F.bit_xor(row_hash)).first())
