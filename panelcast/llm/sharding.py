"""Sharding with jump consistent hashing (Lamping and Veach, 2014), in pure Spark SQL.

A row's shard depends only on its key and the shard count, so no lookup table is needed. Growing
from ``n`` to ``m`` shards moves about ``1 - n / m`` of the keys, and only into the new shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_range_ids, with_running_totals
from panelcast.sources.scratch import Scratch

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key needs ln(n) jumps on average. Below 2**31 shards, exceeding this cap has probability 1e-50.
MAX_JUMPS = 128

_LOW_32_BITS_MASK = 0xFFFFFFFF


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2**64 on the state's unsigned 32-bit halves.

    Overflow raises an error in ANSI mode. Both halves of the multiplier are below 2**31 in
    magnitude, so every partial product fits in a signed long.
    """
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    low_term = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_BITS_MASK)
    return (cross_terms + F.shiftright(low_term, 32)).bitwiseAND(
        _LOW_32_BITS_MASK
    ), low_term.bitwiseAND(_LOW_32_BITS_MASK)


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a non-null 64-bit key to a zero-based shard using the published algorithm."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be from 1 to 2**31 - 1, not {n_shards}")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        next_state = make_state(high, low, state["target"], target)
        return F.when(state["target"] < n_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        null_key_error = F.raise_error("jump hashing needs a key that is not null")
        return (
            F.when(state["target"] >= n_shards, state["shard"])
            .otherwise(null_key_error)
            .cast("int")
        )

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(n_shards, MAX_JUMPS)),
        initial_state,
        jump,
        extract_shard,
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type, including null.

    Keys are cast to string before hashing, so 7 and "7" map to the same shard.
    """
    return jump_hash(F.xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index per shard, ordered by key.

    Slots are computed over balanced range partitions, so neither a shard nor a hot key has to fit
    in one task. No rows are dropped. Rows with the same key, including null, share a shard and get
    consecutive slots, ordered by the tie-breaker columns ``ties``. Empty input yields empty output.
    Existing ``shard`` and ``slot`` columns are replaced; all others pass through unchanged.
    """
    sort_columns = {f"order_{i}": F.col(name) for i, name in enumerate([key, *ties])}
    wrapped_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), n_shards).alias("shard"),
        *[column.alias(name) for name, column in sort_columns.items()],
        F.monotonically_increasing_id().alias("serial"),
    )
    with Scratch(df.sparkSession) as scratch:
        ranged_df = with_range_ids(
            scratch.store(wrapped_df), "shard", *sort_columns, "serial"
        )
    ones_df = ranged_df.withColumn("one", F.lit(1))
    numbered_df = with_running_totals(
        ones_df, ["shard"], [*sort_columns, "serial"], ["one"]
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        "shard",
        (F.col("running_one") - 1).alias("slot"),
    )


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when shards are added, with ``shard`` and ``grown_shard``."""
    if new_n_shards < n_shards:
        raise ValueError("shards can only be appended")
    shard_columns = {
        "shard": shard_for_key(F.col(key), n_shards),
        "grown_shard": shard_for_key(F.col(key), new_n_shards),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory; large shards span many files."""
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
