"""Join helpers for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# ``salted_join`` limits each salted key to about ``1 / _MAX_SALT_BUCKETS`` of all rows.
_MAX_SALT_BUCKETS = 10_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a computed table with one row per key.

    Adaptive execution splits a hot key over many tasks only if both sides are shuffled for the
    join itself. A lookup just grouped or joined by ``join_key`` would skip that shuffle, leaving
    the hot key in a single task. Rebalancing the lookup discards its existing partitioning.
    """
    return df.join(lookup.hint("rebalance"), join_key, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    *,
    row_count: int,
    spread_by: str,
    min_shard: int = 10_000,
) -> DataFrame:
    """Join like ``lookup_join``, but find hot keys by count and salt them by hashing ``spread_by``.

    Adaptive execution detects skew by compressed size, so it can miss a hot key whose rows are
    nearly identical. ``df`` is read twice, so it should be materialized.
    """
    shard_size = max(min_shard, row_count // _MAX_SALT_BUCKETS)
    if row_count <= shard_size:
        return df.join(lookup, join_key, how)
    counts = (
        df.groupBy(xxhash64(join_key).alias("_hash"))
        .count()
        .filter(col("count") > shard_size)
    )
    # At most ``_MAX_SALT_BUCKETS`` keys can exceed the shard size, so this broadcast is bounded.
    hot_keys = broadcast(
        counts.selectExpr("_hash", f"count div {shard_size:d} + 1 as _shards")
    )

    def with_shard_count(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_hash", xxhash64(join_key)).join(
            hot_keys, "_hash", "left"
        )

    num_shards = coalesce("_shards", lit(1))
    row_salt = pmod(xxhash64(spread_by), num_shards).alias("_salt")
    exploded_salt = explode(sequence(lit(0), num_shards - 1)).alias("_salt")
    salted = with_shard_count(df).select(*df.columns, row_salt)
    replicated_lookup = with_shard_count(lookup).select(*lookup.columns, exploded_salt)
    return salted.join(replicated_lookup, [join_key, "_salt"], how).drop("_salt")
