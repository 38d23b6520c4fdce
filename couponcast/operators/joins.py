"""Equi-joins with optional null-safe matching and salting of skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.operators.skew import SHARD, HotKeys, find_hot_keys


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns. With ``null_safe``, null matches null."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | HotKeys,
    salt_cols: Sequence[str],
    null_safe: bool = False,
    large_table: bool = False,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Rows with a hot key are salted using ``salt_cols``, which should distinguish those rows, and the matching lookup
    row is replicated to each shard. Other keys join as usual, and neither side has to fit in memory.

    ``on`` names the join keys. If ``df`` is expensive to compute, pass ``HotKeys`` from a cheaper upstream DataFrame.
    Set ``large_table`` if ``lookup_df`` is too large to broadcast, so that ``df`` is sorted in bounded partitions.
    """
    hot_keys = on if isinstance(on, HotKeys) else find_hot_keys(df, on)

    def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        if large_table:
            left = hot_keys.divide(left, keys)
            right = hot_keys.divide(right, keys)
        return join_on(left, right, keys, "left", null_safe)

    if not hot_keys:
        return left_join(df, lookup_df, hot_keys.keys)
    salted_df = df.withColumn(SHARD, hot_keys.shard(salt_cols))
    replicated_df = lookup_df.withColumn(
        SHARD, F.explode(F.sequence(F.lit(0), hot_keys.shards - 1))
    )
    return left_join(salted_df, replicated_df, [*hot_keys.keys, SHARD]).drop(SHARD)


def full_outer_join_blocks(blocks: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that are unique on ``key``, adding a key-presence flag named after each block."""
    flagged_dfs = (
        block_df.withColumn(flag_col, F.lit(True))
        for flag_col, block_df in blocks.items()
    )
    joined_df = reduce(
        lambda left, right: left.join(right, key, "full"), flagged_dfs
    ).fillna(False, list(blocks))
    return joined_df.select(
        key,
        *blocks,
        *(name for name in joined_df.columns if name != key and name not in blocks),
    )
