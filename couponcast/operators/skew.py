"""Hot key detection and salting for skewed data.

Hot keys are detected from a small sample and only affect partitioning. Every row is still processed, and results
do not depend on which keys are sampled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.session import get_shuffle_partitions

SHARD = "_shard"

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 20_000
# A key is hot once it reaches 1/4 of an average partition, and is salted into shards of at most 1/16 of a partition.
HOT_KEYS_PER_PARTITION = 4
SHARDS_PER_PARTITION = 16
# Expected sample size for a key at the hot threshold: enough to estimate its row count within about 10%.
SAMPLED_ROWS_PER_HOT_KEY = 100
# A task may sort its rows several times, so large tables get more partitions rather than larger ones.
ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by the number of shards each is salted into.

    ``partitions`` is the partition count needed to keep each partition near or below ``ROWS_PER_PARTITION``.
    """

    keys: tuple[str, ...]
    hashes_by_shards: Mapping[int, Sequence[int]]
    partitions: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes_by_shards)

    @property
    def shards(self) -> Column:
        """Number of shards for the row's key; 1 if the key is not hot."""
        shards_expr = F.lit(1)
        for num_shards, hashes in self.hashes_by_shards.items():
            shards_expr = F.when(
                F.xxhash64(*self.keys).isin(list(hashes)), num_shards
            ).otherwise(shards_expr)
        return shards_expr

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is a hot key."""
        return F.xxhash64(*self.keys).isin(
            [value for hashes in self.hashes_by_shards.values() for value in hashes]
        )

    def shard(self, salt_cols: Sequence[str]) -> Column:
        """Return the row's shard ID (salt), hashed from ``salt_cols`` so it is deterministic across task retries."""
        return F.pmod(F.hash(*salt_cols), self.shards)

    def divide(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` into partitions of bounded size. Spark chooses the partition count for small tables."""
        spark = rows.sparkSession
        is_small = self.partitions <= min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return (
            rows.repartition(*partition_cols)
            if is_small
            else rows.repartition(self.partitions, *partition_cols)
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of ``keys``, including null, that would cause a skewed shuffle partition.

    Each covers a minimum share of the table, so at most about ``HOT_KEYS_PER_PARTITION`` per partition are collected.
    """
    return find_hot_keys_per_key_set(rows, [keys])[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Find hot keys for several sets of key columns, sharing one row count and one sample."""
    row_count = rows.count()
    min_partitions = max(math.ceil(row_count / ROWS_PER_PARTITION), 1)
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), min_partitions)
    hashes_by_shards = [defaultdict(list) for _ in key_sets]
    if row_count >= MIN_HOT_ROWS:
        hot_threshold = max(
            MIN_HOT_ROWS, row_count / (HOT_KEYS_PER_PARTITION * num_partitions)
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
        sample_df = rows.select(
            sorted({key for keys in key_sets for key in keys})
        ).sample(fraction, seed=0)
        hashes_df = sample_df.select(
            F.posexplode(F.array(*(F.xxhash64(*keys) for keys in key_sets)))
        )
        hot_keys_df = (
            hashes_df.groupBy(*hashes_df.columns)
            .count()
            .where(F.col("count") >= hot_threshold * fraction)
        )
        for index, key_hash, sample_count in hot_keys_df.collect():
            min_shards = (
                SHARDS_PER_PARTITION
                * num_partitions
                * sample_count
                / (fraction * row_count)
            )
            hashes_by_shards[index][2 ** math.ceil(math.log2(min_shards))].append(
                key_hash
            )
    return [
        HotKeys(tuple(keys), dict(hashes), min_partitions)
        for keys, hashes in zip(key_sets, hashes_by_shards)
    ]
