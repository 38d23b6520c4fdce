"""Operators over a globally ordered table: row numbers, running sums, forward fill and selection by position.

An unpartitioned window would move the whole table to a single task. Instead, rows are split into range partitions of
roughly equal size. Each range is processed independently, starting from a carry-over value for the preceding ranges
that is computed from a summary table with one row per range.

The input is scanned several times, so checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from couponcast.session import checkpointed, get_shuffle_partitions

Order = Sequence[Column | str]

RANGE = "_range"
RANGES_PER_PARTITION = 8
MAX_RANGES = 2**15
SAMPLED_KEYS_PER_RANGE = 8
# Maximum number of index positions that a single row is exploded into.
SLOTS_PER_BLOCK = 8192

_KEY = "_key"
_CARRY = "_carry"


def order_key(order: Order) -> Column:
    """Combine ascending sort columns into one struct sort key. Negate a numeric column to sort it descending."""
    columns = (F.col(column) if isinstance(column, str) else column for column in order)
    return F.struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(columns))
    )


def num_range_partitions(spark: SparkSession) -> int:
    """Return the number of range partitions to use, always a power of two."""
    return min(
        MAX_RANGES,
        2 ** math.ceil(math.log2(RANGES_PER_PARTITION * get_shuffle_partitions(spark))),
    )


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns rows to contiguous ranges of a sort key; rows with equal keys share a range.

    The boundaries (``cuts``) come from a sample of at most about 260,000 keys and only affect load balance. They are
    embedded in the plan as JSON literals, so range assignment is deterministic across passes and task retries.
    """

    key: Column
    key_type: DataType
    cuts: Sequence[str]

    @classmethod
    def over(
        cls, rows: DataFrame, order: Order, total: int | None = None
    ) -> RangePartitioner:
        """Sample ``rows`` to build ranges of roughly equal size. Pass the row count as ``total`` if it is known."""
        key = order_key(order)
        keys_df = rows.select(key.alias(_KEY))
        num_ranges = num_range_partitions(rows.sparkSession)
        total = rows.count() if total is None else total
        sample_df = keys_df.sample(
            min(1.0, SAMPLED_KEYS_PER_RANGE * num_ranges / max(total, 1)), seed=0
        )
        json_keys = sample_df.agg(
            F.transform(F.sort_array(F.collect_list(_KEY)), lambda k: F.to_json(k))
        ).first()[0]
        boundaries = (
            [json_keys[i * len(json_keys) // num_ranges] for i in range(1, num_ranges)]
            if json_keys
            else []
        )
        return cls(key, keys_df.schema[_KEY].dataType, boundaries)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID by binary search, using one compiled projection per search step.

        Don't filter on the ID directly: predicate pushdown would inline the whole search, doubling in size each step.
        """
        rows = rows.withColumns({_KEY: self.key, RANGE: F.lit(0)})
        stride = len(self.cuts) + 1
        while stride > 1:
            midpoints = F.lit(f"[{','.join(self.cuts[stride // 2 - 1 :: stride])}]")
            in_upper_half = F.get(
                F.from_json(midpoints, ArrayType(self.key_type)), RANGE
            ) <= F.col(_KEY)
            rows = rows.withColumn(
                RANGE, F.shiftleft(RANGE, 1) + in_upper_half.cast("int")
            )
            stride //= 2
        return rows.drop(_KEY)


def with_running_sums(
    rows: DataFrame, order: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each value, including the current row. ``order`` must have no ties."""
    return _accumulate(rows, order, values, F.sum, F.sum)


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a consecutive, zero-based row number. ``order`` must have no ties."""
    return with_running_sums(rows, order, {name: F.lit(1).cast("bigint")}).withColumn(
        name, F.col(name) - 1
    )


def forward_fill(rows: DataFrame, order: Order, columns: Sequence[str]) -> DataFrame:
    """Replace each null or NaN in ``columns`` with the last valid value at any distance, or null if there is none."""
    float_cols = {
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    }
    values = {
        name: F.when(~F.isnan(name), F.col(name)) if name in float_cols else F.col(name)
        for name in columns
    }
    # Prefer a scalar key: a number allows a hash aggregate, whereas a struct forces a sort aggregate.
    sort_key = order_key(order) if len(order) > 1 else order_key(order)["by_0"]
    return _accumulate(
        rows,
        order,
        values,
        summarize=lambda name: F.max_by(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
        accumulate=lambda name: F.last(name, ignorenulls=True),
    )


def get_keys_at_positions(
    rows: DataFrame, order: Order, positions: Iterable[int], total: int | None = None
) -> dict[int, tuple]:
    """Return the sort keys at a few zero-based positions of the sorted table. Ties are allowed.

    Only the ranges containing those positions are sorted; the other ranges are only counted.
    """
    positions = sorted(set(positions))
    if not positions:
        return {}
    partitioner = RangePartitioner.over(rows, order, total)
    row_counts = dict(partitioner.assign(rows).groupBy(RANGE).count().collect())
    offsets = list(
        itertools.accumulate(
            (row_counts.get(i, 0) for i in range(len(partitioner.cuts) + 1)), initial=0
        )
    )
    if positions[0] < 0 or positions[-1] >= offsets[-1]:
        raise IndexError(
            f"positions {positions} don't all lie in a table of {offsets[-1]} rows"
        )

    target_ranges = {
        bisect.bisect_right(offsets, position) - 1 for position in positions
    }
    target_offset = F.coalesce(
        *(F.when(F.col(RANGE) == i, F.lit([offsets[i]])) for i in target_ranges)
    )
    keys_df = partitioner.assign(rows).select(
        F.explode(target_offset).alias("start"), partitioner.key.alias(_KEY)
    )
    end_offset = F.col("start") + F.sum("count").over(
        Window.partitionBy("start").orderBy(_KEY)
    )
    key_counts_df = keys_df.groupBy("start", _KEY).count().withColumn("end", end_offset)
    keys = key_counts_df.agg(
        *(F.min(F.when(F.col("end") > position, F.col(_KEY))) for position in positions)
    ).first()
    return {position: tuple(key) for position, key in zip(positions, keys)}


def reindex(
    df: DataFrame, key: str, size: int, found_as: str, fill: bool = False
) -> DataFrame:
    """Return one row per ``key`` from 0 to ``size - 1``, with ``found_as`` flagging the keys present in ``df``.

    Out-of-range keys are dropped. Missing keys get nulls, or with ``fill`` each column is forward-filled. The fill runs
    on the sparse table, padded with a row at the start of every block, before exploding, so dense rows never shuffle.
    """
    spark = df.sparkSession
    value_cols = [name for name in df.columns if name != key]
    in_range_df = df.where(F.col(key).between(0, size - 1)).withColumn(
        found_as, F.lit(True)
    )
    if not fill:
        dense_df = spark.range(size).toDF(key).join(in_range_df, key, "left")
        return dense_df.select(
            key, F.col(found_as).isNotNull().alias(found_as), *value_cols
        )

    sparse_df = checkpointed(
        spark.range(0, size, SLOTS_PER_BLOCK).toDF(key).join(in_range_df, key, "full")
    )
    filled_df = forward_fill(sparse_df, [key], value_cols).withColumn(
        "_block", F.col(key) - F.col(key) % SLOTS_PER_BLOCK
    )
    # Set the partition count explicitly: AQE would coalesce these small partitions without accounting for the explode.
    filled_df = filled_df.repartition(get_shuffle_partitions(spark), "_block")
    next_key = F.lead(key).over(Window.partitionBy("_block").orderBy(key))
    intervals_df = filled_df.withColumn(
        "_last", F.least(next_key, F.col("_block") + SLOTS_PER_BLOCK, F.lit(size)) - 1
    )
    dense_df = intervals_df.withColumn("_slot", F.explode(F.sequence(key, "_last")))
    is_present = F.col(found_as).isNotNull() & (F.col("_slot") == F.col(key))
    return dense_df.select(
        F.col("_slot").alias(key), is_present.alias(found_as), *value_cols
    )


def _accumulate(
    rows: DataFrame,
    order: Order,
    values: Mapping[str, Column],
    summarize: Callable[[str], Column],
    accumulate: Callable[[str], Column],
) -> DataFrame:
    """Apply ``accumulate`` as a running window per range, seeded by a carry row summarizing all preceding ranges."""
    ranged_df = (
        RangePartitioner.over(rows, order).assign(rows).withColumns(dict(values))
    )
    summary_df = ranged_df.groupBy(RANGE).agg(
        *(summarize(name).alias(name) for name in values)
    )
    # This is the only unpartitioned window. Its input is one row per range, so at most MAX_RANGES rows.
    preceding_window = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry_df = summary_df.withColumns(
        {name: accumulate(name).over(preceding_window) for name in values}
    )

    combined_df = ranged_df.unionByName(
        carry_df.withColumn(_CARRY, F.lit(True)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(RANGE)
        .orderBy(F.desc(_CARRY), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    accumulated_df = combined_df.withColumns(
        {name: accumulate(name).over(running_window) for name in values}
    )
    return accumulated_df.where(F.col(_CARRY).isNull()).drop(RANGE, _CARRY)
