"""Exact-size train/holdout splits.

Each split finds a single cutoff and assigns roles by comparing rows against it, so the table itself is never shuffled.
"""

from __future__ import annotations

import bisect
import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.operators.ordering import (
    RANGE,
    get_keys_at_positions,
    num_range_partitions,
)

ROLE = "role"
FIT, HOLDOUT, SCORE = "fit", "holdout", "score"


def holdout_size(total: int, size: float | int) -> int:
    """Return the holdout row count. A float ``size`` is a fraction of ``total``, rounded up; an int is a row count."""
    count = size if isinstance(size, int) else math.ceil(Fraction(str(size)) * total)
    if not 0 <= count <= total or size < 0:
        raise ValueError(f"can't hold out {size} of {total} rows")
    return count


def with_random_holdout(
    df: DataFrame, row_id: str, size: float | int, seed: int, label: str | None = None
) -> DataFrame:
    """Add a ``role`` column marking a random holdout of ``size``, determined only by the seed and the unique row IDs.

    If ``label`` is set, rows with a null label are excluded from sampling and get the role ``score``.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    # Hashes are uniform, so their top bits give balanced ranges without sampling, and only one range needs sorting.
    top_bits = F.shiftright(
        row_hash, 65 - num_range_partitions(df.sparkSession).bit_length()
    )
    hash_df = df.where(_is_labelled(label)).select(
        top_bits.alias(RANGE), row_hash.alias("draw")
    )
    sizes = sorted(hash_df.groupBy(RANGE).count().collect())
    offsets = list(
        itertools.accumulate((rows_in_range for _, rows_in_range in sizes), initial=0)
    )
    count = holdout_size(offsets[-1], size)
    if count == 0:
        return _with_role(df, label, F.lit(False))
    idx = bisect.bisect_left(offsets, count) - 1
    rank = F.row_number().over(Window.partitionBy(RANGE).orderBy("draw")) + F.lit(
        offsets[idx]
    ).cast("bigint")
    cutoff = (
        hash_df.where(F.col(RANGE) == sizes[idx][RANGE])
        .withColumn("place", rank)
        .where(F.col("place") == count)
    )
    return _with_role(df, label, row_hash <= cutoff.first().draw)


def with_ordered_holdout(
    df: DataFrame, row_id: str, label: str | None = None, num_folds: int = 5
) -> DataFrame:
    """Add a ``role`` column that holds out the last of ``num_folds`` equal folds in ID order, plus any remainder.

    If ``label`` is set, rows with a null label are not counted and get the role ``score``.
    """
    labelled_df = df.where(_is_labelled(label))
    n = labelled_df.count()
    return _with_role(
        df,
        label,
        ~_is_in_first_n(
            labelled_df, F.col(row_id), n // num_folds * (num_folds - 1), n
        ),
    )


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows assigned to ``role``."""
    return df.where(F.col(ROLE) == role)


def _is_in_first_n(df: DataFrame, sort_key: Column, n: int, total: int) -> Column:
    if n == 0:
        return F.lit(False)
    (cutoff,) = get_keys_at_positions(df, [sort_key], [n - 1], total)[n - 1]
    return sort_key <= cutoff


def _is_labelled(label: str | None) -> Column:
    return F.col(label).isNotNull() if label else F.lit(True)


def _with_role(df: DataFrame, label: str | None, is_holdout: Column) -> DataFrame:
    return df.withColumn(
        ROLE,
        F.when(~_is_labelled(label), SCORE).when(is_holdout, HOLDOUT).otherwise(FIT),
    )
