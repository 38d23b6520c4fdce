"""Column expressions and DataFrame transformations shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.session import get_shuffle_partitions, materialize

# Java regex matches an enumerated character class with one lookup, several times faster than a class of ranges.
WHITESPACE = f"[{string.whitespace}]"
NON_WHITESPACE = f"[^{string.whitespace}]"
# Tens of megabytes for a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000

_ORIGINAL_COLUMN = "original"


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE}+"), 0)


def wrap_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the original columns in a struct to avoid name collisions, and add ``working_cols`` alongside it."""
    return df.select(
        F.struct("*").alias(_ORIGINAL_COLUMN),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unwrap_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the original columns and keep ``added_cols``, which replace any originals with the same name."""
    original_names = df.schema[_ORIGINAL_COLUMN].dataType.names
    columns = [
        (
            name.lower()
            if name.lower() in added_cols
            else F.col(_ORIGINAL_COLUMN)[name].alias(name)
        )
        for name in original_names
    ]
    return df.select(
        *columns,
        *(name for name in added_cols if name not in map(str.lower, original_names)),
    )


def original_column(name: str) -> Column:
    """Reference an original column in a DataFrame produced by ``wrap_columns``."""
    return F.col(_ORIGINAL_COLUMN)[name]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if under the limit. Expects materialized, narrow, fixed-width rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def hash_range_bucket(hash_col: Column, df: DataFrame) -> Column:
    """Map a 64-bit hash to an order-preserving range bucket, with at least two buckets per shuffle partition."""
    return F.shiftright(
        hash_col, 63 - get_shuffle_partitions(df.sparkSession).bit_length()
    )


def compute_bucket_totals(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Sum ``amount`` into ``total`` per group and bucket (the ``stretch`` column), and materialize the result."""
    return materialize(
        df.groupBy(group_col, "stretch").agg(F.sum(amount).alias("total"))
    )


def with_prefix_sum(
    df: DataFrame,
    totals_df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per group, ordered by ``stretch`` and ``order_cols``.

    To avoid sending a whole group to one task, each bucket (``stretch``) is sorted independently and preceded by an
    offset row holding the sum of all earlier buckets. ``totals_df`` comes from ``compute_bucket_totals``.
    """
    group_window = (
        Window.partitionBy(group_col)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offset = F.coalesce(F.sum("total").over(group_window), F.lit(0))
    offsets_df = totals_df.select(
        group_col,
        "stretch",
        bucket_offset.alias("before"),
        F.lit(False).alias("is_row"),
    )
    combined_df = df.withColumns({"before": amount, "is_row": F.lit(True)}).unionByName(
        offsets_df, True
    )
    bucket_window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy("is_row", *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined_df.withColumn("before", F.sum("before").over(bucket_window))
        .where("is_row")
        .drop("is_row")
    )
