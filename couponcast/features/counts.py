"""User activity counts: overall, per calendar month, and before each row's date.

Ids are compared as exact strings, and null is treated as a single user, coupon or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponcast.features.rows import ROW_KEY, with_receipt_day
from couponcast.functions.days import HORIZON_DAYS
from couponcast.operators.skew import HotKeys, find_hot_keys
from couponcast.operators.windows import GroupAggregate, with_group_aggregates

# Maps each user count column to its grouping columns in addition to user_id.
USER_COUNTS = {
    "user_rows": (),
    "user_coupon_rows": ("coupon_id",),
    "user_day_rows": ("date_received",),
    "user_coupon_day_rows": ("coupon_id", "date_received"),
}


def with_user_counts(log: DataFrame, hot_users: HotKeys | None = None) -> DataFrame:
    """Add the four ``USER_COUNTS`` columns. They cover the whole log, including rows later than the current one."""
    counts = {
        name: GroupAggregate(F.sum, F.lit(1), group_cols)
        for name, group_cols in USER_COUNTS.items()
    }
    return with_group_aggregates(
        log,
        _find_hot_users(log) if hot_users is None else hot_users,
        ["row_id"],
        counts,
    )


def count_by_level(log: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute the selected ``USER_COUNTS`` in long format, one row per ``level`` and group. Supports streaming.

    Use this format for storage: a new log row updates one row per level, however many other groups its user has.
    Columns that a level doesn't group by are null.
    """
    fields = _grouping_columns(levels)
    groups = (
        F.struct(
            F.lit(level).alias("level"),
            "user_id",
            *(
                F.when(F.lit(field in USER_COUNTS[level]), F.col(field)).alias(field)
                for field in fields
            ),
        )
        for level in levels
    )
    return (
        log.select(F.inline(F.array(*groups)))
        .groupBy("user_id", *fields, "level")
        .agg(F.count("*").alias("rows"))
    )


def pivot_counts(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Pivot ``count_by_level`` output to one column per level, at the grain of the last (finest) level."""
    pivot_aggs = {
        level: GroupAggregate(
            F.max, F.when(F.col("level") == level, F.col("rows")), USER_COUNTS[level]
        )
        for level in levels[:-1]
    }
    wide = with_group_aggregates(
        counts, _find_hot_users(counts), _grouping_columns(levels), pivot_aggs
    )
    return (
        wide.where(F.col("level") == levels[-1])
        .withColumnRenamed("rows", levels[-1])
        .drop("level")
    )


def monthly_counts(log: DataFrame) -> DataFrame:
    """For each receipt, count the user's receipts, same-coupon receipts and distinct coupons in that calendar month."""
    receipts = _select_receipts(log).withColumn(
        "month_start", F.trunc("received", "month")
    )
    month_keys = ("month_start",)
    coupon_keys = ("month_start", "coupon_id")
    row_key = F.struct(*ROW_KEY)
    counts = {
        "month_receipts": GroupAggregate(F.sum, F.lit(1), month_keys),
        "month_same_coupon": GroupAggregate(F.sum, F.lit(1), coupon_keys),
        "coupon_leader": GroupAggregate(F.min, row_key, coupon_keys),
    }
    # Count only the first row of each coupon to get a distinct count without collecting a set.
    distinct = {
        "month_coupons": GroupAggregate(
            F.sum, (F.col("coupon_leader") == row_key).cast("int"), month_keys
        )
    }
    counted = with_group_aggregates(
        receipts, _find_hot_users(log), ["row_id"], counts, distinct
    )
    return counted.select(
        *ROW_KEY, "month_start", "month_receipts", "month_same_coupon", "month_coupons"
    )


def prior_receipt_counts(log: DataFrame) -> DataFrame:
    """For each receipt, compute point-in-time counts of the user's receipts on strictly earlier dates."""
    receipts = _select_receipts(log).withColumn("day", F.unix_date("received"))
    prior_frame = (Window.unboundedPreceding, -1)
    counts = {
        "past_receipts": GroupAggregate(
            F.sum, F.lit(1), order="day", between=prior_frame
        ),
        "past_same_coupon": GroupAggregate(
            F.sum, F.lit(1), ("coupon_id",), order="day", between=prior_frame
        ),
        "past_15_days": GroupAggregate(
            F.sum, F.lit(1), order="day", between=(-HORIZON_DAYS, -1)
        ),
    }
    last_day = {
        "last_day": GroupAggregate(
            F.max, F.col("day"), order="day", between=prior_frame
        )
    }
    return with_group_aggregates(
        receipts, _find_hot_users(log), ["row_id"], counts | last_day
    ).select(
        *ROW_KEY,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        (F.col("day") - F.col("last_day")).alias("days_since_last"),
    )


def _find_hot_users(df: DataFrame) -> HotKeys:
    return find_hot_keys(df, ["user_id"])


def _grouping_columns(levels: Sequence[str]) -> list[str]:
    return sorted({field for level in levels for field in USER_COUNTS[level]})


def _select_receipts(log: DataFrame) -> DataFrame:
    return (
        with_receipt_day(log)
        .where(F.col("is_receipt"))
        .select(*ROW_KEY, "user_id", "coupon_id", "received")
    )
