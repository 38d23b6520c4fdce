"""Point-in-time history features, computed as of each receipt's date to prevent data leakage in training.

A receipt's label is final ("settled") once its 15-day horizon has elapsed. Until then, outcome counts exclude it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.features.rows import ROW_KEY, TRAIN, with_outcome
from couponcast.functions.days import HORIZON_DAYS
from couponcast.operators.skew import find_hot_keys_per_key_set
from couponcast.operators.windows import GroupAggregate, with_group_aggregates
from couponcast.session import materialize
from couponcast.sources.tables import ID_FIELDS

# Grouping keys for each history. Histories with the same first key share a shuffle on that key.
HISTORY_KEYS = {
    "user": ("user_id",),
    "merchant": ("merchant_id",),
    "coupon": ("coupon_id",),
    "pair": ("user_id", "merchant_id"),
}


def build_point_in_time_features(log: DataFrame) -> DataFrame:
    """Return one row per receipt in the combined log, with ``target`` (training only) and features for each history.

    ``settled`` counts training receipts with a final label, ``redeemed`` counts those redeemed within the horizon, and
    ``rate`` is ``redeemed / settled``. ``purchases`` counts non-receipt purchases on earlier dates and is omitted for
    coupons. Null ids have no history. The log is shuffled once per id column, and hot keys are sharded.
    """
    is_training = F.col("split") == TRAIN
    events = with_outcome(log).select(
        *ROW_KEY,
        *ID_FIELDS,
        "is_receipt",
        F.when(is_training & F.col("is_receipt"), F.col("target")).alias("target"),
        F.unix_date(
            F.when(F.col("is_receipt"), F.col("received")).otherwise(F.col("used"))
        ).alias("day"),
    )
    events = events.dropna(subset="day")
    for hot_keys in find_hot_keys_per_key_set(log, [[field] for field in ID_FIELDS]):
        counts = [
            _history_aggregates(history)
            for history, keys in HISTORY_KEYS.items()
            if keys[:1] == hot_keys.keys
        ]
        # Sharding scans its input three times, so materialize it to avoid recomputing upstream shuffles.
        events = with_group_aggregates(
            materialize(events) if hot_keys else events,
            hot_keys,
            ["row_id"],
            reduce(or_, counts),
        )
    columns = (
        column for history in HISTORY_KEYS for column in _history_columns(history)
    )
    return events.where("is_receipt").select(*ROW_KEY, "target", *columns)


def _history_aggregates(history: str) -> dict[str, GroupAggregate]:
    keys = HISTORY_KEYS[history]

    def count_prior(condition: Column, lag_days: int) -> GroupAggregate:
        indicator = reduce(and_, map(F.isnotnull, keys), condition).cast("int")
        return GroupAggregate(
            F.sum, indicator, keys[1:], "day", (Window.unboundedPreceding, -lag_days)
        )

    counts = {
        f"{history}_settled": count_prior(F.isnotnull("target"), HORIZON_DAYS + 1),
        f"{history}_redeemed": count_prior(F.col("target") == 1, HORIZON_DAYS + 1),
    }
    return (
        counts
        if history == "coupon"
        else counts | {f"{history}_purchases": count_prior(~F.col("is_receipt"), 1)}
    )


def _history_columns(history: str) -> list[Column]:
    settled, redeemed, *purchases = (
        F.coalesce(name, F.lit(0)).alias(name) for name in _history_aggregates(history)
    )
    return [
        settled,
        redeemed,
        F.try_divide(redeemed, settled).alias(f"{history}_rate"),
        *purchases,
    ]
