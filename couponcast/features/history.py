"""Historical aggregates for users, merchants and coupons, and joins that add history to scoring receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.features.rows import receipt_outcomes, with_outcome
from couponcast.functions.text import parse_non_negative_int
from couponcast.operators.joins import lookup_join
from couponcast.operators.skew import find_hot_keys

# Action codes in the online log.
VIEW, PURCHASE = "0", "1"


def user_history(log: DataFrame) -> DataFrame:
    """Aggregate each user's activity counts, redemption rate and delay, purchase distance and last purchase date."""
    return (
        _prepare_events(log, "user_id")
        .groupBy("user_id")
        .agg(
            *_activity_counts(),
            F.count_distinct("merchant_id").alias("merchants"),
            F.try_divide(
                F.count_if(_is_redeemed_receipt()), F.count_if("is_receipt")
            ).alias("redemption_rate"),
            F.avg(F.when(_is_redeemed_receipt(), F.col("gap"))).alias("mean_gap"),
            F.avg(
                F.when(
                    F.col("used").isNotNull(), parse_non_negative_int(F.col("distance"))
                )
            ).alias("mean_band"),
            F.max("used").alias("last_purchase"),
        )
    )


def merchant_history(log: DataFrame) -> DataFrame:
    """Aggregate each merchant's coupon usage, purchases, buyers and median distance band of redemptions."""
    events = _prepare_events(log, "merchant_id")
    buyer = F.when(F.col("used").isNotNull(), F.col("user_id")).alias("buyer")
    per_buyer = events.groupBy("merchant_id", buyer).agg(
        *_activity_counts(), (F.min("used") < F.max("used")).alias("came_back")
    )
    totals = per_buyer.groupBy("merchant_id").agg(
        *(F.sum(name).alias(name) for name in ("receipts", "redeemed", "purchases")),
        F.count("buyer").alias("buyers"),
        F.count(F.when(F.col("came_back"), F.col("buyer"))).alias("repeat_buyers"),
    )
    per_merchant = totals.withColumn(
        "redemption_rate", F.try_divide("redeemed", "receipts")
    )
    return per_merchant.join(
        _median_distance_bands(events.where(_is_redeemed_receipt())),
        "merchant_id",
        "left",
    )


def coupon_history(log: DataFrame) -> DataFrame:
    """Aggregate each coupon's receipts, distinct holders, redemptions, receipt date range and peak day."""
    receipts = receipt_outcomes(log)
    per_day = receipts.groupBy("coupon_id", "received").agg(
        F.count("*").alias("day_receipts"), F.count_if("redeemed").alias("day_redeemed")
    )
    stats = per_day.groupBy("coupon_id").agg(
        F.sum("day_receipts").alias("receipts"),
        F.sum("day_redeemed").alias("redeemed"),
        (F.sum("day_redeemed") / F.sum("day_receipts")).alias("redemption_rate"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
        F.min_by("received", F.struct(-F.col("day_receipts"), "received")).alias(
            "peak_day"
        ),
        F.max("day_receipts").alias("peak_receipts"),
    )
    holders = receipts.groupBy("coupon_id").agg(
        F.count_distinct("user_id").alias("holders")
    )
    return stats.join(holders, "coupon_id").select(
        *stats.columns[:2], "holders", *stats.columns[2:]
    )


def user_merchant_history(scoring: DataFrame, log: DataFrame) -> DataFrame:
    """Return each scoring receipt's user-merchant activity and the merchant's share of the user's purchases."""
    events = _prepare_events(log, "user_id")
    per_pair = events.groupBy("user_id", "merchant_id").agg(
        *_activity_counts("pair_"), F.max("used").alias("last_purchase")
    )
    per_user = events.groupBy("user_id").agg(F.count("used").alias("user_purchases"))
    hot_pairs, hot_users = (
        find_hot_keys(scoring, keys)
        for keys in (["user_id", "merchant_id"], ["user_id"])
    )
    count_cols = ["pair_receipts", "pair_redeemed", "pair_purchases"]
    joined = lookup_join(
        lookup_join(scoring, per_pair, hot_pairs, ["row_id"]),
        per_user,
        hot_users,
        ["row_id"],
    ).fillna(0, count_cols)
    share = F.try_divide("pair_purchases", "user_purchases").alias("purchase_share")
    return joined.select("row_id", *count_cols, "last_purchase", share)


def online_activity(scoring: DataFrame, online: DataFrame) -> DataFrame:
    """For each scoring receipt, summarize the user's online views, purchases, receipts and redemptions."""
    counts = {
        "online_rows": F.count("*"),
        "online_views": F.count_if(F.col("action_code") == VIEW),
        "online_purchases": F.count_if(F.col("action_code") == PURCHASE),
        "online_receipts": F.count_if("is_receipt"),
        "online_redeemed": F.count_if(_is_redeemed_receipt()),
    }
    per_user = (
        _prepare_events(online, "user_id")
        .groupBy("user_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    joined = lookup_join(scoring, per_user, ["user_id"], ["row_id"]).fillna(
        0, list(counts)
    )
    rate = F.try_divide("online_redeemed", "online_receipts").alias(
        "online_redemption_rate"
    )
    return joined.select("row_id", *counts, rate)


def _prepare_events(log: DataFrame, key: str) -> DataFrame:
    return with_outcome(log.where(F.col(key).isNotNull()))


def _is_redeemed_receipt() -> Column:
    return F.col("is_receipt") & F.col("redeemed")


def _activity_counts(prefix: str = "") -> list[Column]:
    return [
        F.count_if("is_receipt").alias(f"{prefix}receipts"),
        F.count_if(_is_redeemed_receipt()).alias(f"{prefix}redeemed"),
        F.count("used").alias(f"{prefix}purchases"),
    ]


def _median_distance_bands(events: DataFrame) -> DataFrame:
    """Compute each merchant's exact median distance band from a histogram, since bands have low cardinality."""
    histogram = (
        events.groupBy(
            "merchant_id", parse_non_negative_int(F.col("distance")).alias("band")
        )
        .count()
        .dropna()
    )
    merchant_window = Window.partitionBy("merchant_id")
    balance = 2 * F.sum("count").over(merchant_window.orderBy("band")) - F.sum(
        "count"
    ).over(merchant_window)
    lower_median = F.min(F.when(F.col("balance") >= 0, F.col("band")))
    upper_median = F.min(F.when(F.col("balance") > 0, F.col("band")))
    median = ((lower_median + upper_median) / 2).alias("median_band")
    return histogram.withColumn("balance", balance).groupBy("merchant_id").agg(median)
