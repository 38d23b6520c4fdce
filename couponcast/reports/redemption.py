"""Reports on coupon redemption rates, time to redemption and user reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.features.rows import (
    TRAIN,
    receipt_outcomes,
    with_outcome,
    with_receipt_day,
    with_row_features,
)
from couponcast.operators.summaries import distinct_estimate, distinct_sketch

ALL_MONTHS = "all"


def by_offer_kind(log: DataFrame) -> DataFrame:
    """Aggregate redemptions and mean user activity for training rows by offer kind and weekend flag.

    Rows are pre-aggregated to at most seven per user before the shuffle, which avoids joining counts back to the log.
    """
    is_train = F.col("split") == TRAIN
    group_cols = (
        F.when(is_train, F.col(name)).alias(name) for name in ("kind", "weekend")
    )
    user_counts = (
        with_row_features(with_outcome(log))
        .groupBy("user_id", *group_cols)
        .agg(F.count("*").alias("rows"), F.count_if("redeemed").alias("redeemed_rows"))
        .withColumn(
            "user_rows",
            F.sum("rows").over(Window.partitionBy("user_id")).cast("double"),
        )
    )
    return (
        user_counts.where(F.col("kind").isNotNull())
        .groupBy("kind", "weekend")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("redeemed_rows").alias("redeemed"),
            (F.sum("redeemed_rows") / F.sum("rows")).alias("redemption_rate"),
            (F.sum(F.col("rows") * F.col("user_rows")) / F.sum("rows")).alias(
                "mean_user_rows"
            ),
        )
    )


def by_distance(log: DataFrame) -> DataFrame:
    """Count redeemed, late and unused receipts by distance band and minimum spend."""
    unused_count = F.count_if(F.col("used").isNull()).alias("unused")
    receipts = with_row_features(receipt_outcomes(log))
    return receipts.groupBy("band", "threshold").agg(
        *_outcome_counts(), unused_count, _redemption_rate()
    )


def by_merchant_and_day(log: DataFrame) -> DataFrame:
    """Aggregate receipts and redemptions by merchant and receipt date. Also supports streaming DataFrames."""
    receipts = receipt_outcomes(log.where(F.col("merchant_id").isNotNull()))
    grouped = receipts.groupBy("merchant_id", F.col("received").alias("receipt_day"))
    return grouped.agg(*_outcome_counts(), _redemption_rate())


def delay_curve(log: DataFrame) -> DataFrame:
    """Compute the cumulative share of receipts used within each observed delay, per offer kind.

    The window functions run on pre-aggregated data, with one row per kind and delay.
    """
    delay = F.when(F.col("gap") < 0, 0).otherwise(F.col("gap")).alias("delay_days")
    counts = (
        with_row_features(receipt_outcomes(log))
        .groupBy("kind", delay)
        .agg(F.count("*").alias("used"))
    )
    window = Window.partitionBy("kind")
    running_total = F.sum("used").over(window.orderBy(F.asc_nulls_last("delay_days")))
    curve = counts.withColumns(
        {
            "used_so_far": running_total,
            "share_so_far": running_total / F.sum("used").over(window),
        }
    )
    return curve.where(F.col("delay_days").isNotNull())


def merchant_reach(log: DataFrame) -> DataFrame:
    """Return receipt counts and approximate distinct user counts per merchant, by month and overall.

    The log is scanned once; the overall estimate merges the monthly HyperLogLog sketches.
    """
    receipts = with_receipt_day(log.dropna(subset=["merchant_id", "user_id"])).where(
        F.col("is_receipt")
    )
    monthly = receipts.groupBy(
        "merchant_id", F.col("date_received").substr(1, 6).alias("month")
    ).agg(
        F.count("*").alias("receipts"),
        distinct_sketch(F.col("user_id")).alias("sketch"),
    )
    return (
        monthly.withColumn("period", F.explode(F.array("month", F.lit(ALL_MONTHS))))
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("receipts").alias("receipts"),
            distinct_estimate(F.hll_union_agg("sketch")).alias("holders"),
        )
    )


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("receipts"),
        F.count_if("redeemed").alias("redeemed"),
        F.count_if("late").alias("late"),
    ]


def _redemption_rate() -> Column:
    return (F.count_if("redeemed") / F.count("*")).alias("redemption_rate")
