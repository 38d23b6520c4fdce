"""Row-level features and labels: redemption outcome, offer terms, distance and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.functions.days import (
    HORIZON_DAYS,
    LATE,
    REDEEMED,
    binary_target,
    monthday_number,
    parse_day,
    redemption_label,
    weekday_number,
    weekend_flag,
)
from couponcast.functions.numbers import round_to_hundredths
from couponcast.functions.offers import parse_offer
from couponcast.functions.text import (
    composite_key,
    distance_band,
    distance_code,
    fill_missing,
)
from couponcast.sources.tables import RECEIPT_FIELDS

TRAIN, TEST, NEXT = "train", "test", "next"
ROW_KEY = ("split", "row_id")
ROW_FEATURES = (
    "rate",
    "threshold",
    "reduction",
    "kind",
    "band",
    "weekday",
    "monthday",
    "weekend",
)

# Maps each composite key to its source id columns.
COMPOSITE_KEYS = {
    "unid": ("user_id", "coupon_id"),
    "umid": ("user_id", "merchant_id"),
    "mcid": ("merchant_id", "coupon_id"),
}


def combine_logs(offline: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union the offline log (split ``train``) with the scoring set (split ``test``, with null ``date_used``)."""
    train = offline.select(F.lit(TRAIN).alias("split"), "*")
    return train.unionByName(
        scoring.withColumn("split", F.lit(TEST)), allowMissingColumns=True
    )


def append_next(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Append receipts that arrived after model training to the combined log as split ``next``."""
    return log.unionByName(
        receipts.withColumn("split", F.lit(NEXT)), allowMissingColumns=True
    )


def log_order() -> list[Column]:
    """Return the combined log's sort keys: split (train, test, then any other), followed by row id."""
    return [
        F.when(F.col("split") == TRAIN, 0).when(F.col("split") == TEST, 1).otherwise(2),
        F.col("row_id"),
    ]


def with_receipt_day(log: DataFrame) -> DataFrame:
    """Add the parsed receipt date ``received``, and ``is_receipt``, true for rows with a coupon and a valid date."""
    parsed = log.withColumn("received", parse_day(F.col("date_received")))
    return parsed.withColumn(
        "is_receipt", F.col("coupon_id").isNotNull() & F.col("received").isNotNull()
    )


def with_outcome(log: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Add the receipt date, the purchase date ``used``, the ``gap`` in days between them and the label columns.

    ``label``, ``target``, ``redeemed`` and ``late`` are never null and depend only on the row's two dates.
    """
    parsed = with_receipt_day(log).withColumn("used", parse_day(F.col("date_used")))
    gap = F.datediff("used", "received")
    label = redemption_label(gap, horizon)
    return parsed.withColumns(
        {
            "gap": gap,
            "label": label,
            "target": binary_target(label),
            "redeemed": label == REDEEMED,
            "late": label == LATE,
        }
    )


def with_target(df: DataFrame) -> DataFrame:
    """Derive the binary ``target`` from an existing ``label`` column. Late redemptions count as negatives."""
    return df.withColumn("target", binary_target(F.col("label")))


def receipt_outcomes(log: DataFrame) -> DataFrame:
    """Return the log's receipts with their outcome columns."""
    return with_outcome(log).where(F.col("is_receipt"))


def with_offer(log: DataFrame) -> DataFrame:
    """Add the offer's ``kind``, ``threshold``, ``reduction`` and ``rate`` (rounded to two decimal places)."""
    parsed = log.withColumns(parse_offer(F.col("discount_rate"))._asdict())
    return parsed.withColumn("rate", round_to_hundredths(F.col("rate")))


def with_row_features(log: DataFrame) -> DataFrame:
    """Add the eight ``ROW_FEATURES``. Only ``rate`` can be null. Stateless, so it supports streaming."""
    day = F.col("received")
    return with_offer(with_receipt_day(log)).withColumns(
        {
            "band": distance_band(F.col("distance")),
            "weekday": weekday_number(day),
            "monthday": monthday_number(day),
            "weekend": weekend_flag(day),
        }
    )


def labelled_receipts(log: DataFrame) -> DataFrame:
    """Return the log's receipts with their date, ``target`` and row features. The features use no future data."""
    return with_row_features(receipt_outcomes(log)).select(
        "row_id", "received", "target", *ROW_FEATURES
    )


def fill_nulls_and_add_keys(log: DataFrame, separator: str = "|") -> DataFrame:
    """Fill nulls in the combined log's receipt fields, and add the three composite keys and the distance code."""
    return log.select(
        *ROW_KEY,
        *(fill_missing(F.col(field)).alias(field) for field in RECEIPT_FIELDS),
        *(
            composite_key(*map(F.col, id_cols), separator).alias(name)
            for name, id_cols in COMPOSITE_KEYS.items()
        ),
        distance_code(F.col("distance")).alias("distance_code"),
    )
