"""User, merchant and coupon entity tables, and features derived from their relationships.

An entity takes its attributes and foreign keys from its first row in the combined log: a coupon references the
merchant on its first row, and a merchant references the user on its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.features.rows import ROW_KEY, log_order, with_offer
from couponcast.functions.days import parse_day
from couponcast.functions.text import distance_band
from couponcast.operators.grouping import (
    summarize_categories,
    first_row_per_key,
    sample_skewness,
)
from couponcast.operators.joins import lookup_join
from couponcast.operators.skew import HotKeys, find_hot_keys
from couponcast.operators.synthesis import Entity, EntityGraph, Link
from couponcast.session import checkpointed, run_concurrently

ENTITY_KEYS = {"user": "user_id", "merchant": "merchant_id", "coupon": "coupon_id"}
# The coupon fields that move to the discount table when the coupon table is normalized.
DISCOUNT_FIELDS = ("discount_rate", "date_received")
OFFER_MEASURES = ("rate", "threshold", "reduction")


def build_entity_table(log: DataFrame, key: str, *fields: str) -> DataFrame:
    """Return the ``ROW_KEY`` and ``fields`` of the first log row for each non-null ``key``."""
    rows = log.where(F.col(key).isNotNull()).select(
        key, *ROW_KEY, *(field for field in fields if field != key)
    )
    return first_row_per_key(rows, [key], log_order())


def build_coupon_table(log: DataFrame) -> DataFrame:
    """Return one row per coupon with its merchant, discount and receipt date."""
    return build_entity_table(log, "coupon_id", "merchant_id", *DISCOUNT_FIELDS)


def build_discount_table(coupons: DataFrame) -> DataFrame:
    """Normalize coupons into a parent table with the discount and date of each merchant's first coupon."""
    earliest = first_row_per_key(
        _drop_null_merchants(coupons), ["merchant_id"], log_order(), count_as="coupons"
    )
    return earliest.select(
        "merchant_id",
        F.col("coupon_id").alias("first_coupon_id"),
        *DISCOUNT_FIELDS,
        "coupons",
    )


def coupon_merchant_features(log: DataFrame, hot_merchants: HotKeys) -> DataFrame:
    """Build one-hop coupon features: the merchant's distance band, first user, coupon count and first discount."""
    coupons = checkpointed(build_coupon_table(log))
    merchants = build_entity_table(log, "merchant_id", "user_id", "distance").select(
        "merchant_id",
        distance_band(F.col("distance")).alias("merchant_band"),
        "user_id",
    )
    day = parse_day(F.col("date_received"))
    discounts = with_offer(build_discount_table(coupons)).select(
        "merchant_id",
        F.col("coupons").alias("sibling_coupons"),
        F.col("rate").alias("first_rate"),
        F.year(day).alias("first_year"),
        F.month(day).alias("first_month"),
        F.dayofmonth(day).alias("first_monthday"),
        F.weekday(day).alias("first_weekday"),
    )
    merchant_features = merchants.join(discounts, "merchant_id")
    return lookup_join(
        coupons.select("coupon_id", "merchant_id"),
        merchant_features,
        hot_merchants,
        ["coupon_id"],
    )


def coupon_link_features(log: DataFrame) -> DataFrame:
    """Build two-hop features: ``coupon_merchant_features`` plus the first coupon of the merchant's first user."""
    # A merchant's log row count is an upper bound on its coupon count, so hot keys can be detected from the log.
    one_hop_features = checkpointed(
        coupon_merchant_features(log, find_hot_keys(log, ["merchant_id"]))
    )
    users = build_entity_table(log, "user_id", "coupon_id").select(
        "user_id", F.col("coupon_id").alias("user_first_coupon")
    )
    return lookup_join(one_hop_features, users, ["user_id"], ["coupon_id"]).select(
        "coupon_id",
        "merchant_id",
        "merchant_band",
        F.col("user_id").alias("first_user_id"),
        "user_first_coupon",
        "sibling_coupons",
        *(
            f"first_{suffix}"
            for suffix in ("rate", "year", "month", "monthday", "weekday")
        ),
    )


def merchant_modes(coupons: DataFrame) -> DataFrame:
    """Return each merchant's coupon count, plus the distinct count and mode of its offers and receipt weekdays."""
    valid_coupons = _drop_null_merchants(coupons).withColumn(
        "weekday", F.weekday(parse_day(F.col("date_received")))
    )
    output_cols = {
        "discount_rate": ("distinct_offers", "top_offer"),
        "weekday": ("distinct_weekdays", "top_weekday"),
    }
    return summarize_categories(
        valid_coupons, "merchant_id", output_cols, count_as="coupons"
    )


def merchant_offer_moments(coupons: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, min, max, standard deviation and skewness per merchant and offer measure."""
    measures = [F.col(name).cast("double").alias(name) for name in OFFER_MEASURES]
    unpivoted = with_offer(_drop_null_merchants(coupons)).unpivot(
        "merchant_id", measures, "measure", "value"
    )
    value = F.col("value")
    return unpivoted.groupBy("merchant_id", "measure").agg(
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.avg(value).alias("mean"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.stddev_samp(value).alias("spread"),
        sample_skewness(value).alias("skew"),
    )


def user_link_features(log: DataFrame) -> DataFrame:
    """Aggregate coupons per merchant, then roll the merchants up to one row per user."""
    coupons = with_offer(
        _drop_null_merchants(
            build_entity_table(log, "coupon_id", "merchant_id", "discount_rate")
        )
    )
    per_merchant = coupons.groupBy("merchant_id").agg(
        F.count("*").alias("coupons"),
        F.sum("rate").alias("rate_total"),
        F.count("rate").alias("rates"),
    )
    merchants = build_entity_table(log, "merchant_id", "user_id").join(
        per_merchant, "merchant_id", "left"
    )
    per_user = (
        merchants.fillna(0, ["coupons"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("merchants"),
            F.sum("coupons").alias("coupons"),
            F.avg("coupons").alias("mean_coupons"),
            F.max("coupons").alias("max_coupons"),
            F.try_divide(F.sum("rate_total"), F.sum("rates")).alias("mean_rate"),
            F.avg(F.try_divide("rate_total", "rates")).alias("mean_of_mean_rates"),
        )
    )
    users = log.select("user_id").dropna().distinct()
    return users.join(per_user, "user_id", "left").fillna(0, ["merchants", "coupons"])


def build_entity_graph(log: DataFrame) -> EntityGraph:
    """Build the typed entity graph for feature synthesis: user -> merchant -> coupon <- discount."""
    users, merchants, coupons = run_concurrently(
        log.sparkSession,
        [
            lambda: checkpointed(build_entity_table(log, "user_id", "coupon_id")),
            lambda: checkpointed(
                build_entity_table(log, "merchant_id", "user_id", "distance")
            ),
            lambda: checkpointed(build_coupon_table(log)),
        ],
    )
    received = parse_day(F.col("date_received")).alias("received")
    band = distance_band(F.col("distance")).alias("band")
    offers = with_offer(coupons).select(
        "coupon_id", "merchant_id", "discount_rate", *OFFER_MEASURES, received
    )
    discounts = with_offer(build_discount_table(coupons)).select(
        "merchant_id", "rate", received
    )
    return EntityGraph(
        entities=[
            Entity(
                "user",
                "user_id",
                users.select("user_id", F.col("coupon_id").alias("first_coupon")),
            ),
            Entity(
                "merchant",
                "merchant_id",
                merchants.select("merchant_id", "user_id", band),
            ),
            Entity("coupon", "coupon_id", offers),
            Entity("discount", "merchant_id", discounts),
        ],
        links=[
            Link(parent="user", child="merchant", foreign_key="user_id"),
            Link(parent="merchant", child="coupon", foreign_key="merchant_id"),
            Link(parent="discount", child="coupon", foreign_key="merchant_id"),
        ],
    )


def _drop_null_merchants(coupons: DataFrame) -> DataFrame:
    return coupons.where(F.col("merchant_id").isNotNull())
