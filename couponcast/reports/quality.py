"""Data quality checks to run on the logs before feature engineering."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.features.rows import (
    COMPOSITE_KEYS,
    TEST,
    TRAIN,
    log_order,
    with_outcome,
)
from couponcast.functions.numbers import round_to_hundredths
from couponcast.functions.offers import NO_OFFER, parse_offer
from couponcast.functions.text import (
    BIGINT_DIGITS,
    INT_DIGITS,
    MISSING,
    fill_missing,
    is_digits,
    is_present,
)
from couponcast.sources.lines import FEEDS, HEADER_LINE
from couponcast.sources.tables import ID_FIELDS, OFFLINE_FIELDS


def count_rule_violations(log: DataFrame) -> DataFrame:
    """Return the violation count and first failing row ID per split and rule, including rules with no violations."""
    rule_aggs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(name).alias("bad_rows"),
            F.min(F.when(F.col(name), F.col("row_id"))).alias("first_row_id"),
        )
        for name in _validation_rules()
    ]
    flagged = with_outcome(log).withColumns(_validation_rules())
    train, test = (
        flagged.where(F.col("split") == split)
        .agg(F.array(*rule_aggs).alias("findings"))
        .select(F.lit(split).alias("split"), F.inline("findings"))
        for split in (TRAIN, TEST)
    )
    return train.unionByName(test)


def audit_delivered_files(lines: DataFrame) -> DataFrame:
    """Count each exported file's delivered, distinct and missing lines, and lines with the wrong field count."""
    expected_field_count = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, len(feed.fields))
            for feed in FEEDS.values()
        ),
        F.lit(len(OFFLINE_FIELDS)),
    )
    is_malformed = (F.col("line_no") != HEADER_LINE) & (
        F.size(F.split("line_text", ",")) != expected_field_count
    )
    distinct_lines = lines.groupBy("feed", "file_name", "line_no").agg(
        F.count("*").alias("deliveries"), F.bool_or(is_malformed).alias("is_wrong")
    )
    last_line = F.max("line_no")
    return distinct_lines.groupBy("feed", "file_name").agg(
        F.sum("deliveries").alias("delivered"),
        F.count("*").alias("distinct_lines"),
        last_line.alias("last_line"),
        (F.greatest(last_line, F.lit(0)) - F.count_if(F.col("line_no") >= 1)).alias(
            "missing_lines"
        ),
        F.count_if("is_wrong").alias("wrong_width"),
    )


def find_key_collisions(log: DataFrame) -> DataFrame:
    """Find composite keys where distinct ID pairs collide when concatenated without a separator."""
    # Pairs that concatenate to the same string can be distinguished by the length of the first ID.
    key_structs = (
        F.struct(
            F.lit(name).alias("key_name"),
            F.concat(fill_missing(F.col(left)), fill_missing(F.col(right))).alias(
                "key_text"
            ),
            F.length(fill_missing(F.col(left))).alias("cut"),
        )
        for name, (left, right) in COMPOSITE_KEYS.items()
    )
    key_counts = (
        log.select(F.inline(F.array(*key_structs)))
        .groupBy("key_name", "key_text")
        .agg(F.count_distinct("cut").alias("pairs"), F.count("*").alias("row_count"))
    )
    return key_counts.where(F.col("pairs") > 1)


def find_conflicting_coupons(log: DataFrame) -> DataFrame:
    """Find coupons with multiple merchants or offers, and count the rows that differ from each coupon's first row."""
    variants = (
        log.where(F.col("coupon_id").isNotNull())
        .groupBy("coupon_id", "merchant_id", "discount_rate")
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*log_order())).alias("position")
        )
    )
    first_variant = F.min_by(
        F.struct("merchant_id", "discount_rate", "rows"), "position"
    )
    coupons = variants.groupBy("coupon_id").agg(
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_distinct("discount_rate").alias("offers"),
        first_variant["merchant_id"].alias("first_merchant_id"),
        first_variant["discount_rate"].alias("first_offer"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - first_variant["rows"]).alias("differing_rows"),
    )
    return coupons.where((F.col("merchants") > 1) | (F.col("offers") > 1))


def build_offer_catalogue(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Parse each distinct discount string once into its offer terms. Each key of ``logs`` becomes a count column."""
    tagged_logs = (
        log.select("discount_rate", F.lit(name).alias("log")).dropna()
        for name, log in logs.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged_logs)
        .groupBy("discount_rate")
        .agg(*(F.count_if(F.col("log") == name).alias(name) for name in logs))
    )
    offer_cols = parse_offer(F.col("discount_rate"))._asdict()
    rounded_rate = F.when(F.col("kind") != NO_OFFER, round_to_hundredths(F.col("rate")))
    rounded_rate = rounded_rate.when(F.trim("discount_rate") == MISSING, 0.0)
    return counts.withColumns(offer_cols).select(
        "discount_rate", *offer_cols, rounded_rate.alias("short_rate"), *logs
    )


def _validation_rules() -> dict[str, Column]:
    """Return a predicate per rule that is true for violating rows, and false or null otherwise."""
    offer = parse_offer(F.col("discount_rate"))
    receipt_fields = ("coupon_id", "discount_rate", "date_received")
    non_null_count = sum(
        F.col(field).isNotNull().cast("int") for field in receipt_fields
    )
    invalid_ids = (~is_digits(F.col(field), BIGINT_DIGITS) for field in ID_FIELDS)
    invalid_dates = (
        is_present(F.col(f"date_{event}")) & F.col(event).isNull()
        for event in ("received", "used")
    )
    return {
        "missing_id": F.col("user_id").isNull() | F.col("merchant_id").isNull(),
        "bad_id": F.greatest(*invalid_ids),
        "bad_offer": is_present(F.col("discount_rate"))
        & ((offer.kind == NO_OFFER) | offer.rate.isNull()),
        "bad_distance": ~is_digits(F.col("distance"), INT_DIGITS),
        "bad_day": F.greatest(*invalid_dates),
        "used_before_received": F.col("gap") < 0,
        "incomplete_receipt": non_null_count.between(1, 2),
    }
