"""Queries that report on coupon redemption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponcast.jobs.extract import read_combined_log
from couponcast.plans.sql_terms import COMBINED, OFFLINE, count_where
from couponcast.reports.redemption import (
    by_distance,
    by_offer_kind,
    delay_curve,
    merchant_reach,
)
from couponcast.sources.tables import OFFLINE_LOG


def redemption_by_offer_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time redemption rate by offer type and weekend receipt flag."""
    return by_offer_kind(read_combined_log(spark, data_dir))


REDEMPTION_BY_OFFER_KIND_SQL = f"""
WITH {COMBINED}
SELECT kind, weekend, count(*) AS row_count, {count_where("is_redeemed")} AS redeemed,
       redeemed / row_count AS redemption_rate, avg(user_rows) AS mean_user_rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows FROM combined)
WHERE split = 'train' GROUP BY kind, weekend"""


def redemption_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redemption rate by distance band and minimum spend."""
    return by_distance(OFFLINE_LOG.read(spark, data_dir))


REDEMPTION_BY_DISTANCE_SQL = f"""
WITH {OFFLINE}
SELECT band, threshold, count(*) AS receipts, {count_where("label = 1")} AS redeemed,
       {count_where("label = -1")} AS late, {count_where("label = 0")} AS unused, redeemed / receipts AS redemption_rate
FROM offline WHERE is_receipt GROUP BY band, threshold"""


def redemption_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative redemption rate by days since receipt for each offer type."""
    return delay_curve(OFFLINE_LOG.read(spark, data_dir))


REDEMPTION_DELAY_CURVE_SQL = f"""
WITH {OFFLINE}
SELECT kind, greatest(gap, 0) AS delay_days, count(*) AS used,
       (sum(count(*)) OVER (PARTITION BY kind ORDER BY delay_days))::BIGINT AS used_so_far,
       used_so_far / any_value(of_kind) AS share_so_far
FROM (SELECT kind, gap, count(*) OVER (PARTITION BY kind) AS of_kind FROM offline WHERE is_receipt)
WHERE gap IS NOT NULL GROUP BY kind, delay_days"""


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who received each merchant's coupons, per month and overall."""
    return merchant_reach(read_combined_log(spark, data_dir))
