"""Queries that compute historical behaviour features for users, merchants and coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponcast.features.history import (
    coupon_history,
    merchant_history,
    online_activity,
    user_history,
    user_merchant_history,
)
from couponcast.jobs.extract import read_combined_log
from couponcast.jobs.training_set import store_training_set
from couponcast.plans.sql_terms import COMBINED, OFFLINE, count_where, with_outcome
from couponcast.session import new_run_folder
from couponcast.sources.tables import OFFLINE_LOG, ONLINE_LOG, SCORING_RECEIPTS

_RECEIPTS = count_where("is_receipt")
_REDEEMED = count_where("is_receipt AND is_redeemed")


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coupon receipts, redemptions and purchases per user."""
    return user_history(OFFLINE_LOG.read(spark, data_dir))


USER_HISTORY_FEATURES_SQL = f"""
WITH {OFFLINE}
SELECT user_id, {_RECEIPTS} AS receipts, {_REDEEMED} AS redeemed, count(used) AS purchases,
       count(DISTINCT merchant_id) AS merchants, redeemed / nullif(receipts, 0) AS redemption_rate,
       avg(gap) FILTER (WHERE is_receipt AND is_redeemed) AS mean_gap,
       avg(band) FILTER (WHERE used IS NOT NULL AND band >= 0) AS mean_band, max(used) AS last_purchase
FROM offline WHERE user_id IS NOT NULL GROUP BY user_id"""


def merchant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coupon usage, purchases and buyers per merchant."""
    return merchant_history(OFFLINE_LOG.read(spark, data_dir))


MERCHANT_HISTORY_FEATURES_SQL = f"""
WITH {OFFLINE}
SELECT merchant_id, {_RECEIPTS} AS receipts, {_REDEEMED} AS redeemed, count(used) AS purchases,
       count(DISTINCT user_id) FILTER (WHERE days >= 1) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE days >= 2) AS repeat_buyers,
       redeemed / nullif(receipts, 0) AS redemption_rate,
       median(band) FILTER (WHERE is_receipt AND is_redeemed AND band >= 0) AS median_band
FROM (SELECT *, count(DISTINCT used) OVER (PARTITION BY merchant_id, user_id) AS days FROM offline)
WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""


def coupon_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's receipt date range, peak day, distinct user count and redemption rate."""
    return coupon_history(OFFLINE_LOG.read(spark, data_dir))


COUPON_HISTORY_FEATURES_SQL = f"""
WITH {OFFLINE}
SELECT coupon_id, count(*) AS receipts, count(DISTINCT user_id) AS holders, {_REDEEMED} AS redeemed,
       redeemed / receipts AS redemption_rate, min(received) AS first_received, max(received) AS last_received,
       first(received ORDER BY that_day DESC, received) AS peak_day, max(that_day) AS peak_receipts
FROM (SELECT *, count(*) OVER (PARTITION BY coupon_id, received) AS that_day FROM offline WHERE is_receipt)
GROUP BY coupon_id"""


def user_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring receipt to the history of its user-merchant pair."""
    return user_merchant_history(
        SCORING_RECEIPTS.read(spark, data_dir), OFFLINE_LOG.read(spark, data_dir)
    )


USER_MERCHANT_FEATURES_SQL = f"""
WITH {OFFLINE},
pairs AS (
    SELECT user_id, merchant_id, {_RECEIPTS} AS receipts, {_REDEEMED} AS redeemed, count(used) AS purchases,
           max(used) AS last_purchase
    FROM offline GROUP BY ALL)
SELECT row_id, coalesce(receipts, 0) AS pair_receipts, coalesce(redeemed, 0) AS pair_redeemed,
       coalesce(purchases, 0) AS pair_purchases, last_purchase,
       pair_purchases / nullif((SELECT count(used) FROM offline o WHERE o.user_id = s.user_id), 0) AS purchase_share
FROM scoring_receipts s LEFT JOIN pairs USING (user_id, merchant_id)"""


def online_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring receipt to its user's aggregated activity from the online log."""
    return online_activity(
        SCORING_RECEIPTS.read(spark, data_dir), ONLINE_LOG.read(spark, data_dir)
    )


ONLINE_ACTIVITY_FEATURES_SQL = f"""
WITH activity AS (
    SELECT user_id, count(*) AS online_rows, {count_where("action_code = '0'")} AS online_views,
           {count_where("action_code = '1'")} AS online_purchases, {_RECEIPTS} AS online_receipts,
           {_REDEEMED} AS online_redeemed
    FROM {with_outcome("online_log")} GROUP BY user_id)
SELECT *, online_redeemed / nullif(online_receipts, 0) AS online_redemption_rate
FROM (SELECT row_id, coalesce(COLUMNS('online_.*'), 0) AS '\\0'
      FROM scoring_receipts LEFT JOIN activity USING (user_id))"""


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each receipt's user, merchant, coupon and user-merchant history as of its receipt date."""
    return store_training_set(
        read_combined_log(spark, data_dir),
        output_dir or new_run_folder(spark, "training-set"),
    )


def _point_in_time_history_sql(name: str, *ids: str) -> str:
    count_sql = f"SELECT count(*) FROM offline o WHERE {' AND '.join(f'o.{key} = r.{key}' for key in ids)}"
    settled_sql = f"{count_sql} AND o.is_receipt AND r.received - o.received >= 16"
    purchases_sql = f", ({count_sql} AND NOT o.is_receipt AND o.used < r.received) AS {name}_purchases"
    return f"""({settled_sql}) AS {name}_settled, ({settled_sql} AND o.is_redeemed) AS {name}_redeemed,
       ({settled_sql} AND o.is_redeemed) / nullif(({settled_sql}), 0) AS {name}_rate{"" if name == "coupon" else purchases_sql}"""


POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH {OFFLINE}, {COMBINED}
SELECT split, row_id, CASE WHEN split = 'train' THEN is_redeemed::INT END AS target,
       {_point_in_time_history_sql("user", "user_id")}, {_point_in_time_history_sql("merchant", "merchant_id")},
       {_point_in_time_history_sql("coupon", "coupon_id")}, {_point_in_time_history_sql("pair", "user_id", "merchant_id")}
FROM combined r WHERE is_receipt"""
