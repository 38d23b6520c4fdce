"""Row-level queries over the logs: labels, row features, counts and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.counts import (
    USER_COUNTS,
    monthly_counts,
    prior_receipt_counts,
    with_user_counts,
)
from couponcast.features.matrix import MATRIX_FEATURES, feature_matrix, zero_filled
from couponcast.features.rows import (
    NEXT,
    ROW_FEATURES,
    ROW_KEY,
    TRAIN,
    append_next,
    fill_nulls_and_add_keys,
    with_outcome,
    with_row_features,
)
from couponcast.functions.numbers import finite_or_null
from couponcast.functions.offers import parse_offer
from couponcast.functions.text import distance_band
from couponcast.jobs.extract import read_combined_log
from couponcast.operators.joins import full_outer_join_blocks
from couponcast.plans.entities import COUPON_RELATIONAL_FEATURES_SQL
from couponcast.plans.sql_terms import COMBINED, OFFLINE, with_next_receipts
from couponcast.reports.drift import compute_feature_drift
from couponcast.sources.tables import (
    LOGGED_SCORES,
    NEXT_RECEIPTS,
    OFFLINE_LOG,
    RECEIPT_FIELDS,
    SCORE_COLUMNS,
)


def redemption_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from receipt to use and the on-time redemption label for each offline row."""
    labelled_df = with_outcome(OFFLINE_LOG.read(spark, data_dir))
    return labelled_df.select(
        "row_id", F.col("gap").alias("gap_days"), "label", "target"
    )


REDEMPTION_LABELS_SQL = f"WITH {OFFLINE} SELECT row_id, gap AS gap_days, label, is_redeemed::INT AS target FROM offline"


def filled_log_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the combined log and add composite keys, omitting the separator for legacy consumers."""
    return fill_nulls_and_add_keys(read_combined_log(spark, data_dir), separator="")


FILLED_LOG_WITH_KEYS_SQL = f"""
WITH {COMBINED}
SELECT *, user_id || coupon_id AS unid, user_id || merchant_id AS umid, merchant_id || coupon_id AS mcid,
       CASE distance WHEN '0' THEN '-1' ELSE distance END AS distance_code
FROM (SELECT split, row_id, {", ".join(f"coalesce({name}, '0') AS {name}" for name in RECEIPT_FIELDS)} FROM combined)"""


def receipt_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer, distance and calendar features for every training and scoring row."""
    return with_row_features(read_combined_log(spark, data_dir)).select(
        *ROW_KEY, *ROW_FEATURES
    )


RECEIPT_ROW_FEATURES_SQL = f"""
WITH {COMBINED}
SELECT split, row_id, rate, threshold, reduction, kind, band, weekday, monthday, weekend FROM combined"""


def receipt_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's row counts for each row: overall, per coupon, per day, and per coupon and day."""
    return with_user_counts(read_combined_log(spark, data_dir)).select(
        *ROW_KEY, *USER_COUNTS
    )


RECEIPT_COUNT_FEATURES_SQL = f"""
WITH {COMBINED}
SELECT split, row_id, count(*) OVER (PARTITION BY user_id) AS user_rows,
       count(*) OVER (PARTITION BY user_id, coupon_id) AS user_coupon_rows,
       count(*) OVER (PARTITION BY user_id, date_received) AS user_day_rows,
       count(*) OVER (PARTITION BY user_id, coupon_id, date_received) AS user_coupon_day_rows
FROM combined"""


def monthly_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's monthly counts for each receipt, which are comparable between training and scoring."""
    return monthly_counts(read_combined_log(spark, data_dir))


MONTHLY_COUNT_FEATURES_SQL = f"""
WITH {COMBINED}
SELECT split, row_id, month_start, count(*) OVER (PARTITION BY user_id, month_start) AS month_receipts,
       count(*) OVER (PARTITION BY user_id, month_start, coupon_id) AS month_same_coupon,
       count(DISTINCT coupon_id) OVER (PARTITION BY user_id, month_start) AS month_coupons
FROM (SELECT *, date_trunc('month', received)::DATE AS month_start FROM combined WHERE is_receipt)"""


def past_only_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's counts for each receipt, using only earlier receipts to avoid data leakage."""
    return prior_receipt_counts(read_combined_log(spark, data_dir))


PAST_ONLY_COUNT_FEATURES_SQL = f"""
WITH {COMBINED}
SELECT split, row_id, count(*) OVER past AS past_receipts,
       rank() OVER (PARTITION BY user_id, coupon_id ORDER BY received) - 1 AS past_same_coupon,
       count(*) OVER (PARTITION BY user_id ORDER BY received
                      RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS past_15_days,
       (received - max(received) OVER past)::INT AS days_since_last
FROM combined WHERE is_receipt
WINDOW past AS (PARTITION BY user_id ORDER BY received
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def receipt_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine row, count and coupon features into a zero-filled matrix of doubles, ready for scaling."""
    return zero_filled(feature_matrix(read_combined_log(spark, data_dir))).drop("label")


RECEIPT_FEATURE_MATRIX_SQL = f"""
WITH {COMBINED}
SELECT split, row_id, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in MATRIX_FEATURES)}
FROM combined JOIN ({RECEIPT_COUNT_FEATURES_SQL}) USING (split, row_id)
LEFT JOIN ({COUPON_RELATIONAL_FEATURES_SQL}) USING (coupon_id)"""


def next_month_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training receipts and a later month's receipts."""
    log_df = read_combined_log(spark, data_dir)
    is_new = F.col("split") == NEXT
    baseline_df = (
        feature_matrix(log_df, "is_receipt")
        .where((F.col("split") == TRAIN) & F.col("is_receipt"))
        .drop("is_receipt")
    )
    new_df = feature_matrix(
        append_next(log_df, NEXT_RECEIPTS.read(spark, data_dir))
    ).where(is_new)
    return compute_feature_drift(
        zero_filled(baseline_df.unionByName(new_df)), MATRIX_FEATURES, is_new
    )


NEXT_RECEIPT_FEATURES_SQL = f"SELECT * FROM ({with_next_receipts(RECEIPT_FEATURE_MATRIX_SQL)}) WHERE split = 'next'"

NEXT_MONTH_FEATURE_DRIFT_SQL = f"""
WITH {OFFLINE},
compared AS (
    SELECT * FROM ({RECEIPT_FEATURE_MATRIX_SQL})
    WHERE split = 'train' AND row_id IN (SELECT row_id FROM offline WHERE is_receipt)
    UNION ALL {NEXT_RECEIPT_FEATURES_SQL}),
sides AS (
    SELECT feature, v, CASE WHEN split = 'train' THEN v END AS base, CASE WHEN split = 'next' THEN v END AS later
    FROM (UNPIVOT compared ON {", ".join(MATRIX_FEATURES)} INTO NAME feature VALUE v)),
gaps AS (
    SELECT *, abs(count(base) OVER up_to / nullif(count(base) OVER whole, 0)
                  - count(later) OVER up_to / nullif(count(later) OVER whole, 0)) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v))
SELECT feature, count(base) AS base_rows, count(later) AS new_rows, avg(base) AS base_mean, avg(later) AS new_mean,
       CASE WHEN min(base) < max(base) THEN (new_mean - base_mean) / stddev_pop(base) END AS shift,
       max(gap) AS max_share_gap
FROM (SELECT unnest({list(MATRIX_FEATURES)}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the offline log's offer and distance features with the logged scores on ``row_id``."""
    offer = parse_offer(F.col("discount_rate"))
    features_df = OFFLINE_LOG.read(spark, data_dir).select(
        "row_id",
        offer.kind.alias("kind"),
        offer.rate.alias("rate"),
        distance_band(F.col("distance")).alias("band"),
    )
    scores_df = LOGGED_SCORES.read(spark, data_dir).select(
        "row_id", *(finite_or_null(F.col(name)).alias(name) for name in SCORE_COLUMNS)
    )
    return full_outer_join_blocks(
        {"in_log": features_df, "in_scores": scores_df}, "row_id"
    )


JOIN_FEATURE_BLOCKS_SQL = f"""
WITH {OFFLINE}
SELECT row_id, o.row_id IS NOT NULL AS in_log, s.row_id IS NOT NULL AS in_scores, kind, exact_rate AS rate, band,
       {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in SCORE_COLUMNS)}
FROM offline o FULL JOIN logged_scores s USING (row_id)"""
