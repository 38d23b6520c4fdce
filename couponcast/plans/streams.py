"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponcast.models.settings import FULL, Profile
from couponcast.models.trees import TreeModel
from couponcast.plans.ingestion import ROUTED_LINES
from couponcast.plans.sql_terms import MATCHED, OFFLINE, count_where
from couponcast.session import new_run_folder
from couponcast.sources.tables import (
    LOG_LINES,
    LOGGED_SCORES,
    OFFLINE_LOG,
    SCORING_RECEIPTS,
)
from couponcast.sources.versions import VersionedFolder
from couponcast.streaming.aggregates import CouponEntities, DailyRedemptions, UserCounts
from couponcast.streaming.ingest import FeedLoader
from couponcast.streaming.scoring import (
    AccuracyMonitor,
    ReceiptScorer,
    save_receipt_model,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each exported line exactly once to its feed's table or to quarantine."""
    return FeedLoader(spark, new_run_folder(spark, "feeds")).catch_up(
        LOG_LINES.stream(spark, data_dir)
    )


STREAM_INGEST_FILES_SQL = f"WITH {ROUTED_LINES} SELECT file_name, line_no, destination, f AS field_values FROM lines"


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four user counts for each combination of user, coupon and receipt date."""
    return UserCounts(spark, new_run_folder(spark, "user-counts")).catch_up(
        OFFLINE_LOG.stream(spark, data_dir)
    )


STREAM_USER_COUNTS_SQL = """
SELECT DISTINCT user_id, coupon_id, date_received, count(*) OVER (PARTITION BY user_id) AS user_rows,
       count(*) OVER (PARTITION BY user_id, coupon_id) AS user_coupon_rows,
       count(*) OVER (PARTITION BY user_id, date_received) AS user_day_rows,
       count(*) OVER (PARTITION BY user_id, coupon_id, date_received) AS user_coupon_day_rows
FROM offline_log"""


def stream_coupon_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the coupon table, keeping each coupon's first log row even if it arrives out of order."""
    return CouponEntities(spark, new_run_folder(spark, "coupons")).catch_up(
        OFFLINE_LOG.stream(spark, data_dir)
    )


STREAM_COUPON_ENTITIES_SQL = """
SELECT coupon_id, row_id, merchant_id, discount_rate, date_received, count(*) OVER (PARTITION BY coupon_id) AS row_count
FROM offline_log WHERE coupon_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY coupon_id)"""


def stream_daily_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate receipts and redemptions by merchant and receipt date."""
    return DailyRedemptions(spark, new_run_folder(spark, "daily")).catch_up(
        OFFLINE_LOG.stream(spark, data_dir)
    )


STREAM_DAILY_REDEMPTIONS_SQL = f"""
WITH {OFFLINE}
SELECT merchant_id, received AS receipt_day, count(*) AS receipts, {count_where("label = 1")} AS redeemed,
       {count_where("label = -1")} AS late, redeemed / receipts AS redemption_rate
FROM offline WHERE is_receipt AND merchant_id IS NOT NULL GROUP BY merchant_id, received"""


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and outcome streams to compute the classifier's accuracy per scoring date."""
    monitor = AccuracyMonitor(spark, new_run_folder(spark, "accuracy"))
    return monitor.catch_up(
        LOGGED_SCORES.stream(spark, data_dir), OFFLINE_LOG.stream(spark, data_dir)
    )


STREAM_SCORE_OUTCOMES_SQL = f"""
WITH {MATCHED}
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_day, count(*) AS pairs, {count_where("positive")} AS redeemed,
       avg(classifier) AS mean_score, avg(((classifier >= 0.5) = positive)::INT) AS accuracy
FROM matched WHERE isfinite(classifier) GROUP BY score_day"""


def stream_score_receipts(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Train and save a forest on the offline log's receipts, then use it to score the stream of new receipts."""
    run_folder = new_run_folder(spark, "live-scores")
    model_versions = VersionedFolder(spark, f"{run_folder}/model")
    save_receipt_model(
        OFFLINE_LOG.read(spark, data_dir), model_versions, profile.forest
    )
    scorer = ReceiptScorer(spark, run_folder, TreeModel.load(model_versions.latest()))
    return scorer.catch_up(SCORING_RECEIPTS.stream(spark, data_dir))
