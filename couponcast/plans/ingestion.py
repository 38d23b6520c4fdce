"""Queries that load, convert and update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponcast.jobs.feature_files import FeatureFiles
from couponcast.jobs.ingest import convert_offline_log, ingest_feed
from couponcast.jobs.merge import CorrectedLog, ReceiptCounts
from couponcast.plans.sql_terms import OFFLINE, count_where, with_outcome
from couponcast.session import new_run_folder
from couponcast.sources.tables import (
    FEATURE_COLUMNS,
    FEATURE_ROWS,
    LOG_CORRECTIONS,
    LOG_LINES,
    OFFLINE_LOG,
    SCORING_RECEIPTS,
)

ROUTED_LINES = """lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda x: nullif(nullif(x, ''), 'null')) AS f,
           CASE WHEN feed = 'offline' AND len(f) = 7 AND regexp_matches(line_text, '^(([0-9]*|null),){3}') THEN feed
                WHEN feed = 'online' AND len(f) = 7 AND regexp_matches(line_text, '^(([0-9]*|null),){2}') THEN feed
                WHEN feed = 'scoring' AND len(f) = 6 AND regexp_matches(line_text, '^(([0-9]*|null),){3}') THEN feed
                ELSE 'quarantine' END AS destination
    FROM (SELECT DISTINCT * FROM log_lines WHERE line_no <> 1))"""


def ingest_offline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw offline log, quarantine malformed lines and return the accepted rows."""
    return _ingest(spark, data_dir, "offline")


INGEST_OFFLINE_FILES_SQL = f"""
WITH {ROUTED_LINES}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS merchant_id, f[3] AS coupon_id, f[4] AS discount_rate,
       f[5] AS distance, f[6] AS date_received, f[7] AS date_used
FROM lines WHERE destination = 'offline'"""


def ingest_online_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw online log, quarantine malformed lines and return the accepted rows."""
    return _ingest(spark, data_dir, "online")


INGEST_ONLINE_FILES_SQL = f"""
WITH {ROUTED_LINES}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS merchant_id, f[3] AS action_code, f[4] AS coupon_id,
       f[5] AS discount_rate, f[6] AS date_received, f[7] AS date_used
FROM lines WHERE destination = 'online'"""


def ingest_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw scoring set, quarantine malformed lines and return the accepted rows."""
    return _ingest(spark, data_dir, "scoring")


INGEST_SCORING_FILES_SQL = f"""
WITH {ROUTED_LINES}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS merchant_id, f[3] AS coupon_id, f[4] AS discount_rate,
       f[5] AS distance, f[6] AS date_received
FROM lines WHERE destination = 'scoring'"""


def typed_offline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the offline log to numeric and date types, write it and return the successfully converted rows."""
    return convert_offline_log(
        OFFLINE_LOG.read(spark, data_dir), new_run_folder(spark, "typed-log")
    ).accepted.read()


TYPED_OFFLINE_LOG_SQL = f"""
WITH {OFFLINE}
SELECT row_id, user_id::BIGINT AS user_id, merchant_id::BIGINT AS merchant_id, coupon_id::BIGINT AS coupon_id,
       CASE WHEN kind >= 0 THEN exact_rate END AS rate, distance::INT AS distance,
       received AS date_received, used AS date_used
FROM offline o
WHERE regexp_full_match(coalesce(o.user_id, '0'), '[0-9]{{1,18}}')
  AND regexp_full_match(coalesce(o.merchant_id, '0'), '[0-9]{{1,18}}')
  AND regexp_full_match(coalesce(o.coupon_id, '0'), '[0-9]{{1,18}}')
  AND (o.distance IS NULL OR band >= 0)
  AND (coalesce(discount_rate, '0') = '0' OR kind >= 0 AND exact_rate IS NOT NULL)
  AND (coalesce(o.date_received, '0') = '0' OR received IS NOT NULL)
  AND (coalesce(o.date_used, '0') = '0' OR used IS NOT NULL)"""


def feature_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix to train and test CSV files and read them back as feature vectors."""
    feature_files = FeatureFiles(FEATURE_COLUMNS)
    output_dirs = feature_files.write(
        FEATURE_ROWS.read(spark, data_dir), new_run_folder(spark, "feature-files")
    )
    return feature_files.read_vectors(spark, output_dirs).select(
        "row_id", "split", "features", "target"
    )


FEATURE_FILE_ROUND_TRIP_SQL = f"""
SELECT row_id, CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split,
       list_transform([{", ".join(FEATURE_COLUMNS)}],
                      lambda x: CASE WHEN x IS NULL OR isnan(x) OR x = 'inf' THEN 0 ELSE x END) AS features,
       CASE WHEN label = -1 THEN 0 ELSE label END AS target
FROM feature_rows"""


def merge_log_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled offline log, upsert the corrections and return the merged table."""
    corrected_log = CorrectedLog(spark, new_run_folder(spark, "corrected-log"))
    corrected_log.create(OFFLINE_LOG.read(spark, data_dir))
    corrected_log.merge(LOG_CORRECTIONS.read(spark, data_dir))
    return corrected_log.read()


MERGE_LOG_CORRECTIONS_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM log_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT *, CASE WHEN row_id IN (SELECT row_id FROM offline_log) THEN 'updated' ELSE 'inserted' END AS origin
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM offline_log WHERE row_id NOT IN (SELECT row_id FROM winners))
SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used, origin, label
FROM {with_outcome("merged")}"""


def merge_new_receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offline log's user and coupon counts, merge the scoring set incrementally and return the counts."""
    counts = ReceiptCounts(spark, new_run_folder(spark, "receipt-counts"))
    counts.create(OFFLINE_LOG.read(spark, data_dir))
    counts.merge(SCORING_RECEIPTS.read(spark, data_dir), batch=SCORING_RECEIPTS.name)
    return counts.read()


MERGE_NEW_RECEIPT_COUNTS_SQL = f"""
SELECT user_id, coupon_id, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS user_rows,
       count(*) AS user_coupon_rows, {count_where("is_new")} AS added_rows
FROM (SELECT user_id, coupon_id, false AS is_new FROM offline_log
      UNION ALL SELECT user_id, coupon_id, true FROM scoring_receipts)
GROUP BY user_id, coupon_id"""


def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return ingest_feed(
        LOG_LINES.read(spark, data_dir), feed, new_run_folder(spark, "ingest")
    ).accepted.read()
