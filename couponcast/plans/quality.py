"""Queries that profile and audit the raw logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.jobs.extract import read_combined_log
from couponcast.operators.grouping import deduplicate_rows
from couponcast.operators.summaries import frequent_values, profile_columns
from couponcast.plans.sql_terms import COMBINED, ENTITIES, count_where, with_offer
from couponcast.reports.quality import (
    find_conflicting_coupons,
    audit_delivered_files,
    find_key_collisions,
    build_offer_catalogue,
    count_rule_violations,
)
from couponcast.sources.tables import (
    ID_FIELDS,
    LOG_LINES,
    OFFLINE_FIELDS,
    OFFLINE_LOG,
    ONLINE_LOG,
    SCORING_RECEIPTS,
)

RAW_LOGS = (OFFLINE_LOG, ONLINE_LOG, SCORING_RECEIPTS)


def profile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, null and distinct counts of every column in the three raw logs."""
    profile_dfs = (
        profile_columns(log.read(spark, data_dir)).select(
            F.lit(log.name).alias("table_name"), "*"
        )
        for log in RAW_LOGS
    )
    return reduce(DataFrame.unionByName, profile_dfs)


PROFILE_LOGS_SQL = " UNION ALL ".join(f"""
SELECT '{log.name}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
       row_count - count({name}) AS null_count, null_count > 0 AS has_null, count(DISTINCT {name}) AS distinct_values
FROM {log.name}""" for log in RAW_LOGS for name, data_type in log.columns.items())


def log_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and scoring rows that violate each format or consistency rule."""
    return count_rule_violations(read_combined_log(spark, data_dir))


LOG_VALIDATION_REPORT_SQL = f"""
WITH {COMBINED},
breaches AS (
    SELECT *, 'missing_id' AS rule_name FROM combined WHERE user_id IS NULL OR merchant_id IS NULL
    UNION ALL SELECT *, 'bad_id' FROM combined
    WHERE NOT (regexp_full_match(user_id, '[0-9]{{1,18}}') AND regexp_full_match(merchant_id, '[0-9]{{1,18}}')
               AND regexp_full_match(coupon_id, '[0-9]{{1,18}}'))
    UNION ALL SELECT *, 'bad_offer' FROM combined WHERE discount_rate <> '0' AND (kind = -1 OR rate IS NULL)
    UNION ALL SELECT *, 'bad_distance' FROM combined WHERE distance IS NOT NULL AND band = -1
    UNION ALL SELECT *, 'bad_day' FROM combined
    WHERE date_received <> '0' AND received IS NULL OR date_used <> '0' AND used IS NULL
    UNION ALL SELECT *, 'used_before_received' FROM combined WHERE gap < 0
    UNION ALL SELECT *, 'incomplete_receipt' FROM combined
    WHERE list_count([coupon_id, discount_rate, date_received]) IN (1, 2)),
wanted AS (
    SELECT split, unnest(['missing_id', 'bad_id', 'bad_offer', 'bad_distance', 'bad_day', 'used_before_received',
                          'incomplete_receipt']) AS rule_name
    FROM (VALUES ('train'), ('test')) splits(split))
SELECT split, rule_name, count(row_id) AS bad_rows, min(row_id) AS first_row_id
FROM wanted LEFT JOIN breaches USING (split, rule_name) GROUP BY split, rule_name"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each exported file for missing lines, duplicate lines and incorrect field counts."""
    return audit_delivered_files(LOG_LINES.read(spark, data_dir))


DELIVERY_AUDIT_SQL = """
SELECT feed, file_name, count(*) AS delivered, count(DISTINCT line_no) AS distinct_lines, max(line_no) AS last_line,
       greatest(last_line, 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing_lines,
       count(DISTINCT line_no) FILTER (
           WHERE line_no <> 1 AND len(string_split(line_text, ',')) <> CASE feed WHEN 'scoring' THEN 6 ELSE 7 END
       ) AS wrong_width
FROM log_lines GROUP BY feed, file_name"""


def distinct_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the offline log and count the occurrences of each row."""
    return deduplicate_rows(OFFLINE_LOG.read(spark, data_dir), OFFLINE_FIELDS)


DISTINCT_LOG_ROWS_SQL = f"""
SELECT min(row_id) AS row_id, {", ".join(OFFLINE_FIELDS)}, count(*) AS copies FROM offline_log GROUP BY ALL"""


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concatenated composite keys shared by different id pairs, which would join the wrong entities."""
    return find_key_collisions(read_combined_log(spark, data_dir))


COMPOSITE_KEY_COLLISIONS_SQL = f"""
WITH {COMBINED},
ids AS (
    SELECT coalesce(user_id, '0') AS u, coalesce(merchant_id, '0') AS m, coalesce(coupon_id, '0') AS c FROM combined)
SELECT key_name, a || b AS key_text, count(DISTINCT (a, b)) AS pairs, count(*) AS row_count
FROM (SELECT 'unid' AS key_name, u AS a, c AS b FROM ids
      UNION ALL SELECT 'umid', u, m FROM ids UNION ALL SELECT 'mcid', m, c FROM ids)
GROUP BY ALL HAVING pairs > 1"""


def coupon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coupons with conflicting merchants or offers, which keep-first deduplication would hide."""
    return find_conflicting_coupons(read_combined_log(spark, data_dir))


COUPON_CONFLICTS_SQL = f"""
WITH {ENTITIES}
SELECT coupon_id, count(DISTINCT r.merchant_id) AS merchants, count(DISTINCT r.discount_rate) AS offers,
       c.merchant_id AS first_merchant_id, c.discount_rate AS first_offer, count(*) AS row_count,
       {count_where("r.merchant_id IS DISTINCT FROM c.merchant_id OR r.discount_rate IS DISTINCT FROM c.discount_rate")}
           AS differing_rows
FROM combined r JOIN coupons c USING (coupon_id)
GROUP BY ALL HAVING count(DISTINCT r.merchant_id) > 1 OR count(DISTINCT r.discount_rate) > 1"""


def discount_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct discount string with its parsed terms and its row count in each of the three logs."""
    count_cols = ("offline_rows", "online_rows", "scoring_rows")
    return build_offer_catalogue(
        {name: log.read(spark, data_dir) for name, log in zip(count_cols, RAW_LOGS)}
    )


DISCOUNT_TERMS_SQL = f"""
WITH texts AS (
    SELECT discount_rate, 1 AS log FROM offline_log
    UNION ALL SELECT discount_rate, 2 FROM online_log UNION ALL SELECT discount_rate, 3 FROM scoring_receipts)
SELECT discount_rate, kind, threshold, reduction, exact_rate AS rate,
       CASE WHEN kind >= 0 THEN t.rate WHEN regexp_full_match(discount_rate, ' *0 *') THEN 0 END AS short_rate,
       {count_where("log = 1")} AS offline_rows, {count_where("log = 2")} AS online_rows,
       {count_where("log = 3")} AS scoring_rows
FROM {with_offer("texts")} t WHERE discount_rate IS NOT NULL GROUP BY ALL"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: users, merchants and coupons that appear in at least 0.5% of offline rows."""
    return frequent_values(
        OFFLINE_LOG.read(spark, data_dir), ID_FIELDS, share=0.005, error=0.001
    )
