"""Shared DuckDB SQL fragments for dates, offers, outcomes, entities and ROC AUC."""

from __future__ import annotations


def day(column: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` column as a date."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '1900'
                    THEN try_strptime({column}, '%Y%m%d')::DATE END"""


def distance_band_sql(column: str) -> str:
    """Return SQL that casts a distance column to an integer, or -1 if it is missing or invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN {column}::INT ELSE -1 END"


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching ``condition``, as a non-null bigint."""
    return f"count(*) FILTER (WHERE {condition})"


def with_offer(table: str) -> str:
    """Return a subquery adding offer ``kind``, ``threshold``, ``reduction``, ``exact_rate`` and rounded ``rate``."""
    return rf"""(
    SELECT *,
           CASE WHEN regexp_full_match(discount_rate, ' *[0-9]{{1,9}} *: *[0-9]{{1,9}} *') THEN 1
                WHEN regexp_full_match(discount_rate, ' *0 *') THEN -1
                WHEN regexp_full_match(discount_rate, ' *[0-9]{{1,9}}(\.[0-9]{{1,9}})? *') THEN 0
                ELSE -1 END AS kind,
           CASE WHEN kind = 1 THEN split_part(discount_rate, ':', 1)::INT ELSE 0 END AS threshold,
           CASE WHEN kind = 1 THEN split_part(discount_rate, ':', 2)::INT ELSE 0 END AS reduction,
           CASE kind WHEN 1 THEN 1 - reduction::DOUBLE / nullif(threshold, 0)
                     WHEN 0 THEN discount_rate::DOUBLE ELSE 1 END AS exact_rate,
           printf('%.2f', exact_rate)::DOUBLE AS rate
    FROM {table})"""


def with_outcome(table: str) -> str:
    """Return a subquery adding the parsed received and used dates and the outcome columns derived from them."""
    return f"""(
    SELECT *, {day("date_received")} AS received, {day("date_used")} AS used, (used - received)::INT AS gap,
           coupon_id IS NOT NULL AND received IS NOT NULL AS is_receipt, coalesce(gap <= 15, false) AS is_redeemed,
           CASE WHEN gap IS NULL THEN 0 WHEN gap <= 15 THEN 1 ELSE -1 END AS label
    FROM {table})"""


def first_row_per_key_sql(key: str) -> str:
    """Return a subquery selecting the first row for each non-null key in the combined log."""
    return f"""(
    SELECT * FROM combined WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1)"""


def auc_sql(table: str, group_keys: str) -> str:
    """Return a subquery computing the per-group ROC AUC of ``score`` against ``positive`` by the rank-sum formula."""
    return f"""(
    SELECT {group_keys}, {count_where("positive")} AS positives, {count_where("NOT positive")} AS negatives,
           (sum(mid_rank) FILTER (WHERE positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank FROM {table})
    GROUP BY {group_keys})"""


def with_next_receipts(query: str) -> str:
    """Rewrite ``query`` so that its combined log also includes a later month's receipts as split ``next``."""
    all_splits = f"(FROM {_BOTH_LOGS} UNION ALL BY NAME SELECT 'next' AS split, * FROM next_receipts)"
    return query.replace(_BOTH_LOGS, all_splits)


_BOTH_LOGS = """(
    SELECT 'train' AS split, * FROM offline_log UNION ALL BY NAME SELECT 'test' AS split, * FROM scoring_receipts)"""

OFFLINE = f"offline AS (SELECT *, {distance_band_sql('distance')} AS band FROM {with_offer(with_outcome('offline_log'))})"

COMBINED = f"""combined AS (
    SELECT *, {distance_band_sql("distance")} AS band, coalesce(isodow(received), 0)::INT AS weekday,
           coalesce(day(received), 0)::INT AS monthday, (weekday >= 6)::INT AS weekend,
           row_number() OVER (ORDER BY split DESC, row_id) - 1 AS row_no
    FROM {with_offer(with_outcome(_BOTH_LOGS))})"""

ENTITIES = f"""{COMBINED},
users AS {first_row_per_key_sql("user_id")}, merchants AS {first_row_per_key_sql("merchant_id")}, coupons AS {first_row_per_key_sql("coupon_id")}"""

MATCHED = f"""{OFFLINE},
matched AS (SELECT s.*, user_id, coupon_id, is_redeemed AS positive FROM logged_scores s JOIN offline USING (row_id))"""
