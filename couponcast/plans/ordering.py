"""Queries that require a global ordering: row numbering, forward fill and holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.entities import DISCOUNT_FIELDS, build_entity_table
from couponcast.features.rows import ROW_KEY, log_order
from couponcast.functions.text import numeric_id
from couponcast.jobs.extract import read_combined_log
from couponcast.operators.holdouts import (
    ROLE,
    with_ordered_holdout,
    with_random_holdout,
)
from couponcast.operators.ordering import reindex, forward_fill, with_row_number
from couponcast.plans.sql_terms import COMBINED
from couponcast.sources.tables import FEATURE_COLUMNS, FEATURE_ROWS, OFFLINE_LOG


def number_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers, with training rows before scoring rows."""
    return with_row_number(
        read_combined_log(spark, data_dir).select(*ROW_KEY), log_order(), "row_no"
    )


NUMBER_LOG_ROWS_SQL = f"WITH {COMBINED} SELECT split, row_id, row_no FROM combined"


def coupon_index_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the coupon table to a contiguous id range sized to the log's row count and forward-fill the gaps."""
    log_df = read_combined_log(spark, data_dir)
    indexed_df = log_df.withColumn("slot", numeric_id(F.col("coupon_id")))
    coupons_df = build_entity_table(
        indexed_df, "slot", "merchant_id", *DISCOUNT_FIELDS
    ).drop(*ROW_KEY)
    return reindex(coupons_df, "slot", log_df.count(), found_as="is_coupon", fill=True)


COUPON_INDEX_FILL_SQL = f"""
WITH {COMBINED},
numbered AS (
    SELECT coupon_id::BIGINT AS slot, * FROM combined WHERE regexp_full_match(coupon_id, '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY row_no) = 1)
SELECT slot, coupon_id IS NOT NULL AS is_coupon, last_value(merchant_id IGNORE NULLS) OVER below AS merchant_id,
       last_value(discount_rate IGNORE NULLS) OVER below AS discount_rate,
       last_value(date_received IGNORE NULLS) OVER below AS date_received
FROM (SELECT row_no AS slot FROM combined) LEFT JOIN numbered USING (slot)
WINDOW below AS (ORDER BY slot)"""


def forward_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in each feature column, ordered by ``row_id``."""
    return forward_fill(
        FEATURE_ROWS.read(spark, data_dir).drop("label"), ["row_id"], FEATURE_COLUMNS
    )


FORWARD_FILL_FEATURES_SQL = """
SELECT row_id, last_value(nullif(COLUMNS('f[0-9]+'), 'nan') IGNORE NULLS) OVER w AS '\\0'
FROM feature_rows WINDOW w AS (ORDER BY row_id)"""


def random_holdout(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 33
) -> DataFrame:
    """Assign offline rows to training or holdout using a reproducible random split of exact size."""
    return with_random_holdout(
        OFFLINE_LOG.read(spark, data_dir), "row_id", share, seed
    ).select("row_id", ROLE)


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 80% of labelled rows by ``row_id`` to training and the rest to holdout."""
    labelled_df = (
        FEATURE_ROWS.read(spark, data_dir)
        .select("row_id", "label")
        .where(F.col("label").isNotNull())
    )
    return with_ordered_holdout(labelled_df, "row_id")


ORDERED_HOLDOUT_SQL = """
SELECT row_id, label,
       CASE WHEN row_number() OVER (ORDER BY row_id) <= count(*) OVER () // 5 * 4 THEN 'fit' ELSE 'holdout' END AS role
FROM feature_rows WHERE label IS NOT NULL"""
