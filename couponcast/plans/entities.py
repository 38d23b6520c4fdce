"""Queries over the user, merchant and coupon tables and their relationships."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.entities import (
    ENTITY_KEYS,
    build_entity_graph,
    coupon_link_features,
    build_coupon_table,
    merchant_modes,
    merchant_offer_moments,
    user_link_features,
)
from couponcast.features.rows import ROW_KEY
from couponcast.jobs.extract import read_combined_log
from couponcast.jobs.ingest import normalize_coupons, store_entities
from couponcast.plans.sql_terms import ENTITIES
from couponcast.session import new_run_folder
from couponcast.sources.tables import RECEIPT_FIELDS

_DISCOUNTS = """discounts AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS siblings FROM coupons WHERE merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY row_no) = 1)"""


def entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user, merchant and coupon tables and return their union."""
    tables = store_entities(
        read_combined_log(spark, data_dir), new_run_folder(spark, "entities")
    )
    entity_dfs = (
        table.read().select(
            F.lit(entity).alias("entity"),
            F.col(ENTITY_KEYS[entity]).alias("entity_id"),
            *ROW_KEY,
            *RECEIPT_FIELDS,
        )
        for entity, table in tables.items()
    )
    return reduce(DataFrame.unionByName, entity_dfs)


ENTITY_TABLES_SQL = f"""
WITH {ENTITIES}
SELECT entity, entity_id, split, row_id, {", ".join(RECEIPT_FIELDS)}
FROM (SELECT 'user' AS entity, user_id AS entity_id, * FROM users
      UNION ALL SELECT 'merchant', merchant_id, * FROM merchants
      UNION ALL SELECT 'coupon', coupon_id, * FROM coupons)"""


def discount_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the coupon table, write both resulting tables and return the discount table."""
    return normalize_coupons(
        read_combined_log(spark, data_dir), new_run_folder(spark, "coupons")
    )["discount"].read()


DISCOUNT_ENTITY_SQL = f"""
WITH {ENTITIES}, {_DISCOUNTS}
SELECT merchant_id, coupon_id AS first_coupon_id, discount_rate, date_received, siblings AS coupons FROM discounts"""


def coupon_relational_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-coupon features from its merchant and that merchant's first user, first discount and coupon count."""
    return coupon_link_features(read_combined_log(spark, data_dir))


COUPON_RELATIONAL_FEATURES_SQL = f"""
WITH {ENTITIES}, {_DISCOUNTS}
SELECT c.coupon_id, c.merchant_id, m.band AS merchant_band, m.user_id AS first_user_id,
       u.coupon_id AS user_first_coupon, d.siblings AS sibling_coupons, d.rate AS first_rate,
       year(d.received)::INT AS first_year, month(d.received)::INT AS first_month,
       day(d.received)::INT AS first_monthday, (isodow(d.received) - 1)::INT AS first_weekday
FROM coupons c
LEFT JOIN merchants m ON m.merchant_id = c.merchant_id
LEFT JOIN users u ON u.user_id = m.user_id
LEFT JOIN discounts d ON d.merchant_id = c.merchant_id"""


def merchant_coupon_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's coupon count, plus the distinct count and mode of its coupons' offers and weekdays."""
    return merchant_modes(build_coupon_table(read_combined_log(spark, data_dir)))


MERCHANT_COUPON_MODES_SQL = f"""
WITH {ENTITIES},
counted AS (
    SELECT merchant_id, discount_rate, (isodow(received) - 1)::INT AS day_no,
           count(discount_rate) OVER (PARTITION BY merchant_id, discount_rate) AS same_offer,
           count(received) OVER (PARTITION BY merchant_id, weekday) AS same_day
    FROM coupons WHERE merchant_id IS NOT NULL)
SELECT merchant_id, count(*) AS coupons,
       count(DISTINCT discount_rate) AS distinct_offers,
       first(discount_rate ORDER BY same_offer DESC, discount_rate) AS top_offer,
       count(DISTINCT day_no) AS distinct_weekdays, first(day_no ORDER BY same_day DESC, day_no) AS top_weekday
FROM counted GROUP BY merchant_id"""


def merchant_offer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, min, max, stddev and skewness of coupon rates, thresholds and reductions per merchant."""
    return merchant_offer_moments(
        build_coupon_table(read_combined_log(spark, data_dir))
    )


MERCHANT_OFFER_STATISTICS_SQL = f"""
WITH {ENTITIES},
measured AS (
    SELECT merchant_id, unnest(['rate', 'threshold', 'reduction']) AS measure, unnest([rate, threshold, reduction]) AS x
    FROM coupons WHERE merchant_id IS NOT NULL)
SELECT merchant_id, measure, count(x) AS n, sum(x) AS total, avg(x) AS mean, min(x) AS lowest, max(x) AS highest,
       stddev_samp(x) AS spread,
       CASE WHEN n >= 3 AND lowest < highest
            THEN avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skew
FROM (SELECT *, x - avg(x) OVER (PARTITION BY merchant_id, measure) AS d FROM measured)
GROUP BY merchant_id, measure"""


def user_depth_two_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth-two features per user, aggregated from coupons to merchants to users."""
    return user_link_features(read_combined_log(spark, data_dir))


USER_DEPTH_TWO_FEATURES_SQL = f"""
WITH {ENTITIES},
owned AS (
    SELECT m.user_id, m.merchant_id, count(c.coupon_id) AS n, avg(c.rate) AS own_mean, list(c.rate) AS rates
    FROM merchants m LEFT JOIN coupons c USING (merchant_id) GROUP BY ALL)
SELECT user_id, count(n) AS merchants, coalesce(sum(n), 0)::BIGINT AS coupons, avg(n) AS mean_coupons,
       max(n) AS max_coupons, list_avg(flatten(list(rates))) AS mean_rate, avg(own_mean) AS mean_of_mean_rates
FROM users LEFT JOIN owned USING (user_id) GROUP BY user_id"""


def synthesize_linked_features(
    spark: SparkSession, data_dir: str, target: str = "coupon", depth: int = 2
) -> DataFrame:
    """Generate all aggregate, inherited and date features for the target entity from the declared relationships.

    Column names encode the feature path: ``merchant__mean__coupon__rate`` is the mean rate of the merchant's coupons.
    """
    return (
        build_entity_graph(read_combined_log(spark, data_dir))
        .synthesize(target, depth)
        .rows
    )


def synthesize_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate merchant features, both inherited from the parent user and aggregated from child coupons."""
    return synthesize_linked_features(spark, data_dir, "merchant")


def synthesize_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate user features by rolling up the coupon aggregates of each user's merchants."""
    return synthesize_linked_features(spark, data_dir, "user")
