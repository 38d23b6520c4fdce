"""Tests that partitions stay balanced when one hot key, or one group of duplicates, holds half of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couponcast.features.counts import with_user_counts
from couponcast.operators import skew
from couponcast.operators.joins import lookup_join
from couponcast.operators.ordering import with_row_number
from couponcast.operators.skew import find_hot_keys
from couponcast.plans.row_features import receipt_count_features, receipt_row_features
from couponcast.plans.scores import top_users_per_coupon
from tests.support import largest_partition_share, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame in which every other row is the same receipt with a null user ID."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = F.when(F.col("id") % 2 == 1, (F.col("id") % 6000).cast("string"))
    key_cols = (
        skewed_key.alias(name) for name in ("user_id", "coupon_id", "date_received")
    )
    return spark.range(NUM_ROWS).select(F.col("id").alias("row_id"), *key_cols)


def make_uniform_log(spark, num_rows):
    """Build a synthetic combined log with four rows per user and two per coupon."""
    ids = (
        f"string(id % {num_rows // 4}) AS user_id",
        "string(id div 2) AS coupon_id",
        "string(id div 10) AS merchant_id",
    )
    literals = (
        "'20:5' AS discount_rate",
        "'1' AS distance",
        "'20240302' AS date_received",
        "string(null) AS date_used",
    )
    return spark.range(num_rows).selectExpr(
        "'train' AS split", "id AS row_id", *ids, *literals
    )


def test_find_hot_keys_flags_only_frequent_key(lopsided):
    hot_keys = find_hot_keys(lopsided, ["user_id"])
    assert lopsided.where(hot_keys.is_hot).select("user_id").distinct().collect() == [
        (None,)
    ]
    assert not find_hot_keys(lopsided, ["row_id"])


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_distributes_hot_key_and_preserves_rows(lopsided, null_safe):
    joined_df = lookup_join(
        lopsided,
        lopsided.groupBy("user_id").count(),
        ["user_id"],
        ["row_id"],
        null_safe,
    )
    actual = dict(joined_df.groupBy(F.col("count").alias("found")).count().collect())
    assert actual == {
        10: NUM_ROWS // 2,
        (NUM_ROWS // 2 if null_safe else None): NUM_ROWS // 2,
    }
    assert largest_partition_share(joined_df) < 0.2


def test_user_counts_distribute_duplicates_across_partitions(lopsided):
    counts_df = with_user_counts(lopsided)
    assert sorted(counts_df.drop(*lopsided.columns).distinct().collect()) == [
        (10,) * 4,
        (NUM_ROWS // 2,) * 4,
    ]
    assert counts_df.count() == NUM_ROWS
    assert largest_partition_share(counts_df) < 0.2


@pytest.mark.parametrize("count", [4000, 12_000])
def test_user_counts_partitions_scale_with_input_size(
    spark, configure, monkeypatch, count
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 1000)
    counts_df = with_user_counts(make_uniform_log(spark, count))
    assert counts_df.groupBy("user_rows").count().collect() == [(4, count)]
    assert largest_partition_share(counts_df) * count < 1300


def test_row_numbering_distributes_clustered_ids_across_partitions(lopsided):
    clustered_df = lopsided.select(
        F.when(F.col("row_id") == 0, -(2**62))
        .otherwise(F.col("row_id"))
        .alias("row_id")
    )
    assert (
        largest_partition_share(with_row_number(clustered_df, ["row_id"], "row_no"))
        < 0.3
    )


def test_non_skewed_users_are_shuffled_once_and_sorted_twice(spark, small_data):
    plan = get_physical_plan(receipt_count_features(spark, small_data))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)
    assert "discount_rate" not in plan


def test_row_features_need_no_shuffle(spark, small_data):
    assert "Exchange" not in get_physical_plan(receipt_row_features(spark, small_data))


def test_top_users_applies_partial_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_users_per_coupon(spark, small_data)
    )
