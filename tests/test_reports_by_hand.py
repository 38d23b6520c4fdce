"""Tests for history features and reports against hand-computed values on a small synthetic log."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from couponcast.functions.numbers import min_max_scale
from couponcast.plans import history, quality, redemption
from couponcast.reports.drift import compute_feature_drift
from couponcast.sources.tables import double_columns, create_small_dataframe
from couponcast.sources.versions import VersionedFolder
from tests.made_up import write_tables

LOG = [
    (1, "1", "10", "100", "20:5", "0", "20240101", "20240116"),
    (2, "1", "10", "100", "20:5", "0", "20240102", "20240118"),
    (3, "1", "10", None, None, "0", None, "20240116"),
    (4, "1", "20", "200", "0.9", "3", "20240116", None),
    (5, "1", "10", "100", "20:5", "0", "20240117", "20240118"),
    (6, None, "10", "100", "30:5", "1", "20240118", None),
    (7, "1", "10", None, None, "0", None, "20240116"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {
        "offline_log": LOG,
        "scoring_receipts": [(1, "1", "20", "100", "20:5", "0", "20240701")],
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def test_history_features_are_point_in_time_correct(spark, data, tmp_path):
    rows = {
        row[:2]: row[2:]
        for row in history.point_in_time_training_set(spark, data, tmp_path).collect()
    }
    no_history = (0, 0, None, 0)
    assert rows["train", 4] == (
        0,
        *no_history,
        *no_history,
        *no_history[:3],
        *no_history,
    )
    assert rows["train", 5] == (1, 1, 1, 1.0, 2, 1, 1, 1.0, 2, 1, 1, 1.0, 1, 1, 1.0, 2)
    assert rows["train", 6] == (0, *no_history, 2, 1, 0.5, 2, 2, 1, 0.5, *no_history)
    assert rows["test", 1] == (
        None,
        4,
        2,
        0.5,
        2,
        1,
        0,
        0.0,
        0,
        4,
        2,
        0.5,
        1,
        0,
        0.0,
        0,
    )
    latest_dir = VersionedFolder(spark, tmp_path).latest()
    assert [
        "target" in spark.read.parquet(f"{latest_dir}/{split}").columns
        for split in ("train", "test")
    ] == [True, False]


def test_user_history_features(spark, data):
    (user,) = (
        history.user_history_features(spark, data).where("user_id = '1'").collect()
    )
    assert (user.receipts, user.redeemed, user.purchases, user.merchants) == (
        4,
        2,
        5,
        2,
    )
    assert (user.redemption_rate, user.mean_gap) == (0.5, 8)


def test_detects_duplicate_rows_and_conflicting_coupons(spark, data):
    counts_by_row_id = dict(
        quality.distinct_log_rows(spark, data).select("row_id", "copies").collect()
    )
    assert counts_by_row_id == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1}
    assert [
        row.coupon_id for row in quality.coupon_conflicts(spark, data).collect()
    ] == ["100"]


def test_redemption_by_offer_kind(spark, data):
    report_df = redemption.redemption_by_offer_kind(spark, data).select(
        "kind", "weekend", "row_count", "redeemed"
    )
    assert sorted(report_df.collect()) == [(-1, 0, 2, 0), (0, 0, 1, 0), (1, 0, 4, 2)]


def test_feature_drift(spark):
    baseline_rows = [(1.0, 7.0, 0.0), (1.0, 7.0, 1.0), (3.0, 7.0, 0.0), (7.0, 7.0, 1.0)]
    rows = [(False, *row) for row in baseline_rows] + [
        (True, 3.0, 7.0, 1.0),
        (True, 9.0, 8.0, 0.0),
    ]
    df = create_small_dataframe(
        spark,
        rows,
        {"later": "boolean", **double_columns("moved", "was_constant", "same")},
    )
    assert {
        row[0]: row[1:]
        for row in compute_feature_drift(df, df.columns[1:], F.col("later")).collect()
    } == {
        "moved": (4, 2, 3, 6, pytest.approx(3 / math.sqrt(6)), 0.5),
        "was_constant": (4, 2, 7, 7.5, None, 0.5),
        "same": (4, 2, 0.5, 0.5, 0, 0),
    }


def test_min_max_scale_handles_extreme_range_without_overflow(spark):
    scores_df = create_small_dataframe(
        spark, [(1e308,), (-1e308,), (0.0,)], double_columns("score")
    )
    assert scores_df.select(min_max_scale(F.col("score"), -1e308, 1e308)).collect() == [
        (1,),
        (0,),
        (0.5,),
    ]
