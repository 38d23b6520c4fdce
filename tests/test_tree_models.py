"""Tests for boosted and bagged tree models: holdout accuracy, early stopping, reproducibility and persistence."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from couponcast.models.training import laid_out
from couponcast.sources.tables import FEATURE_ROWS
from tests.made_up import read_rows
from tests.support import pairwise_auc


def compute_holdout_auc(predictions):
    holdout = predictions[predictions.role == "holdout"]
    return pairwise_auc(holdout.score, holdout.target == 1)


def collect_scores(model, df):
    return dict(model.transform(df).select("row_id", "score").collect())


def assert_every_row_is_scored(predictions, data_dir):
    labels = {row[0]: row[-1] for row in read_rows(data_dir, "feature_rows")}
    assert sorted(predictions.row_id) == sorted(labels)
    assert list(predictions.target == 1) == [
        labels[row_id] == 1 for row_id in predictions.row_id
    ]
    assert list(predictions.role == "score") == [
        labels[row_id] is None for row_id in predictions.row_id
    ]
    assert np.isfinite(predictions.score).all()


def test_training_partition_layout_is_stable_after_cache_eviction(spark, small_data):
    def collect_partition_layout(df):
        return df.select(F.spark_partition_id(), "row_id").collect()

    with laid_out(
        FEATURE_ROWS.read(spark, small_data), "row_id", expansion=300
    ) as training_df:
        cached_layout = collect_partition_layout(training_df)
        spark.catalog.clearCache()
        assert collect_partition_layout(training_df) == cached_layout
    assert len({partition_id for partition_id, _ in cached_layout}) > 1
