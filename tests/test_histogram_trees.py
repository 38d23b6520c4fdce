"""Tests for block-based boosting, which builds the same trees as MLlib in far fewer tasks."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponcast.models import draws
from couponcast.models.training import VECTOR

INPUTS = [f"x{index}" for index in range(12)]


def make_noisy_df(spark, num_rows):
    """Generate one constant, one low-cardinality and ten continuous features, two of which predict the target."""
    linear, quadratic, *uninformative, noise = (
        F.hash("id", F.lit(salt)) / 2**31 for salt in range(11)
    )
    target = (linear + quadratic * quadratic + noise > 0.8).cast("int")
    feature_cols = F.lit(0.0), F.col("id") % 3, linear, quadratic, *uninformative
    return (
        spark.range(num_rows)
        .select("id", target, *feature_cols)
        .toDF("row_id", "target", *INPUTS)
    )


def tree_parameters(config):
    return {
        "featuresCol": VECTOR,
        "maxDepth": config.depth,
        "maxBins": config.bins,
        "minInstancesPerNode": config.min_leaf_rows,
        "subsamplingRate": config.row_share,
        "featureSubsetStrategy": str(config.column_share),
    }


def collect_in_row_order(df, column):
    return [value for _, value in sorted(df.select("row_id", column).collect())]


def test_sample_uniform_matches_spark_rand_from_any_offset(spark):
    expected = [
        row[0]
        for row in spark.range(7000, numPartitions=1).select(F.rand(-5)).collect()
    ]
    assert draws.sample_uniform(-5, 7000).tolist() == expected
    assert draws.sample_uniform(-5, 2500, skip=4500).tolist() == expected[4500:]
