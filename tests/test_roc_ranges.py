"""Tests for exact ROC AUC on scores with a known scale."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from couponcast.operators import metrics
from tests.support import pairwise_auc


@pytest.mark.parametrize("width", [2**-10, 0.5, 100.0])
def test_fixed_width_buckets_give_exact_auc_without_checkpointing(spark, width):
    score_exprs = (
        "(id % 7 - 3) / 4d AS tied",
        "sin(id) * 3 AS spread",
        "double(null) AS missing",
    )
    df = spark.range(300).selectExpr(
        *score_exprs, "pmod(hash(id), 9) < id % 7 AS redeemed"
    )
    with mock.patch.object(
        metrics, "checkpointed", side_effect=AssertionError("one query is enough")
    ):
        aucs = metrics.compute_model_aucs(
            df, ["tied", "spread", "missing"], F.col("redeemed"), width
        )
    pdf = df.toPandas()
    expected = {
        name: pytest.approx(pairwise_auc(pdf[name], pdf.redeemed))
        for name in ("tied", "spread")
    }
    assert aucs == {**expected, "missing": None}
