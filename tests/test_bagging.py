"""Tests for random forests trained on per-block counts, which build the same trees as MLlib in far fewer tasks."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from couponcast.models import bagging, resamples, training
from couponcast.models.training import VECTOR, dense_values, training_set
from couponcast.models.voting import sum_votes
from tests.test_histogram_trees import INPUTS, collect_in_row_order, make_noisy_df


@pytest.fixture
def finely_divided(monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_PER_PARTITION", 2000)
    monkeypatch.setattr(resamples, "MAX_ROWS_PER_BLOCK", 3000)
    monkeypatch.setattr(resamples, "MIN_BYTES_PER_TASK", 200_000)
    monkeypatch.setattr(bagging, "MAX_COLLECTED_COUNTS", 100_000)


@pytest.mark.parametrize(
    ("count", "smallest", "megabytes"),
    [(300, 1, 256), (2000, 9, 1), (27_000, 0.025, 256)],
)
def test_classifier_votes_match_mllib_exactly(
    spark, finely_divided, monkeypatch, count, smallest, megabytes
):
    monkeypatch.setattr(bagging, "MAX_SUMS_PER_PASS", megabytes * 2**17)
    seed = 2**32 - 5
    min_size_param = (
        "minInstancesPerNode"
        if isinstance(smallest, int)
        else "minWeightFractionPerNode"
    )
    rf = RandomForestClassifier(
        featuresCol=VECTOR,
        numTrees=12,
        maxDepth=30,
        featureSubsetStrategy="3",
        seed=seed,
    )
    rf.setParams(maxMemoryInMB=megabytes, **{min_size_param: smallest})
    with training_set(make_noisy_df(spark, count), INPUTS) as prepared_df:
        df = prepared_df.withColumns(
            {"label": F.expr("row_id % 6 * 2 + target"), "values": dense_values(VECTOR)}
        )
        expected = collect_in_row_order(
            rf.fit(df).transform(df), dense_values("rawPrediction")
        )
        model = bagging.ForestLearner(
            12, 3, 30, seed, labels=12, smallest_child=smallest
        ).fit(df)
        assert (
            sum_votes(
                model.arrays(), np.array(collect_in_row_order(df, "values"))
            ).tolist()
            == expected
        )
