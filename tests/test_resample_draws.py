"""Tests that bootstrap counts are sampled in large batches rather than one row per draw."""

from __future__ import annotations

import numpy as np

from couponcast.models import draws


def test_bootstrap_counts_match_seeded_poisson_samples_per_partition(spark):
    partitions = (
        draws.sample_bootstrap_counts(spark, parts=2, stretches=3, size=40, seed=7)
        .rdd.glom()
        .collect()
    )
    assert [len(rows) for rows in partitions] == [3, 3]
    for partition_id, rows in enumerate(partitions):
        poisson = spark._jvm.org.apache.commons.math3.distribution.PoissonDistribution(
            1.0
        )
        poisson.reseedRandomGenerator(7 + partition_id + 1)
        assert np.hstack(
            [draws.decode_bootstrap_counts(row.stretch) for row in rows]
        ).tolist() == list(poisson.sample(120))
