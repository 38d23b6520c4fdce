"""Tests that each boosting round's DataFrame is computed once and unpersisted afterwards."""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import functions as F

from couponcast.models import training


def test_carried_rows_preserves_partitioning_and_caches_only_last_two_rounds(spark):
    def collect_layout(df):
        return df.select(F.spark_partition_id(), "id", "total").collect()

    initial_df = spark.range(30, numPartitions=3).withColumn("total", F.lit(0))
    num_rounds = training.ROUNDS_PER_CHECKPOINT + 2
    round_dfs = [initial_df]
    with training.carried_rows() as persist_round:
        for round_num in range(1, num_rounds + 1):
            round_dfs.append(
                persist_round(round_dfs[-1].withColumn("total", F.col("total") + 1))
            )
            assert collect_layout(round_dfs[-1]) == collect_layout(
                initial_df.withColumn("total", F.lit(round_num))
            )
            assert [df for df in round_dfs if df.storageLevel.useMemory] == round_dfs[
                1:
            ][-2:]
    assert not any(df.storageLevel.useMemory for df in round_dfs)
    assert collect_layout(round_dfs[-1]) == collect_layout(
        initial_df.withColumn("total", F.lit(num_rounds))
    )
