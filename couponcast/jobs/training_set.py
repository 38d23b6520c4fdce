"""Write train and test tables with features that are point-in-time correct as of each receipt date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.features.point_in_time import build_point_in_time_features
from couponcast.features.rows import TEST, TRAIN, combine_logs
from couponcast.session import run_concurrently, materialize
from couponcast.sources.versions import VersionedFolder


def store_training_set(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined log's point-in-time features as one version: ``train`` with the target, ``test`` without.

    Returns the union of both splits, read back from storage.
    """
    spark = log_df.sparkSession
    features_df = materialize(build_point_in_time_features(log_df), "split")
    train_df, test_df = (
        features_df.where(F.col("split") == split).drop("split")
        for split in (TRAIN, TEST)
    )
    split_dfs = {TRAIN: train_df, TEST: test_df.drop("target")}

    def write_splits(path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{path}/{split}")
                for split, df in split_dfs.items()
            ],
        )

    version_path = VersionedFolder(spark, output_dir).add(write_splits)
    stored_dfs = (
        spark.read.schema(df.schema).parquet(f"{version_path}/{split}")
        for split, df in split_dfs.items()
    )
    return combine_logs(*stored_dfs)
