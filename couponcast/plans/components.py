"""Queries for feature scaling and principal component analysis (PCA)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.matrix import MATRIX_FEATURES, feature_matrix
from couponcast.features.rows import TEST, TRAIN, combine_logs
from couponcast.jobs.extract import extract, read_combined_log
from couponcast.models.components import (
    Components,
    component_names,
    fit_components,
    fit_scales,
    standardized,
)
from couponcast.session import checkpointed, new_run_folder
from couponcast.sources.tables import FEATURE_COLUMNS, FEATURE_ROWS


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature column to mean 0 and population standard deviation 1."""
    df = FEATURE_ROWS.read(spark, data_dir).drop("label")
    return standardized(df, fit_scales(df, FEATURE_COLUMNS))


STANDARDIZE_FEATURES_SQL = """
WITH cleaned AS (
    SELECT row_id, CASE WHEN isfinite(COLUMNS('f[0-9]+')) THEN COLUMNS('f[0-9]+') ELSE 0 END AS '\\0' FROM feature_rows)
SELECT row_id,
       coalesce((COLUMNS('f[0-9]+') - avg(COLUMNS('f[0-9]+')) OVER ())
                / nullif(stddev_pop(COLUMNS('f[0-9]+')) OVER (), 0), 0)
       * (min(COLUMNS('f[0-9]+')) OVER () < max(COLUMNS('f[0-9]+')) OVER ())::INT AS '\\0'
FROM cleaned"""


def project_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a PCA model on labelled rows only, then project all rows with the reloaded model."""
    split = F.when(F.col("label").isNotNull(), TRAIN).otherwise(TEST)
    df = FEATURE_ROWS.read(spark, data_dir).withColumn("split", split)
    model_path = new_run_folder(spark, "components")
    fit_components(df.where(F.col("label").isNotNull()), FEATURE_COLUMNS).save(
        model_path
    )
    return (
        Components.load(model_path)
        .transform(df)
        .select("row_id", "split", *component_names())
    )


def component_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the log's eight principal components."""
    features_df = checkpointed(
        feature_matrix(read_combined_log(spark, data_dir)).select(*MATRIX_FEATURES)
    )
    return fit_components(features_df, MATRIX_FEATURES).loadings(spark)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature extraction and return the union of the stored train and test tables."""
    features = extract(spark, data_dir, new_run_folder(spark, "features"))
    return combine_logs(features.train, features.test)
