"""Feature extraction job: transform the two raw logs into persisted principal component tables."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.matrix import MATRIX_FEATURES, feature_matrix
from couponcast.features.rows import TEST, TRAIN, combine_logs
from couponcast.jobs.stores import Features, FeatureStore
from couponcast.models.components import Components, fit_components
from couponcast.session import run_concurrently, materialize_with_metrics
from couponcast.sources.tables import OFFLINE_LOG, SCORING_RECEIPTS

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def validate_log_schemas(spark: SparkSession, data_dir: str) -> None:
    """Raise an error unless the offline log and the scoring set have their declared columns."""
    OFFLINE_LOG.check(spark, data_dir)
    SCORING_RECEIPTS.check(spark, data_dir)


def read_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offline log and append the scoring set."""
    return combine_logs(
        OFFLINE_LOG.read(spark, data_dir), SCORING_RECEIPTS.read(spark, data_dir)
    )


def extract(
    spark: SparkSession,
    data_dir: str,
    features_dir: str,
    train_only: bool = False,
    components: Components | None = None,
) -> Features:
    """Build the feature matrix, apply PCA and save the train and test tables.

    PCA is fitted on both splits, or on the training split if ``train_only`` is set. To prepare new receipts for
    existing models, pass the ``components`` of the extraction those models were trained on.
    """
    validate_log_schemas(spark, data_dir)
    row_counts = {split: F.count_if(F.col("split") == split) for split in (TRAIN, TEST)}
    null_flags = {name: F.bool_or(F.isnull(name)) for name in MATRIX_FEATURES}
    matrix, metrics = materialize_with_metrics(
        feature_matrix(read_combined_log(spark, data_dir)),
        "split",
        **row_counts,
        **null_flags,
    )
    if components is None:
        components = fit_components(
            matrix.where(F.col("split") == TRAIN) if train_only else matrix,
            MATRIX_FEATURES,
        )
    store = FeatureStore(spark, features_dir)
    features = store.save(components.transform(matrix), components)
    report = _build_report(metrics, features)
    logger.info(
        "features extracted; report in %s: %s", store.reports.add_report(report), report
    )
    return features


def first_rows_by_id(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``num_rows`` rows with the lowest ``row_id`` as a preview."""
    return df.orderBy("row_id").limit(num_rows)


def _build_report(metrics: dict[str, Any], features: Features) -> dict[str, Any]:
    preview_tasks = [
        first_rows_by_id(df).collect for df in (features.train, features.test)
    ]
    train_head, test_head = run_concurrently(features.train.sparkSession, preview_tasks)
    return {
        "rows": {split: metrics[split] for split in (TRAIN, TEST)},
        "columns_with_nulls": [name for name in MATRIX_FEATURES if metrics[name]],
        "variance_shares": features.components.variance_shares,
        "first_rows": {
            TRAIN: [row.asDict() for row in train_head],
            TEST: [row.asDict() for row in test_head],
        },
    }
