"""Streaming receipt scoring and model accuracy monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.rows import (
    ROW_FEATURES,
    labelled_receipts,
    with_outcome,
    with_row_features,
)
from couponcast.functions.days import utc_day
from couponcast.functions.numbers import clamped, predicts_positive
from couponcast.jobs.predictions import PREDICTION_COLUMNS
from couponcast.models.settings import BaggingConfig
from couponcast.models.trees import TreeModel, fit_regression_trees
from couponcast.reports.scores import filter_scored_by_model
from couponcast.sources.stored import Table, TotalsTable
from couponcast.sources.versions import VersionedFolder
from couponcast.streaming.runner import StreamJob


def save_receipt_model(
    log: DataFrame, model_folder: VersionedFolder, config: BaggingConfig
) -> None:
    """Fit and save a forest on the log's receipts. It uses only row-level features, so it can score a single receipt."""
    model_folder.add(
        fit_regression_trees(labelled_receipts(log), ROW_FEATURES, config).save
    )


class ReceiptScorer(StreamJob):
    """Appends a redemption probability for every receipt, using a model trained on row-level features.

    Scores are not rescaled per micro-batch, so a receipt gets the same probability regardless of when it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel) -> None:
        self.model = model
        self.table = Table(
            spark, f"{folder}/table", {"row_id": "bigint", **PREDICTION_COLUMNS}
        )
        super().__init__(spark, folder, [self.table])

    def transform(self, receipts: DataFrame) -> DataFrame:
        scored = self.model.score(with_row_features(receipts), "prob")
        return scored.withColumn("prob", clamped(F.col("prob"))).select(
            *self.table.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class AccuracyMonitor(StreamJob):
    """Joins classifier scores to outcomes, regardless of arrival order, and maintains totals per scoring day."""

    _TOTALS = {
        "pairs": "bigint",
        "redeemed": "bigint",
        "score_total": "double",
        "correct": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = TotalsTable(
            spark,
            f"{folder}/table",
            {"score_day": "date", **self._TOTALS},
            ["score_day"],
        )
        super().__init__(spark, folder, [self.table])

    def transform(self, scores: DataFrame, log: DataFrame) -> DataFrame:
        score_day = utc_day(F.col("scored_at")).alias("score_day")
        scored = filter_scored_by_model(scores, "classifier").select(
            "row_id", score_day, "score"
        )
        return scored.join(
            with_outcome(log).select("row_id", "redeemed"), "row_id"
        ).drop("row_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch to the daily totals. Spark can't aggregate in update mode after a stream-stream join."""
        batch_totals = batch_df.groupBy("score_day").agg(
            F.count("*").alias("pairs"),
            F.count_if("redeemed").alias("redeemed"),
            F.sum("score").alias("score_total"),
            F.count_if(predicts_positive(F.col("score")) == F.col("redeemed")).alias(
                "correct"
            ),
        )
        self.table.upsert(batch_totals, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "score_day",
            "pairs",
            "redeemed",
            (F.col("score_total") / F.col("pairs")).alias("mean_score"),
            (F.col("correct") / F.col("pairs")).alias("accuracy"),
        )
