"""Tables that are updated incrementally, one batch at a time, without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.counts import count_by_level, pivot_counts
from couponcast.features.rows import with_outcome
from couponcast.sources.stored import KeyedTable, TotalsTable
from couponcast.sources.tables import OFFLINE_FIELDS, OFFLINE_LOG, text_columns

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class CorrectedLog:
    """The labelled offline log, with late-arriving and corrected rows merged in.

    Each row stores the version of its latest change, so merges are idempotent and independent of batching and order.
    """

    _VERSION = ("changed_at", "change_id")
    _COLUMNS = {
        **OFFLINE_LOG.columns,
        "origin": "string",
        "label": "int",
        "changed_at": "timestamp",
        "change_id": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self._COLUMNS, ["row_id"])

    def create(self, log_df: DataFrame) -> None:
        """Initialize the table from the uncorrected log."""
        initial_metadata = {
            "origin": F.lit(KEPT),
            **{name: F.lit(None) for name in self._VERSION},
        }
        self.table.create(with_outcome(log_df).withColumns(initial_metadata))

    def merge(self, corrections_df: DataFrame) -> None:
        """Upsert the latest correction for each ``row_id`` if it is newer than the stored row."""
        version = F.struct(*self._VERSION)
        latest_correction = F.max_by(F.struct(*OFFLINE_FIELDS, *self._VERSION), version)
        latest_df = corrections_df.groupBy("row_id").agg(latest_correction.alias("row"))
        target_df = (
            self.table.require()
            .read()
            .select("row_id", "origin", version.alias("stored_version"))
        )
        # Unlike the outer join, the semi join lets Spark broadcast a small batch and avoid shuffling the table.
        matched_df = target_df.join(latest_df, "row_id", "left_semi")
        joined_df = latest_df.select("row_id", "row.*").join(
            matched_df, "row_id", "left"
        )
        # Uncorrected rows have an all-null version, which sorts before any other.
        upserts_df = joined_df.where(
            F.col("origin").isNull() | (version > F.col("stored_version"))
        )
        origin = F.when(F.col("origin").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        self.table.upsert(with_outcome(upserts_df).withColumn("origin", origin))

    def read(self) -> DataFrame:
        """Return the current rows with their ``origin`` and ``label``."""
        return self.table.read().drop(*self._VERSION)


class ReceiptCounts:
    """Row counts per user and per user-coupon pair. Both share one table, so a batch updates them atomically."""

    _LEVELS = ("user_rows", "user_coupon_rows")
    _KEY = ("user_id", "coupon_id", "level")
    _COLUMNS = {**text_columns(*_KEY), "rows": "bigint", "added_rows": "bigint"}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = TotalsTable(spark, path, self._COLUMNS, self._KEY)

    def create(self, history_df: DataFrame) -> None:
        """Initialize the table with counts from the historical log."""
        self.table.create(
            count_by_level(history_df, self._LEVELS).withColumn("added_rows", F.lit(0))
        )

    def merge(self, df: DataFrame, batch: str) -> None:
        """Merge a batch of log rows, writing only the affected counts. Reusing a ``batch`` name is a no-op."""
        self.table.require().upsert(
            count_by_level(df, self._LEVELS).withColumn("added_rows", F.col("rows")),
            batch,
        )

    def read(self) -> DataFrame:
        """Return one row per user-coupon pair with both counts and the number of its rows added by merged batches."""
        counts_df = pivot_counts(self.table.read_settled(), self._LEVELS)
        return counts_df.select("user_id", "coupon_id", *self._LEVELS, "added_rows")
