"""Running aggregates of the offline log. Each reuses a batch transformation and upserts the groups that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.features.counts import USER_COUNTS, count_by_level, pivot_counts
from couponcast.operators.grouping import first_row_per_key
from couponcast.reports.redemption import by_merchant_and_day
from couponcast.sources.stored import KeyedTable, TotalsTable
from couponcast.sources.tables import Columns, text_columns
from couponcast.streaming.runner import StreamJob


class RunningAggregate(StreamJob):
    """A streaming aggregation materialized in a keyed table."""

    output_mode = "update"
    key: tuple[str, ...]
    columns: Columns

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/table", self.columns, self.key)
        super().__init__(spark, folder, [self.table])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class CouponEntities(RunningAggregate):
    """Tracks the row with the lowest ``row_id`` and the total row count for each coupon."""

    _FIELDS = ("merchant_id", "discount_rate", "date_received")
    key = ("coupon_id",)
    columns = {
        "coupon_id": "string",
        "row_id": "bigint",
        **text_columns(*_FIELDS),
        "row_count": "bigint",
    }

    def transform(self, log: DataFrame) -> DataFrame:
        coupon_rows = log.where(F.col("coupon_id").isNotNull()).select(
            "coupon_id", "row_id", *self._FIELDS
        )
        return first_row_per_key(
            coupon_rows, self.key, ["row_id"], count_as="row_count"
        )


class DailyRedemptions(RunningAggregate):
    """Counts receipts and redemptions per merchant and receipt day. Late-arriving rows update their day's totals."""

    key = ("merchant_id", "receipt_day")
    columns = {
        "merchant_id": "string",
        "receipt_day": "date",
        "receipts": "bigint",
        "redeemed": "bigint",
        "late": "bigint",
        "redemption_rate": "double",
    }

    def transform(self, log: DataFrame) -> DataFrame:
        return by_merchant_and_day(log)


class UserCounts(StreamJob):
    """Maintains the four user count features for every combination of user, coupon and receipt day seen so far.

    The key cardinality is close to the log's row count, too high to duplicate in the state store. Each micro-batch is
    aggregated independently and added to the stored totals.
    """

    _GROUP = ("user_id", "coupon_id", "date_received")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key = (*self._GROUP, "level")
        self.table = TotalsTable(
            spark, f"{folder}/table", {**text_columns(*key), "rows": "bigint"}, key
        )
        super().__init__(spark, folder, [self.table])

    def transform(self, log: DataFrame) -> DataFrame:
        return log.select(*self._GROUP)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(count_by_level(batch_df, list(USER_COUNTS)), batch_id)

    def read(self) -> DataFrame:
        return pivot_counts(self.table.read_settled(), list(USER_COUNTS)).select(
            *self._GROUP, *USER_COUNTS
        )
