"""Streaming ingestion of the three CSV feeds."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.session import run_concurrently
from couponcast.sources.lines import (
    FEEDS,
    POSITION_COLUMNS,
    QUARANTINE_COLUMNS,
    validate_lines,
    split_fields,
    get_quarantined_lines,
)
from couponcast.sources.stored import Table
from couponcast.streaming.runner import StreamJob

QUARANTINE = "quarantine"


class FeedLoader(StreamJob):
    """Routes each exported line to its feed's table or to quarantine exactly once, however late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {
            name: Table(spark, f"{folder}/{name}", feed.columns)
            for name, feed in FEEDS.items()
        }
        self.tables[QUARANTINE] = Table(
            spark, f"{folder}/{QUARANTINE}", QUARANTINE_COLUMNS
        )
        super().__init__(spark, folder, self.tables.values())

    def transform(self, lines: DataFrame) -> DataFrame:
        return validate_lines(lines)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = {name: feed.accepted(batch_df) for name, feed in FEEDS.items()} | {
            QUARANTINE: get_quarantined_lines(batch_df)
        }
        batch_df.persist()
        try:
            # Materialize the cache first so that the four writes don't each recompute the stateful step.
            batch_df.count()
            run_concurrently(
                self.spark,
                [
                    partial(self.tables[name].append, df, batch_id)
                    for name, df in routed.items()
                ],
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return every stored line with its destination table and field values."""
        values = {name: F.array(*feed.fields) for name, feed in FEEDS.items()}
        values[QUARANTINE] = split_fields(F.col("line_text"))
        return reduce(
            DataFrame.unionByName,
            (self._routed_to(*destination) for destination in values.items()),
        )

    def _routed_to(self, name: str, values: Column) -> DataFrame:
        destination = F.lit(name).alias("destination")
        return (
            self.tables[name]
            .read()
            .select(*POSITION_COLUMNS, destination, values.alias("field_values"))
        )
