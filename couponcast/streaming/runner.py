"""Base class for streaming jobs, providing checkpointing, on-disk state and exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couponcast.sources.stored import Table

# Log rows can be months late and none may be dropped, so no watermark bounds the state. RocksDB keeps that state
# off-heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Serializes query startup so that one stream doesn't unset these settings while another is starting.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder. Restarting on that folder resumes it."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, targets: Iterable[Table]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.targets = list(targets)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the target tables under ``batch_id``. After a restart, some may already contain it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available input and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK, _apply_default_settings(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if all(table.has_batch(batch_id) for table in self.targets):
            # A replayed micro-batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
        for table in self.targets:
            table.compact_if_due()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
