"""Training data preparation for the tree estimators."""

from __future__ import annotations

import functools
import itertools
import math
import threading
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.functions.numbers import finite_or_zero
from couponcast.session import MAX_CONCURRENT_JOBS, checkpointed

Rows = TypeVar("Rows", DataFrame, RDD)

VECTOR = "_vector"

# Tree estimators make one pass per level, so scheduling overhead would dominate with tiny partitions. Partitions stay
# at the minimum size until there are enough for a medium-sized cluster, and then grow up to the maximum size.
MIN_ROWS_PER_PARTITION = 30_000
MAX_ROWS_PER_PARTITION = 2_000_000
ENOUGH_PARTITIONS = 512

# Caps the number of rounds in the lineage, and therefore how many are recomputed after a partition is lost.
ROUNDS_PER_CHECKPOINT = 5

# Every running fit caches a binned copy of its rows, so this session setting trades memory against CPU utilization.
CONCURRENT_FITS_SETTING = "spark.couponcast.concurrentFits"
DEFAULT_CONCURRENT_FITS = 8
# With this many rows per core across running fits, several tasks are queued whenever a core becomes available.
ROWS_TO_BUSY_A_CORE = 8 * MIN_ROWS_PER_PARTITION


def derive_seed(*path: object) -> int:
    """Derive an independent, deterministic seed for the model component identified by ``path``."""
    return zlib.crc32(repr(path).encode())


def input_values(inputs: Sequence[str]) -> Column:
    """Combine the feature columns into an array, replacing null, NaN and infinite values with 0."""
    return F.array(*(finite_or_zero(F.col(name).cast("double")) for name in inputs))


def input_vector(inputs: Sequence[str]) -> Column:
    """Return ``input_values`` as an MLlib vector."""
    return array_to_vector(input_values(inputs))


def dense_values(vector_col: str) -> Column:
    """Read the values of a dense vector column directly; ``vector_to_array`` would convert every row twice."""
    return F.unwrap_udt(vector_col)["values"]


@contextmanager
def laid_out(rows: DataFrame, row_id: str, expansion: int = 1) -> Iterator[DataFrame]:
    """Repartition, sort and cache ``rows`` so that their layout depends only on their IDs.

    MLlib samples rows by their position within a partition. A deterministic layout makes a fit reproducible regardless
    of input storage and session config, and lets a lost partition be recomputed with the same sample. ``expansion``
    is the number of training rows that each input row will produce.
    """
    count = rows.count()
    if count == 0:
        raise ValueError("there are no labelled rows to learn from")
    upper, lower = (
        math.ceil(count * expansion / size)
        for size in (MIN_ROWS_PER_PARTITION, MAX_ROWS_PER_PARTITION)
    )
    num_partitions = max(min(upper, ENOUGH_PARTITIONS), lower)
    cached_df = (
        rows.repartition(num_partitions, row_id).sortWithinPartitions(row_id).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def carried_rows() -> Iterator[Callable[[Rows], Rows]]:
    """Yield a function that caches and periodically checkpoints each round's rows, preserving their layout.

    Each round derives from the previous one and a fit scans its rows three times, so without caching every scan would
    recompute the earlier rounds. At most two rounds are cached at a time: the latest and its parent.
    """
    cached_rounds = []
    round_counter = itertools.count(1)

    def cache_round(rows: Rows) -> Rows:
        if len(cached_rounds) == 2:
            cached_rounds.pop(0).unpersist()
        if next(round_counter) % ROUNDS_PER_CHECKPOINT == 0:
            if isinstance(rows, RDD):
                rows.checkpoint()
            else:
                rows = checkpointed(rows)
        cached_rounds.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return cached_rounds[-1]

    try:
        yield cache_round
    finally:
        for rows in reversed(cached_rounds):
            rows.unpersist()


def select_training_columns(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Select only the columns an estimator needs: ``row_id``, ``target`` and the feature vector."""
    return rows.select("row_id", "target", input_vector(inputs).alias(VECTOR))


def training_set(
    rows: DataFrame, inputs: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the output of ``select_training_columns`` in a deterministic layout.

    An already prepared training set is passed through unchanged, so that models can share it.
    """
    return (
        nullcontext(rows)
        if VECTOR in rows.columns
        else laid_out(select_training_columns(rows, inputs), "row_id")
    )


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many concurrent fits of ``rows`` rows saturate the cores. More would only cause cache evictions.

    The minimum is two, so that one fit has tasks to run while the other is between passes.
    """
    num_fits = math.ceil(
        spark.sparkContext.defaultParallelism * ROWS_TO_BUSY_A_CORE / max(rows, 1)
    )
    return min(max(num_fits, 2), MAX_CONCURRENT_JOBS)


def fit_with_concurrency_limit(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit ``estimator``, first blocking until the number of running fits is below the session's limit."""
    with _get_fit_semaphore(
        int(
            rows.sparkSession.conf.get(
                CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS)
            )
        )
    ):
        return estimator.fit(rows)


@functools.cache
def _get_fit_semaphore(count: int) -> threading.Semaphore:
    return threading.Semaphore(max(count, 1))
