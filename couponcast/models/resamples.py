"""Compact training blocks for bagging: one byte per row for each feature's bin and each tree's bootstrap count."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from couponcast.models import draws
from couponcast.models.bins import (
    assign_bins,
    quantile_thresholds,
    binning_sample_fraction,
)
from couponcast.models.voting import as_matrix
from couponcast.shipping import settle_worker, ship_package

Block = tuple[np.ndarray, np.ndarray, np.ndarray]

MAX_ROWS_PER_BLOCK = 2**18
MAX_BYTES_PER_BLOCK = 2**25
MIN_BYTES_PER_TASK = 2**22
MAX_BYTES_PER_TASK = 2**27
# A task's cached bins are read back into Python as a single batch, so this limit keeps that batch small.
MAX_BINNED_BYTES_PER_TASK = 2**24

# The "place" column stores a row's offset within its partition in this many low bits, and the partition ID above them.
_POSITION_BITS = 33
_DRAWS_PER_PIECE = 2**16
# Merging a block's duplicate rows is only worthwhile if the fraction of distinct rows is below this threshold.
_MAX_DISTINCT_SHARE = 0.9
_PIECES = "block long, is_counts boolean, first long, cells binary"


class BinnedRows(NamedTuple):
    """Data source and reader for ``rows`` binned with the thresholds in ``limits``.

    ``read`` decodes a batch of ``source`` into chunks of rows. Each chunk is an array of partition IDs and a matrix
    of per-feature bin indices followed by the labels.
    """

    rows: TrainingRows
    limits: Sequence[np.ndarray]
    source: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


class TrainingRows:
    """Training rows with a ``label`` in ``[0, labels)`` and a ``values`` feature array, indexed in partition order.

    The rows are scanned three times, so their partitioning and order must be deterministic, as ``laid_out`` ensures.
    """

    def __init__(self, rows: DataFrame, labels: int) -> None:
        self.spark = rows.sparkSession
        self.cores = self.spark.sparkContext.defaultParallelism
        self.labels = labels
        self.rows = _with_row_position(rows, labels)
        partition_ids_df = rows.select(F.spark_partition_id().alias("part")).coalesce(
            self.cores
        )
        partition_sizes = dict(partition_ids_df.groupBy("part").count().collect())
        if not partition_sizes:
            raise ValueError("there are no labelled rows to learn from")
        self.sizes = [
            partition_sizes.get(part_id, 0)
            for part_id in range(max(partition_sizes) + 1)
        ]
        self.count = sum(self.sizes)

    def bin_limits(self, num_bins: int, seed: int) -> list[np.ndarray]:
        """Compute the thresholds that split each feature into roughly ``num_bins`` equal-frequency bins."""
        num_bins = min(num_bins, self.count)
        fraction = binning_sample_fraction(self.count, num_bins)
        sample_df = self.rows
        if fraction < 1:
            positions = (
                (part_id << _POSITION_BITS) + offset
                for part_id, size in enumerate(self.sizes)
                for offset in draws.sample_row_positions(
                    seed, fraction, part_id, 0, size
                ).tolist()
            )
            position_array = F.split(F.lit(",".join(map(str, positions))), ",").cast(
                "array<bigint>"
            )
            positions_df = self.spark.range(1, numPartitions=1).select(
                F.explode(position_array).alias("place")
            )
            sample_df = sample_df.join(F.broadcast(positions_df), "place", "left_semi")
        values = as_matrix(
            sample_df.select("values")
            .coalesce(self.cores)
            .toArrow()["values"]
            .combine_chunks()
        )
        return [
            quantile_thresholds(col, np.ones(len(col)), fraction * self.count, num_bins)
            for col in values.T
        ]

    def in_bins(self, limits: Sequence[np.ndarray]) -> BinnedRows:
        """Return a view of these rows that is binned lazily on read."""
        dtype = _bin_dtype(limits, self.labels)
        num_waves = math.ceil(
            self.count
            * len(limits)
            * dtype.itemsize
            / self.cores
            / MAX_BINNED_BYTES_PER_TASK
        )
        return BinnedRows(
            self,
            limits,
            self.rows.coalesce(self.cores * num_waves),
            partial(_bin_batch, limits, dtype),
        )

    def blocks(self, binned_rows: BinnedRows, trees: int, seed: int) -> RDD:
        """Build an RDD of blocks, each holding per-feature bin indices, labels and per-tree bootstrap counts."""
        _, limits, source_df, read_batch = binned_rows
        num_rows = self.count
        num_cols = len(limits) + 1
        part_offsets = np.cumsum([0, *self.sizes])
        dtype = _bin_dtype(limits, self.labels)
        row_bytes = num_cols * dtype.itemsize + trees
        num_cores = self.cores
        num_waves = math.ceil(num_rows * row_bytes / num_cores / MAX_BYTES_PER_TASK)
        num_tasks = min(
            math.ceil(num_rows * row_bytes / MIN_BYTES_PER_TASK), num_cores * num_waves
        )
        blocks_per_task = math.ceil(
            num_rows
            / num_tasks
            / min(MAX_ROWS_PER_BLOCK, MAX_BYTES_PER_BLOCK / row_bytes)
        )
        block_size = math.ceil(num_rows / num_tasks / blocks_per_task)
        # Each partition gets as many draws as the largest needs (one per row and tree) and discards the excess.
        num_chunks = math.ceil(max(self.sizes) * trees / _DRAWS_PER_PIECE)
        chunk_size = math.ceil(max(self.sizes) * trees / num_chunks)

        def build_bin_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            next_indices = part_offsets.copy()
            for part_ids, matrix in itertools.chain.from_iterable(
                map(read_batch, batches)
            ):
                row_indices = np.arange(len(part_ids))
                for part_id, start, count in zip(
                    *np.unique(part_ids, return_index=True, return_counts=True)
                ):
                    row_indices[start : start + count] += next_indices[part_id] - start
                    next_indices[part_id] += count
                for block_id, start, run in _consecutive_runs(row_indices, block_size):
                    chunk = {
                        "block": block_id,
                        "is_counts": False,
                        "first": start,
                        "cells": matrix[:, run].tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([chunk])

        def build_count_chunks(bootstrap_rows: Iterator[Row]) -> Iterator[tuple]:
            settle_worker()
            for position, encoded in bootstrap_rows:
                part_id, chunk_index = divmod(position, 2**_POSITION_BITS)
                offset = int(part_offsets[part_id]) * trees + chunk_index * chunk_size
                counts = draws.decode_bootstrap_counts(encoded)[
                    : max(part_offsets[part_id + 1] * trees - offset, 0)
                ]
                while len(counts):
                    block_id, start = divmod(offset, block_size * trees)
                    block_counts, counts = np.split(
                        counts, [block_size * trees - start]
                    )
                    offset += len(block_counts)
                    yield block_id, True, start, block_counts.tobytes()

        def assemble_blocks(chunks: Iterator[Row]) -> Iterator[Block]:
            for block_id, block_chunks in itertools.groupby(
                chunks, lambda chunk: chunk.block
            ):
                missing_rows = block_rows = min(
                    block_size, num_rows - block_id * block_size
                )
                matrix = np.zeros((num_cols, block_rows), dtype)
                counts = np.zeros(block_rows * trees, np.uint8)
                for _, is_counts, start, data in block_chunks:
                    if is_counts:
                        counts[start : start + len(data)] = np.frombuffer(
                            data, np.uint8
                        )
                    else:
                        chunk = np.frombuffer(data, dtype).reshape(num_cols, -1)
                        matrix[:, start : start + chunk.shape[1]] = chunk
                        missing_rows -= chunk.shape[1]
                if missing_rows:
                    raise ValueError(
                        "the training rows changed their places between two reads"
                    )
                yield matrix[:-1], matrix[-1], np.ascontiguousarray(
                    counts.reshape(block_rows, trees).T
                )

        ship_package(self.spark)
        bootstrap_df = draws.sample_bootstrap_counts(
            self.spark, len(self.sizes), num_chunks, chunk_size, seed
        )
        bootstrap_df = bootstrap_df.select(
            F.monotonically_increasing_id(), "stretch"
        ).coalesce(num_tasks)
        chunks_df = self.spark.createDataFrame(
            bootstrap_df.rdd.mapPartitions(build_count_chunks), _PIECES
        )
        chunks_df = chunks_df.union(source_df.mapInArrow(build_bin_chunks, _PIECES))
        partitioned_df = chunks_df.repartitionById(
            num_tasks, (F.col("block") % num_tasks).cast("int")
        )
        cardinalities = [*(len(thresholds) + 1 for thresholds in limits), self.labels]
        blocks = partitioned_df.sortWithinPartitions("block").rdd.mapPartitions(
            assemble_blocks
        )
        return blocks.mapPartitions(
            partial(_compact_blocks, ranges=cardinalities, size=block_size)
        )


@contextmanager
def binned_together(
    rows: DataFrame,
    fold: Column,
    fits: Sequence[tuple[int, TrainingRows, Sequence[np.ndarray]]],
) -> Iterator[list[BinnedRows]]:
    """Bin and cache ``rows`` once for several fits, each given as (held-out fold, training rows, bin thresholds).

    The cache uses the union of all fits' thresholds, so each cached bin maps to exactly one bin of any given fit.
    """
    if not fits:
        yield []
        return
    num_labels = fits[0][1].labels
    num_cores = fits[0][1].cores
    shared_limits = [
        np.unique(np.concatenate(per_fit))
        for per_fit in zip(*(limits for _, _, limits in fits))
    ]
    shared_dtype = _bin_dtype(shared_limits, num_labels)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            for part_ids, matrix in _bin_batch(shared_limits, shared_dtype, batch):
                arrays = {
                    "parts": part_ids,
                    "folds": batch["fold"].to_numpy(),
                    "cells": matrix,
                }
                yield pa.RecordBatch.from_pylist(
                    [{name: array.tobytes() for name, array in arrays.items()}]
                )

    def make_reader(holdout_fold: int, limits: Sequence[np.ndarray]) -> Callable:
        dtype = _bin_dtype(limits, num_labels)
        lookups = [
            coarse.searchsorted(np.append(fine, np.inf))
            for coarse, fine in zip(limits, shared_limits)
        ]
        lookups = [lookup.astype(dtype) for lookup in (*lookups, np.arange(num_labels))]

        def read_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part_ids, folds, matrix in zip(*batch.columns):
                train_indices = np.flatnonzero(
                    np.frombuffer(folds.as_buffer(), np.int32) != holdout_fold
                )
                matrix = np.frombuffer(matrix.as_buffer(), shared_dtype).reshape(
                    len(lookups), -1
                )
                matrix = np.stack(
                    [
                        lookup.take(col.take(train_indices))
                        for lookup, col in zip(lookups, matrix)
                    ]
                )
                yield np.frombuffer(part_ids.as_buffer(), np.int32).take(
                    train_indices
                ), matrix

        return read_batch

    ship_package(rows.sparkSession)
    estimated_bytes = max(train.count for _, train, _ in fits) * (
        len(shared_limits) * shared_dtype.itemsize + 8
    )
    indexed_df = _with_row_position(rows, num_labels, fold.cast("int").alias("fold"))
    indexed_df = indexed_df.coalesce(
        num_cores * math.ceil(estimated_bytes / num_cores / MAX_BINNED_BYTES_PER_TASK)
    )
    packed_df = indexed_df.mapInArrow(
        pack_batches, "parts binary, folds binary, cells binary"
    ).persist()
    try:
        packed_df.count()
        yield [
            BinnedRows(train, limits, packed_df, make_reader(fold_id, limits))
            for fold_id, train, limits in fits
        ]
    finally:
        packed_df.unpersist()


def _compact_blocks(
    blocks: Iterator[Block], ranges: Sequence[int], size: int
) -> Iterator[Block]:
    """Merge duplicate rows and combine blocks when features have low cardinality, preserving bootstrap counts."""
    pending = None
    for block in blocks:
        if (merged := _merged(block, ranges)) is block:
            yield block
            continue
        pending = (
            merged
            if pending is None
            else _merged(tuple(map(np.hstack, zip(pending, merged))), ranges)
        )
        if len(pending[1]) >= size:
            yield pending
            pending = None
    if pending is not None:
        yield pending


def _merged(block: Block, ranges: Sequence[int]) -> Block:
    """Deduplicate rows by bins and label, summing their bootstrap counts, since no split can separate such rows."""
    bins, labels, bootstrap_counts = block
    if math.prod(ranges) >= 2**63:
        return block
    keys = np.zeros(len(labels), np.int64)
    for col, cardinality in zip((*bins, labels), ranges):
        keys = keys * cardinality + col
    if np.count_nonzero(np.diff(np.sort(keys))) >= _MAX_DISTINCT_SHARE * len(keys):
        return block
    _, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    merged_counts = (
        np.bincount(inverse_indices, counts) for counts in bootstrap_counts
    )
    merged_counts = np.stack(
        [
            counts.astype(np.min_scalar_type(int(counts.max())))
            for counts in merged_counts
        ]
    )
    return bins.take(first_indices, axis=1), labels.take(first_indices), merged_counts


def _with_row_position(rows: DataFrame, labels: int, *cols: Column) -> DataFrame:
    label = F.when(F.col("label").between(0, labels - 1), F.col("label")).otherwise(
        F.raise_error("unknown label")
    )
    values = F.col("values").cast("array<double>").alias("values")
    return rows.select(
        F.monotonically_increasing_id().alias("place"),
        label.cast("int").alias("label"),
        values,
        *cols,
    )


def _bin_dtype(limits: Sequence[np.ndarray], labels: int) -> np.dtype:
    return np.min_scalar_type(max(labels - 1, *map(len, limits)))


def _bin_batch(
    limits: Sequence[np.ndarray], kind: np.dtype, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    values = as_matrix(batch["values"])
    if values.shape[1] != len(limits) or not np.isfinite(values).all():
        raise ValueError(f"every row must have {len(limits)} finite values")
    matrix = np.vstack(
        [
            assign_bins(np.ascontiguousarray(values.T), limits),
            batch["label"].to_numpy().astype(kind),
        ]
    )
    yield (batch["place"].to_numpy() >> _POSITION_BITS).astype(np.int32), matrix


def _consecutive_runs(
    row_indices: np.ndarray, size: int
) -> Iterator[tuple[int, int, slice]]:
    """Split ``row_indices`` into runs of consecutive indices that each fall within one block of ``size`` rows.

    Yields the block ID, the run's start offset within that block, and the run's slice of ``row_indices``.
    """
    boundaries = (
        np.flatnonzero(
            (np.diff(row_indices) != 1) | (np.diff(row_indices // size) != 0)
        )
        + 1
    )
    for start, end in itertools.pairwise([0, *boundaries, len(row_indices)]):
        if start < end:
            yield *divmod(int(row_indices[start]), size), slice(start, end)
