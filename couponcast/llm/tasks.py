"""Helpers for running this package's NumPy code inside Spark tasks, on batch slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.shipping import ship_package

# Intermediate arrays are tens of times larger than the input text, so Spark's batches are split further.
MAX_SLICE_BYTES = 2**21
MAX_SLICE_ROWS = 1000


def iter_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_rows`` texts and ``max_bytes``. An oversized text gets its own slice."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    **limits: int,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows``, as split by ``iter_slices`` on the size of the ``text`` column."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], **limits):
                yield func(batch[row_slice])

    return map_batches(rows, apply_to_slices, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any additional columns, one slice at a time."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_slices(columns[0])
            ]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)
