"""Sliding-window extraction of slices or square patches from each sample's ``features`` array, without a shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.functions.numbers import all_finite


class Shape(NamedTuple):
    """Dimensions of a sample stored in row-major order. A sequence has one row; an image has several."""

    rows: int
    columns: int

    @property
    def size(self) -> int:
        """Number of values in a sample."""
        return self.rows * self.columns

    def corners(self, window_size: int, stride: int) -> list[tuple[int, int]]:
        """Return the top-left (column, row) offset of each window, in column-major order."""
        _require_positive(window_size, stride)
        height = 1 if self.rows == 1 else window_size
        if window_size > self.columns or height > self.rows:
            raise ValueError(
                f"a window of {window_size} does not fit samples of {self.rows} by {self.columns}"
            )
        xs = range(0, self.columns - window_size + 1, stride)
        ys = range(0, self.rows - height + 1, stride)
        return [(x, y) for x in xs for y in ys]


class ValidatedSamples(NamedTuple):
    """Valid samples, and rejected samples with their ``length`` and rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_sample_length(df: DataFrame, at_least: int) -> ValidatedSamples:
    """Reject samples with fewer than ``at_least`` values, which are too short to slice."""
    return _split_valid_rejected(
        df, F.when(F.size("features") < at_least, f"fewer than {at_least} values")
    )


def validate_sample_shape(
    df: DataFrame, shape: Shape, finite: bool = True
) -> ValidatedSamples:
    """Reject samples whose size does not match ``shape`` and, if ``finite``, those containing null, NaN or infinity."""
    reason = F.when(F.size("features") != shape.size, f"not {shape.size} values")
    if finite:
        reason = reason.when(~all_finite(F.col("features")), "a value is not finite")
    return _split_valid_rejected(df, reason)


def extract_sequence_slices(
    df: DataFrame, window_size: int, stride: int = 1
) -> DataFrame:
    """Explode ``features`` into one row per slice, with ``slice_no`` and ``cells``. Arrays may differ in length."""
    _require_positive(window_size, stride)
    length = F.size("features")
    offsets = F.when(
        length >= window_size, F.sequence(F.lit(0), length - window_size, F.lit(stride))
    )
    slices_df = df.select("*", F.posexplode(offsets).alias("slice_no", "_start"))
    return slices_df.withColumn(
        "cells", F.slice("features", F.col("_start") + 1, window_size)
    ).drop("features", "_start")


def extract_image_patches(
    df: DataFrame, shape: Shape, window_size: int, stride: int = 1
) -> DataFrame:
    """Explode ``features`` into patch rows with ``patch_no``, top-left ``x`` and ``y``, and row-major ``cells``."""
    if window_size > shape.rows:
        raise ValueError(
            f"a patch of {window_size} does not fit images of {shape.rows} by {shape.columns}"
        )
    corners_sql = ", ".join(
        f"struct({i}, {x}, {y})"
        for i, (x, y) in enumerate(shape.corners(window_size, stride))
    )
    images_df = df.where(F.size("features") == shape.size)
    patches_df = images_df.select(
        "*", F.inline(F.expr(f"array({corners_sql})")).alias("patch_no", "x", "y")
    )
    start_pos = F.col("y") * shape.columns + F.col("x") + 1
    cells = F.concat(
        *(
            F.slice("features", start_pos + row * shape.columns, window_size)
            for row in range(window_size)
        )
    )
    return patches_df.withColumn("cells", cells).drop("features")


def _split_valid_rejected(df: DataFrame, reason: Column) -> ValidatedSamples:
    reason = F.when(F.col("features").isNull(), "no values").otherwise(reason)
    rejected_df = df.where(reason.isNotNull()).withColumns(
        {"length": F.array_size("features"), "reason": reason}
    )
    return ValidatedSamples(df.where(reason.isNull()), rejected_df.drop("features"))


def _require_positive(window_size: int, stride: int) -> None:
    if window_size < 1 or stride < 1:
        raise ValueError(
            f"window and stride must be positive, not {window_size} and {stride}"
        )
