"""Feature binning for the tree learners."""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

import numpy as np

# Minimum sample size for computing quantile thresholds, which are then used to bin every row.
MIN_ROWS_FOR_THRESHOLDS = 10_000

_EPSILON = np.finfo(float).eps
_GRID_CELLS = 2048


def binning_sample_fraction(num_rows: int, num_bins: int) -> float:
    """Return the fraction of rows to sample when computing thresholds for ``num_bins`` bins."""
    return min(max(num_bins**2, MIN_ROWS_FOR_THRESHOLDS) / num_rows, 1.0)


def quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Select quantile thresholds from the midpoints between sampled values.

    Any ``expected_weight`` not accounted for by nonzero values is assigned to zero.
    """
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    totals = np.bincount(inverse, weights[values != 0])
    if (
        zero_weight := expected_weight - sum(totals.cumsum()[-1:])
    ) > 100 * _EPSILON * len(inverse):
        zero_index = distinct.searchsorted(0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        totals = np.insert(totals, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative = totals.cumsum().tolist()
    selected = []
    target = expected_weight / num_bins
    index = 0
    while (index := max(index, bisect.bisect_left(cumulative, target) - 1)) < len(
        midpoints
    ):
        if abs(cumulative[index] - target) < abs(cumulative[index + 1] - target):
            selected.append(index)
            target += expected_weight / num_bins
        index += 1
    return midpoints[selected]


def assign_bins(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of each finite value, per feature. A value equal to a threshold goes in the lower bin."""
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    return np.stack(
        [
            _bin_feature(column, col_thresholds, dtype)
            for column, col_thresholds in zip(values, thresholds)
        ]
    )


def _bin_feature(
    values: np.ndarray, thresholds: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Bin one feature with a uniform lookup grid, using binary search only in cells that contain a threshold."""
    span = float(thresholds[-1]) - float(thresholds[0]) if len(thresholds) else 0.0
    if not (0 < span < math.inf and (scale := _GRID_CELLS / span) < math.inf):
        return thresholds.searchsorted(values).astype(dtype)

    def to_cells(numbers: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (
                ((numbers - thresholds[0]) * scale + 1)
                .clip(0, _GRID_CELLS + 2)
                .astype(np.intp)
            )

    thresholds_per_cell = np.bincount(to_cells(thresholds), minlength=_GRID_CELLS + 3)
    value_cells = to_cells(values)
    bins = thresholds_per_cell.cumsum().astype(dtype).take(value_cells)
    ambiguous_indices = np.flatnonzero((thresholds_per_cell > 0).take(value_cells))
    bins[ambiguous_indices] = thresholds.searchsorted(values[ambiguous_indices])
    return bins
