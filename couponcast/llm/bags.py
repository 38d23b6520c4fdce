"""Multisets of hashes and their BagMinHash signatures (Ertl, *BagMinHash*, 2018).

Each unit of an element's weight is a rate-1 Poisson process whose points are assigned to random signature
components. Each component keeps its earliest point, so two multisets match on a component if and only if that point
comes from a unit they share. The probability of a match is their weighted Jaccard similarity.

To avoid iterating over every unit, an interval of units is modelled as one process with their combined rate, and is
bisected only while its next point could still update the signature. All random values are derived from the element
and the interval, so the points are consistent across multisets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from couponcast.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    parent_indices,
    splitmix64,
    hash_strings,
)


class Bags(NamedTuple):
    """One multiset per text, as a ragged array of distinct 64-bit ``elements`` and their integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(cls, hashes: np.ndarray, offsets: np.ndarray) -> Bags:
        """Build multisets by counting the occurrences of each hash within each item of a ragged array."""
        hashes = np.concatenate(
            [np.sort(item) for item in np.split(hashes, offsets[1:-1])]
        )
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Build a multiset of word shingles per text. Short or empty texts yield one shingle of all their words."""
        tokens = TokenizedTexts.of(texts)
        lengths = np.diff(tokens.offsets)
        padding = np.maximum(shingle_size - lengths, 0)
        hashes = np.insert(
            hash_strings(tokens.distinct)[tokens.codes],
            np.repeat(tokens.offsets[1:], padding),
            0,
        )
        offsets = lengths_to_offsets(lengths + padding - shingle_size + 1)
        starts = np.arange(offsets[-1]) + parent_indices(offsets) * (shingle_size - 1)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(shingle_size):
            shingles = splitmix64(shingles ^ hashes[starts + i])
        return cls.counting(shingles, offsets)

    def as_sets(self) -> pa.Array:
        """Expand each multiset into a list of longs, with a distinct value for each occurrence of an element."""
        unit_offsets = lengths_to_offsets(self.weights)
        element_indices = parent_indices(unit_offsets)
        occurrence = np.arange(len(element_indices)) - unit_offsets[element_indices]
        return pa.ListArray.from_arrays(
            unit_offsets[self.offsets],
            self.elements[element_indices].view(np.int64) + occurrence,
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute ``size`` components per multiset, each the mark of its earliest point. Empty multisets get zeros."""
        signatures = _MinHashSignatures(len(self.offsets) - 1, size)
        processes = _PoissonProcesses.covering(self)
        unit_processes = []
        while len(processes.bag):
            signatures.offer(processes.where(processes.high <= processes.weight))
            processes = processes.where(signatures.could_improve(processes))
            is_unit = processes.high - processes.low == 1
            unit_processes.append(processes.where(is_unit))
            processes = processes.where(~is_unit).halves()

        active = _PoissonProcesses.joined([processes, *unit_processes])
        num_points = 1
        while len(active.bag):
            points = active.next_points(num_points)
            signatures.offer(points)
            active = points.where(slice(num_points - 1, None, num_points))
            active = active.where(signatures.could_improve(active))
            num_points = num_points + (num_points + 1) // 2
        return signatures.marks


class _PoissonProcesses(NamedTuple):
    """Poisson processes over weight intervals ``(low, high]``, each with its current point's time and random mark."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray
    mark: np.ndarray

    @classmethod
    def covering(cls, bags: Bags) -> _PoissonProcesses:
        """Cover each element's weight with processes over (0, 1], (1, 2], (2, 4], etc., each at its first point."""
        interval_offsets = lengths_to_offsets(np.frexp(bags.weights - 1)[1] + 1)
        element_indices = parent_indices(interval_offsets)
        high = 1 << (
            np.arange(len(element_indices)) - interval_offsets[element_indices]
        )
        state = splitmix64(
            splitmix64(bags.elements[element_indices]) ^ high.astype(np.uint64)
        )
        time = _sample_exponential(state) / (high - high // 2)
        return cls(
            parent_indices(bags.offsets)[element_indices],
            bags.weights[element_indices],
            high // 2,
            high,
            state,
            time,
            state,
        )

    @classmethod
    def joined(cls, parts: list[_PoissonProcesses]) -> _PoissonProcesses:
        return cls(*map(np.concatenate, zip(*parts)))

    def where(self, selector: np.ndarray | slice) -> _PoissonProcesses:
        return _PoissonProcesses(*(field[selector] for field in self))

    def halves(self) -> _PoissonProcesses:
        """Bisect each interval. A random half inherits the point; the other, being memoryless, restarts at its time."""
        midpoint = (self.low + self.high) // 2
        lower_inherits = splitmix64(self.state ^ 1) >> 63 == 0
        parts = []
        for salt, low, high, inherits in (
            (2, self.low, midpoint, lower_inherits),
            (3, midpoint, self.high, ~lower_inherits),
        ):
            state = splitmix64(self.state ^ salt)
            time = np.where(
                inherits,
                self.time,
                self.time + _sample_exponential(state) / (high - low),
            )
            half = _PoissonProcesses(
                self.bag,
                self.weight,
                low,
                high,
                state,
                time,
                np.where(inherits, self.mark, state),
            )
            parts.append(half.where(low < self.weight))
        return _PoissonProcesses.joined(parts)

    def next_points(self, count: int) -> _PoissonProcesses:
        """Generate the next ``count`` points of each process. Every process must cover a single unit of weight."""
        states = splitmix64(
            self.state[:, None] + np.arange(1, count + 1, dtype=np.uint64)
        )
        times = self.time[:, None] + np.cumsum(_sample_exponential(states), axis=1)
        repeated_fields = (
            np.repeat(field, count)
            for field in (self.bag, self.weight, self.low, self.high)
        )
        return _PoissonProcesses(
            *repeated_fields, states.ravel(), times.ravel(), states.ravel()
        )


class _MinHashSignatures:
    """Tracks the earliest point seen for each signature component of each bag."""

    def __init__(self, num_bags: int, size: int) -> None:
        self.times = np.full((num_bags, size), np.inf)
        self.marks = np.zeros((num_bags, size), np.uint64)

    def offer(self, points: _PoissonProcesses) -> None:
        size = self.times.shape[1]
        flat_indices = points.bag * size + (splitmix64(points.mark) % size).astype(
            np.int64
        )
        np.minimum.at(self.times.ravel(), flat_indices, points.time)
        is_earliest = self.times.ravel()[flat_indices] == points.time
        self.marks.ravel()[flat_indices[is_earliest]] = points.mark[is_earliest]

    def could_improve(self, processes: _PoissonProcesses) -> np.ndarray:
        """Return a mask of the processes whose current time is below the maximum component time of their bag."""
        return processes.time < self.times.max(axis=1)[processes.bag]


def _sample_exponential(states: np.ndarray) -> np.ndarray:
    return -np.log(((states >> 11) + 1) / 2.0**53)
