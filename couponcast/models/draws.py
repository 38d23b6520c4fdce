"""Seeded sampling for boosting and bagging: rows, feature subsets and the sample for bin thresholds.

Uses the same published random number generators as MLlib's learners, so the same seed produces the same trees in both.
"""

from __future__ import annotations

import functools
import math
import struct
from collections.abc import Collection, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

_CHUNK_SIZE = 2048
_BIT_MASKS = np.array([1 << bit for bit in range(64)], np.uint64)
# Use gap sampling for sample fractions up to this value.
_MAX_GAP_SAMPLING_FRACTION = 0.4
_MIN_GAP_DRAW = 5e-11
# Header that precedes the length and elements of an int array in Java's serialization format.
_JAVA_INT_ARRAY_HEADER = bytes.fromhex("757200025b494dba602676eab2a50200007870")


def sample_uniform(seed: int, count: int, skip: int = 0) -> np.ndarray:
    """Draw ``count`` uniform values in [0, 1) from Marsaglia's xorshift generator, skipping the first ``skip``."""
    basis_draws, end_states = _xorshift_basis()
    state = _initial_state(seed)
    chunks = [np.empty(0, np.uint64)]
    for start in range(-skip, count, _CHUNK_SIZE):
        bits = (state & _BIT_MASKS) > 0
        chunks.append(
            np.bitwise_xor.reduce(basis_draws[bits, max(-start, 0) : count - start])
        )
        state = np.bitwise_xor.reduce(end_states[bits])
    return np.concatenate(chunks).view(np.int64) * 2.0**-53


def iter_feature_subsets(
    seed: int, num_features: int, size: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of ``size`` feature indices for each successive node."""
    return (
        sample_feature_subset(node_seed, num_features, size)
        for node_seed in generate_seeds(seed)
    )


def sample_feature_subset(node_seed: int, num_features: int, size: int) -> list[int]:
    """Select ``size`` feature indices for one node by reservoir sampling."""
    reservoir = list(range(size))
    slots = (
        sample_uniform(node_seed, num_features - size)
        * np.arange(size + 1, num_features + 1)
    ).astype(int)
    for offset in np.flatnonzero(slots < size).tolist():
        reservoir[slots[offset]] = size + offset
    return reservoir


def tree_queue_order(trees: Collection[int]) -> list[int]:
    """Return the order in which trees enqueue new nodes, which determines each node's seed."""
    if len(trees) <= 4:
        return sorted(trees, key=lambda tree: (tree % 16, tree))

    def traverse_hash_trie(tree_ids: Collection[int], shift: int) -> list[int]:
        buckets = [[] for _ in range(32)]
        for tree in tree_ids:
            buckets[_mix_hash(tree) >> shift & 31].append(tree)
        singletons = [bucket[0] for bucket in buckets if len(bucket) == 1]
        return singletons + [
            tree
            for bucket in buckets
            if len(bucket) > 1
            for tree in traverse_hash_trie(bucket, shift + 5)
        ]

    return traverse_hash_trie(trees, 0)


def sample_bootstrap_counts(
    spark: SparkSession, parts: int, stretches: int, size: int, seed: int
) -> DataFrame:
    """Generate ``parts`` partitions of ``stretches`` rows, each with ``size`` Poisson(1) counts in ``stretch``."""
    # Spark's public samplers either seed partitions differently from MLlib's bagging or produce one row per draw.
    bagged_point = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    range_rdd = spark._jsc.sc().range(0, parts * stretches, 1, parts)
    equal_weights = getattr(bagged_point, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagged_point.convertToBaggedRDD(
        range_rdd, 1.0, size, True, equal_weights, seed
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.javaSerialization(
        bagged_rdd.elementClassTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    ).toDF("stretch")


def decode_bootstrap_counts(serialized: bytes) -> np.ndarray:
    """Deserialize the counts in one row returned by ``sample_bootstrap_counts``."""
    start = serialized.index(_JAVA_INT_ARRAY_HEADER) + len(_JAVA_INT_ARRAY_HEADER)
    (size,) = struct.unpack_from(">i", serialized, start)
    return np.frombuffer(serialized, ">i4", size, start + 4).astype(np.uint8)


def sample_row_positions(
    seed: int, fraction: float, partition_id: int, start: int, count: int
) -> np.ndarray:
    """Bernoulli-sample ``count`` rows of a partition from row ``start``, returning indices relative to ``start``."""
    partition_seed = next(
        generate_seeds(
            _xorshift_step(_initial_state(seed)).astype(np.int32).item(), partition_id
        )
    )
    if fraction > _MAX_GAP_SAMPLING_FRACTION:
        return np.flatnonzero(sample_uniform(partition_seed, count, start) <= fraction)
    positions = np.array([-1])
    while positions[-1] < count:
        draws = np.maximum(
            sample_uniform(partition_seed, 2 * len(positions) + 256), _MIN_GAP_DRAW
        )
        positions = (
            np.cumsum((np.log(draws) / math.log1p(-fraction)).astype(np.int64) + 1)
            - 1
            - start
        )
    return positions[(positions >= 0) & (positions < count)]


def generate_seeds(seed: int, skip: int = 0) -> Iterator[int]:
    """Yield 64-bit seeds from the 48-bit linear congruential generator of ``drand48``, skipping the first ``skip``."""
    power = pow(0x5DEECE66D, 2 * skip, 0x5DEECE66C << 48)
    state = (seed ^ 0x5DEECE66D) * power + 11 * (power - 1) // 0x5DEECE66C
    while True:
        halves = [(state := (state * 0x5DEECE66D + 11) % 2**48) >> 16 for _ in range(2)]
        high, low = struct.unpack("2i", struct.pack("2I", *halves))
        yield (high << 32) + low


def _mix_hash(value: int) -> int:
    value = (value + ~(value << 9)) % 2**32
    value = (value ^ value >> 14) * 17 % 2**32
    return value ^ value >> 10


def _initial_state(seed: int) -> np.ndarray:
    words = struct.unpack("<2I", struct.pack(">Q", seed % 2**64))
    low = _murmur3(words, 0x3C074A61)
    return np.array([_murmur3(words, low) << 32 | low], np.uint64)


def _murmur3(words: tuple[int, ...], state: int) -> int:
    for word in words:
        word = word * 0xCC9E2D51 % 2**32
        state ^= (word << 15 | word >> 17) * 0x1B873593 % 2**32
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) % 2**32
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def _xorshift_step(states: np.ndarray) -> np.ndarray:
    states = states ^ states << 21
    states ^= states >> 35
    return states ^ states << 4


@functools.cache
def _xorshift_basis() -> tuple[np.ndarray, np.ndarray]:
    """Precompute the draws and end state of each single-bit state. For any other state, XOR those of its set bits."""
    states, draws = _BIT_MASKS, []
    for _ in range(_CHUNK_SIZE):
        high = _xorshift_step(states)
        states = _xorshift_step(high)
        draws.append(high % 2**26 << 27 | states % 2**27)
    return np.stack(draws, axis=1), states
