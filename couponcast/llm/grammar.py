"""Re-Pair compression of a sequence of IDs (Larsson and Moffat, *Off-line dictionary-based compression*, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many pairs at once;
where two overlap, the more frequent takes priority, as in sequential replacement. Replacement never increases the
frequency of an existing pair, so segments without a frequent pair are finalized and skipped in later passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from couponcast.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    splitmix64,
    unpack_ragged,
)

# A rule takes as much space as four 16-bit symbols, so replacing rarer pairs would save nothing.
MIN_PAIR_COUNT = 5
# Each pass selects the pairs whose count is within this factor of the highest count.
COUNT_SPREAD = 32
# Use 16-bit symbols if that leaves capacity for this many rules, otherwise 32-bit.
MIN_ROOM = 4096
# Remove finalized segments from the working sequence once the fraction of frequent pairs falls below this threshold.
MIN_OPEN_SHARE = 0.2

_LENGTH_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``first_rule`` are IDs, and ``first_rule + r`` expands to ``rules[r]``.

    ``lengths[r]`` is the number of IDs that rule ``r`` expands to, which allows random access without full decoding.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress a sequence of IDs below 2**31. Stops when no new rule would save space or symbols run out."""
        first_rule = int(ids.max(initial=0)) + 1
        symbols = ids.astype(_symbol_dtype(first_rule))
        rules = np.empty((0, 2), symbols.dtype)
        lengths = np.empty(0, _LENGTH_TYPE)
        gap = _gap_symbol(symbols)
        output = np.full_like(symbols, gap)
        positions = np.arange(len(ids), dtype=np.min_scalar_type(len(ids)))
        while (capacity := gap - first_rule - len(rules)) and len(
            symbols
        ) > MIN_PAIR_COUNT:
            pairs, counts = _frequent_pairs(symbols)
            if not len(pairs):
                break
            if counts.sum() < MIN_OPEN_SHARE * len(symbols):
                symbols, positions = _finalize_unpaired_symbols(
                    symbols, positions, pairs, output
                )
            symbols, keep_indices, new_rules = _replace(
                symbols,
                _select_top_pairs(pairs, counts)[:capacity],
                first_rule + len(rules),
            )
            positions = positions.take(keep_indices)
            child_lengths = cls(first_rule, rules, lengths, symbols)._spans(new_rules)
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, child_lengths.sum(axis=1).astype(_LENGTH_TYPE))
        output[positions[symbols != gap]] = symbols[symbols != gap]
        return cls(first_rule, rules, lengths, output.compress(output != gap))

    @classmethod
    def from_bytes(
        cls, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes
    ) -> Grammar:
        """Deserialize a grammar whose three arrays were serialized with ``tobytes``."""
        dtype = _symbol_dtype(first_rule)
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            first_rule,
            pairs,
            np.frombuffer(lengths, _LENGTH_TYPE),
            np.frombuffer(symbols, dtype),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Each distinct symbol is expanded once and then copied."""
        encoded = pa.array(self.symbols).dictionary_encode()
        distinct_symbols = encoded.dictionary.to_numpy()
        offsets = lengths_to_offsets(self._spans(distinct_symbols))
        return unpack_ragged(
            pack_ragged(self._expand(distinct_symbols, 0, offsets[-1]), offsets).take(
                encoded.indices
            ),
            np.uint32,
        )[0]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the IDs in ``[start, stop)``, clipped to the sequence bounds, expanding only the rules needed."""
        return self._expand(self.symbols, max(start, 0), stop)

    def _spans(self, symbols: np.ndarray) -> np.ndarray:
        expanded_lengths = np.ones(symbols.shape, np.int64)
        is_rule = symbols >= self.first_rule
        expanded_lengths[is_rule] = self.lengths[symbols[is_rule] - self.first_rule]
        return expanded_lengths

    def _expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        offsets = lengths_to_offsets(self._spans(symbols))
        ids = np.empty(max(min(stop, offsets[-1]) - start, 0), np.uint32)
        positions = offsets[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self._spans(symbols) > 0)
            is_id = in_range & (symbols < self.first_rule)
            ids[positions[is_id]] = symbols[is_id]
            positions, (left, right) = (
                positions[in_range & ~is_id],
                self.rules[symbols[in_range & ~is_id] - self.first_rule].T,
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._spans(left)])
        return ids


def _symbol_dtype(first_rule: int) -> np.dtype:
    return np.dtype("<u2" if first_rule + MIN_ROOM < 2**16 else "<u4")


def _gap_symbol(symbols: np.ndarray) -> int:
    """Return the sentinel that marks a finalized segment. It is never used by an ID or a rule."""
    return np.iinfo(symbols.dtype).max


def _pair_keys(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    return np.ndarray(
        len(symbols) - 1, f"<u{2 * symbols.itemsize}", symbols, strides=symbols.strides
    ).copy()


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, and their counts.

    Overlapping occurrences are excluded, so the most frequent pair always produces a rule.
    """
    repeat_positions = np.flatnonzero(symbols[1:] == symbols[:-1])
    is_symbol = symbols != _gap_symbol(symbols)
    is_valid_pair = is_symbol[1:] & is_symbol[:-1]
    is_valid_pair[repeat_positions[_overlapping_indices(repeat_positions)]] = False
    keys = _pair_keys(symbols)[is_valid_pair]
    keys.sort()
    # Dropping the first MIN_PAIR_COUNT - 1 occurrences of each pair filters out the many rare pairs entirely.
    frequent_keys = keys[MIN_PAIR_COUNT - 1 :]
    frequent_keys = frequent_keys[frequent_keys == keys[: len(frequent_keys)]]
    run_starts = np.flatnonzero(np.diff(frequent_keys, prepend=~frequent_keys[:1]))
    return (
        frequent_keys[run_starts],
        np.diff(run_starts, append=len(frequent_keys)) + MIN_PAIR_COUNT - 1,
    )


def _select_top_pairs(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Select the pairs to replace next, in descending order of frequency."""
    is_selected = counts >= counts.max() // COUNT_SPREAD
    # Break ties by hash. In ID order, a repeated run of increasing IDs would shrink by only one pair per pass.
    return pairs[is_selected][
        np.lexsort(
            (splitmix64(pairs[is_selected].astype(np.uint64)), -counts[is_selected])
        )
    ]


def _finalize_unpaired_symbols(
    symbols: np.ndarray, positions: np.ndarray, pairs: np.ndarray, output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Write symbols that are not part of any of ``pairs`` to ``output`` at their ``positions``.

    Returns the remaining symbols and their positions, with gap sentinels in place of the finalized segments.
    """
    slot_bits = len(pairs).bit_length() + 6
    gap = _gap_symbol(symbols)
    hash_table = np.zeros(2**slot_bits, bool)
    hash_table[_hash_slots(pairs, slot_bits)] = True
    is_candidate_pair = np.pad(
        hash_table.take(_hash_slots(_pair_keys(symbols), slot_bits)), 1
    )
    is_active = is_candidate_pair[1:] | is_candidate_pair[:-1]
    finalized_indices = np.flatnonzero(~is_active & (symbols != gap))
    output[positions.take(finalized_indices)] = symbols.take(finalized_indices)
    keep_indices = np.flatnonzero(is_active | np.roll(is_active, 1))
    return np.where(
        is_active.take(keep_indices), symbols.take(keep_indices), gap
    ), positions.take(keep_indices)


def _overlapping_indices(positions: np.ndarray) -> np.ndarray:
    """Return the index of every second entry in each run of consecutive values in the sorted ``positions``."""
    run_indices = np.flatnonzero(np.diff(positions) == 1) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_indices, prepend=-1) > 1, run_indices - 1, 0)
    )
    return run_indices[(run_indices - run_starts) % 2 == 1]


def _replace(
    symbols: np.ndarray, pairs: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace ``pairs`` with new symbols numbered from ``next_symbol``.

    Returns the new sequence, the input index of each of its symbols, and the new rules.
    """
    padded_ranks = np.pad(
        _lookup_pair_ranks(_pair_keys(symbols), pairs), 1, constant_values=len(pairs)
    )
    ranks = padded_ranks[1:-1]
    positions = np.flatnonzero(
        (ranks < len(pairs))
        & (ranks <= padded_ranks[:-2])
        & (ranks <= padded_ranks[2:])
    )
    # Adjacent pairs can only tie within a run of the same symbol, where every other pair is replaced.
    positions = np.delete(positions, _overlapping_indices(positions))

    selected_ranks = ranks.take(positions)
    # Skip pairs that have too few occurrences left to justify a rule once overlaps are resolved.
    is_frequent = np.bincount(selected_ranks, minlength=len(pairs)) >= MIN_PAIR_COUNT
    should_replace = is_frequent.take(selected_ranks)
    positions = positions[should_replace]
    selected_ranks = selected_ranks[should_replace]
    replaced = symbols.copy()
    keep = np.ones(len(symbols), bool)
    replaced[positions] = (
        (next_symbol + np.cumsum(is_frequent) - 1)
        .astype(symbols.dtype)
        .take(selected_ranks)
    )
    keep[1:][positions] = False
    keep = np.flatnonzero(keep)
    return (
        replaced.take(keep),
        keep,
        pairs[is_frequent].view(symbols.dtype).reshape(-1, 2),
    )


def _lookup_pair_ranks(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in ``pairs``, or ``len(pairs)`` if absent.

    On a hash collision, the less frequent pair is treated as absent and deferred to a later pass.
    """
    slot_bits = len(pairs).bit_length() + 5
    hash_table = np.full(2**slot_bits, len(pairs), np.min_scalar_type(len(pairs)))
    slots, first_indices = np.unique(_hash_slots(pairs, slot_bits), return_index=True)
    hash_table[slots] = first_indices
    ranks = hash_table.take(_hash_slots(keys, slot_bits))
    is_mismatch = np.append(pairs, pairs.dtype.type(0)).take(ranks) != keys
    return np.maximum(ranks, is_mismatch * hash_table.dtype.type(len(pairs)))


def _hash_slots(keys: np.ndarray, slot_bits: int) -> np.ndarray:
    key_bits = 8 * keys.itemsize
    return (keys * ((0x9E3779B97F4A7C15 >> (64 - key_bits)) | 1)) >> (
        key_bits - slot_bits
    )
