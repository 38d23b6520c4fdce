"""Word segmentation lattices over a byte-level subword vocabulary, marginalized with the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from couponcast.llm.arrays import lengths_to_offsets, parent_indices, unpack_ragged

# Longer words are split into chunks of this many bytes. Scaling probabilities by GAIN_PER_BYTE for each byte keeps a
# chunk's forward sum within float64 range, provided no piece has a probability below MIN_PROBABILITY.
CHUNK_BYTES = 64
GAIN_PER_BYTE = 2.0**14
MIN_PROBABILITY = 1e-8

_END_SYMBOL = 256


class Vocabulary:
    """A trie of subword pieces that supports vectorized matching. Missing single-byte pieces are added."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        self.gains = GAIN_PER_BYTE ** np.minimum(
            [len(piece) for piece in self.pieces], CHUNK_BYTES
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(_edge_key(node, byte), len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(self, symbols: np.ndarray, sources: np.ndarray) -> Iterator[Arcs]:
        """Yield the pieces that match ``symbols`` starting at the positions in ``sources``, grouped by length."""
        nodes = np.zeros(len(sources), np.int64)
        length = 0
        while len(sources):
            nodes = (
                self._edges.get_indexer(
                    _edge_key(nodes, symbols.take(sources + length))
                )
                + 1
            )
            active = np.flatnonzero(nodes)
            sources = sources.take(active)
            nodes = nodes.take(active)
            length = length + 1
            piece_ids = self._piece_at.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            yield Arcs(sources.take(matched), length, piece_ids.take(matched))


class Arcs(NamedTuple):
    """The start positions and piece ids of equal-length lattice arcs, with at most one arc per chunk."""

    sources: np.ndarray
    length: int
    pieces: np.ndarray


class Lattice:
    """The segmentation lattice of a batch of non-empty words. Each chunk has one node per byte, plus an end node."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = unpack_ragged(words)
        self._gains = vocabulary.gains
        self._stretches = lengths_to_offsets(-(-np.diff(offsets) // CHUNK_BYTES))
        self._word = word_indices = parent_indices(self._stretches)
        starts = (
            offsets[word_indices]
            + (np.arange(len(word_indices)) - self._stretches[word_indices])
            * CHUNK_BYTES
        )
        self._lengths = np.minimum(offsets[word_indices + 1] - starts, CHUNK_BYTES)
        self._cells = np.insert(
            data.astype(np.int16), starts + self._lengths, _END_SYMBOL
        )
        self._firsts = starts + np.arange(len(starts))
        self._lasts = self._firsts + self._lengths
        self._arcs = [
            arcs
            for position in range(self._lengths.max(initial=0))
            for arcs in vocabulary.matches(
                self._cells, self._firsts[self._lengths > position] + position
            )
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all its segmentations."""
        scaled_probs = self._forward(probabilities * self._gains)[self._lasts]
        chunk_log_probs = np.log(scaled_probs) - self._lengths * np.log(GAIN_PER_BYTE)
        return np.bincount(self._word, chunk_log_probs, len(self._stretches) - 1)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``word_counts``."""
        weights = probabilities * self._gains
        forward = self._forward(weights)
        backward = np.zeros(len(self._cells))
        backward[self._lasts] = word_counts[self._word] / forward[self._lasts]
        counts = np.zeros(len(weights))
        for sources, length, piece_ids in reversed(self._arcs):
            arc_backward = weights.take(piece_ids) * backward[length:].take(sources)
            backward[sources] += arc_backward
            np.add.at(counts, piece_ids, forward.take(sources) * arc_backward)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._cells))
        forward[self._firsts] = 1
        for sources, length, piece_ids in self._arcs:
            forward[length:][sources] += forward.take(sources) * weights.take(piece_ids)
        return forward


def _edge_key(node: int | np.ndarray, byte: int | np.ndarray) -> int | np.ndarray:
    return node * (_END_SYMBOL + 1) + byte
