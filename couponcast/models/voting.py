"""Fitted bagged forest model with vectorized batch inference."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.models.persistence import CompositeModel
from couponcast.shipping import ship_package

# Rows traverse the trees in batches sized so that the bitmasks (one bit per row and node) take about this many bytes.
MAX_ROUTING_BYTES = 2**25
# Cap the batch size so that the vote totals stay in the CPU cache from one tree to the next.
MAX_ROUTED_ROWS = 2**13


@dataclass(eq=False, repr=False, kw_only=True)
class VotingTrees(CompositeModel):
    """Ensemble of arbitrarily shaped trees, stored as plain lists indexed by node with the root first.

    For each node, a tree stores the split feature in ``inputs``, the threshold in ``limits``, two ``children`` and a
    list of ``votes``: the mean target or the class probabilities. Both children of a leaf point to the leaf itself,
    and every leaf is reachable within ``depth`` steps.
    """

    trees: list[dict[str, list | int]]

    def arrays(self) -> TreeArrays:
        """Convert the trees to the array representation used by ``sum_votes``."""
        return TreeArrays(self.trees)

    def score(self, rows: DataFrame, values: Column, name: str) -> DataFrame:
        """Add the mean prediction of the regression trees as column ``name``."""
        trees = self.arrays()

        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(sum_votes(trees, as_matrix(features))[:, 0] / len(trees))

        ship_package(rows.sparkSession)
        return rows.withColumn(name, F.arrow_udf(predict_batch, "double")(values))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset, F.col("values"), "score")


class TreeArrays:
    """A forest flattened into arrays with global node indices, so that rows traverse all trees at once.

    Each node has a row bitmask. Each distinct split is evaluated once, and a level then takes a few bitwise operations.
    """

    def __init__(self, trees: Sequence[dict[str, list | int]]) -> None:
        offsets = np.cumsum([0, *(len(tree["inputs"]) for tree in trees)])
        inputs, limits, votes = (
            np.concatenate([tree[key] for tree in trees])
            for key in ("inputs", "limits", "votes")
        )
        left, right = np.concatenate(
            [tree["children"] + offset for tree, offset in zip(trees, offsets)]
        ).T
        is_split = left != right
        self.roots = offsets[:-1]
        self.node_count = len(inputs)
        self.width = inputs.max() + 1
        self.leaves = [
            start + np.flatnonzero(~is_split[start:end])
            for start, end in itertools.pairwise(offsets)
        ]
        self.votes = [votes[leaves].astype(float) for leaves in self.leaves]
        self.splits, self.levels, nodes = [], [], self.roots
        for feature in np.unique(inputs[is_split]):
            uses_feature = is_split & (inputs == feature)
            self.splits.append(
                (
                    feature,
                    right[uses_feature],
                    *np.unique(limits[uses_feature], return_inverse=True),
                )
            )
        while len(nodes := nodes[is_split[nodes]]):
            self.levels.append((nodes, left[nodes], right[nodes]))
            nodes = np.concatenate([left[nodes], right[nodes]])

    def __len__(self) -> int:
        return len(self.roots)

    def reached_leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the index of the leaf each row reaches. ``columns`` has shape (features, rows)."""
        num_rows = columns.shape[1]
        masks = np.empty((self.node_count, -(-num_rows // 8)), np.uint8)
        masks[self.roots] = 255
        for feature, right, thresholds, inverse in self.splits:
            masks[right] = np.packbits(
                np.ascontiguousarray(columns[feature]) > thresholds[:, None], axis=1
            )[inverse]
        for nodes, left, right in self.levels:
            parent_masks = masks[nodes]
            right_masks = parent_masks & masks[right]
            masks[left], masks[right] = parent_masks ^ right_masks, right_masks
        for leaves in self.leaves:
            leaf_ids = np.arange(len(leaves))
            row_leaf_ids = np.zeros(num_rows, np.min_scalar_type(len(leaves) - 1))
            for bit in reversed(range((len(leaves) - 1).bit_length())):
                has_bit = np.bitwise_or.reduce(masks[leaves[leaf_ids & 1 << bit > 0]])
                row_leaf_ids += row_leaf_ids + np.unpackbits(has_bit, count=num_rows)
            yield row_leaf_ids


def sum_votes(trees: TreeArrays, cells: np.ndarray) -> np.ndarray:
    """Sum the leaf votes, in tree order, for each row of the feature matrix ``cells``."""
    num_rows, width = cells.shape
    if num_rows and trees.width > width:
        raise ValueError(f"the trees read more than the {width} values that a row has")
    totals = np.zeros((num_rows, trees.votes[0].shape[1]))
    batch_size = min(max(8 * MAX_ROUTING_BYTES // trees.node_count, 8), MAX_ROUTED_ROWS)
    for start in range(0, num_rows, batch_size):
        batch_totals = totals[start : start + batch_size]
        for votes, leaf_ids in zip(
            trees.votes, trees.reached_leaves(cells[start : start + batch_size].T)
        ):
            batch_totals += votes.take(leaf_ids, axis=0)
    return totals


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists of doubles to matrix rows. NaN becomes +inf, so it compares highest, as in SQL."""
    lengths = np.diff(list_array.offsets.to_numpy())
    width = lengths.max(initial=0)
    if list_array.null_count or (lengths != width).any():
        raise ValueError("every row must have the same number of values")
    return np.fmin(list_array.flatten().to_numpy(zero_copy_only=False), np.inf).reshape(
        len(list_array), width
    )
