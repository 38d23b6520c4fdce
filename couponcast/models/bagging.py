"""Random forests for low-cardinality labels, trained from histograms that Spark tasks compute over blocks of rows.

MLlib routes one row at a time through every tree. Here each task routes a whole block through one tree at a time using
vectorized operations. Split criteria and random sampling match MLlib and counts are exact, so the same seed produces
the same trees in both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from couponcast.models import draws
from couponcast.models.resamples import BinnedRows, TrainingRows
from couponcast.models.voting import VotingTrees
from couponcast.shipping import settle_worker

# Maximum number of aggregate statistics per pass. Remaining nodes are deferred to a later pass.
MAX_SUMS_PER_PASS = 2**25
# Above this many histogram cells across all tasks, aggregate with a shuffle and collect only the best splits.
MAX_COLLECTED_COUNTS = 2**22

_EPSILON = np.finfo(float).eps
# Switch from a boolean mask to row indices once the mask selects less than this fraction of the rows.
_MIN_MASK_SHARE = 1 / 32


@dataclass(eq=False)
class _TreeNode:
    """A tree node with children ``2 * number`` and ``2 * number + 1``. ``counts`` holds its row count per label."""

    tree: int
    number: int = 1
    counts: np.ndarray | None = None
    tried: Sequence[int] = ()
    children: Sequence[_TreeNode] = ()


class _SplitSearch(NamedTuple):
    """One tree's candidate features and ancestor splits (feature, last left bin), both keyed by node id."""

    tried: dict[int, Sequence[int]]
    splits: dict[int, tuple[int, int]]


class _SplitCriterion(NamedTuple):
    """Scores splits by the variance of the labels' ``targets`` if given, otherwise by Gini impurity."""

    targets: Sequence[int] | None
    smallest_child: float

    def impurity(self, counts: np.ndarray) -> np.ndarray:
        """Compute impurity from ``counts``, with labels along the first axis."""
        num_rows = counts.sum(axis=0)
        if self.targets is None:
            impurity = 1.0
            for count in counts:
                impurity = impurity - np.square(count / num_rows)
            return impurity
        total, sum_sq = (
            sum(count * target**power for count, target in zip(counts, self.targets))
            for power in (1, 2)
        )
        return (sum_sq - total * total / num_rows) / num_rows

    def best_splits(self, counts: np.ndarray) -> list[tuple]:
        """Find each node's best split from ``counts`` indexed by (node, candidate feature, label, bin).

        Each result holds the gain, candidate feature position, last left bin, child label counts and child purity flags.
        """
        left = np.ascontiguousarray(counts.transpose(2, 0, 1, 3)).cumsum(
            axis=-1, dtype=float
        )
        parent = left[:, :, :1, -1:]
        right = parent - left
        nodes = np.arange(len(counts))
        num_rows, num_left, num_right = (
            side.sum(axis=0) for side in (parent, left, right)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = self.impurity(parent) - num_left / num_rows * self.impurity(left)
            gains -= num_right / num_rows * self.impurity(right)
            gains[np.minimum(num_left, num_right) < self.smallest_child] = -np.inf
            positions, bins = np.divmod(
                gains.reshape(len(nodes), -1).argmax(axis=1), gains.shape[-1]
            )
            child_counts = np.stack(
                [side[:, nodes, positions, bins] for side in (left, right)], axis=-1
            )
            are_pure = np.abs(self.impurity(child_counts)) < _EPSILON
        best_gains = gains[nodes, positions, bins]
        return list(
            zip(
                best_gains.tolist(),
                positions.tolist(),
                bins.tolist(),
                child_counts.transpose(1, 2, 0),
                are_pure.tolist(),
            )
        )

    def votes(self, counts: np.ndarray) -> list[float]:
        """Return a leaf's mean target or class probabilities, or zeros if the leaf is empty."""
        sums = counts if self.targets is None else np.array([counts @ self.targets])
        return (sums / max(counts.sum(), 1)).tolist()


class ForestLearner(Estimator):
    """Fits ``VotingTrees`` to ``TrainingRows`` with a bootstrap sample per tree and ``tried`` features per split.

    If ``targets`` gives the integer value of each label, least-squares regression trees are trained. ``smallest_child``
    is the minimum child size, as a fraction of the rows (float) or a row count (int). When several learners share one
    binning step, set ``in_bins`` to this learner's part of the result before fitting.
    """

    def __init__(
        self,
        trees: int,
        tried: int,
        depth: int,
        seed: int,
        labels: int,
        targets: Sequence[int] | None = None,
        bins: int = 32,
        smallest_child: float | int = 1,
    ) -> None:
        super().__init__()
        self.trees = trees
        self.tried = tried
        self.depth = depth
        self.seed = seed
        self.labels = labels
        self.targets = targets
        self.bins = bins
        self.smallest_child = smallest_child
        self.in_bins: BinnedRows | None = None

    def _fit(self, dataset: DataFrame) -> VotingTrees:
        if (binned := self.in_bins) is None:
            rows = TrainingRows(dataset, self.labels)
            binned = rows.in_bins(rows.bin_limits(self.bins, self.seed))
        rows, limits = binned.rows, binned.limits
        min_rows = self.smallest_child * (
            1 if isinstance(self.smallest_child, int) else rows.count
        )
        criterion = _SplitCriterion(self.targets, max(min_rows, 1))
        shape = (self.tried, self.labels, max(map(len, limits)) + 1)
        roots = [_TreeNode(tree) for tree in range(self.trees)]
        splits = [{} for _ in range(self.trees)]
        stack = list(roots)
        seeds = draws.generate_seeds(self.seed)
        blocks = rows.blocks(binned, self.trees, self.seed).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            while stack:
                batch = self._take_due(stack, seeds, limits, criterion)
                searches = {
                    tree: _build_split_search(nodes, splits[tree])
                    for tree, nodes in batch.items()
                    if nodes
                }
                best_splits = (
                    _find_best_splits(blocks, searches, shape, criterion)
                    if searches
                    else {}
                )
                for tree in draws.tree_queue_order(batch):
                    for node, (
                        gain,
                        position,
                        split_bin,
                        child_counts,
                        are_pure,
                    ) in zip(batch[tree], best_splits.get(tree, ())):
                        node.counts, level = (
                            child_counts.sum(axis=0),
                            node.number.bit_length() - 1,
                        )
                        if gain > 0 and level < self.depth:
                            splits[tree][node.number] = node.tried[position], split_bin
                            node.children = [
                                _TreeNode(
                                    tree, 2 * node.number + side, child_counts[side]
                                )
                                for side in (0, 1)
                            ]
                            if level + 1 < self.depth:
                                stack += [
                                    child
                                    for child, is_pure in zip(node.children, are_pure)
                                    if not is_pure
                                ]
        finally:
            blocks.unpersist()
        for root in roots:
            _prune(root, criterion)
        return VotingTrees(
            trees=[
                _serialize_tree(root, splits[root.tree], limits, criterion)
                for root in roots
            ]
        )

    def _take_due(
        self,
        stack: list[_TreeNode],
        seeds: Iterator[int],
        limits: Sequence[np.ndarray],
        criterion: _SplitCriterion,
    ) -> dict[int, list[_TreeNode]]:
        """Pop as many nodes as fit in one pass and sample their candidate features. Skip nodes too small to split."""
        batch = {}
        num_stats = 0
        stats_per_bin = self.labels if self.targets is None else 3
        while stack:
            features = draws.sample_feature_subset(next(seeds), len(limits), self.tried)
            num_stats += stats_per_bin * sum(
                len(limits[feature]) + 1 for feature in features
            )
            if batch and num_stats > MAX_SUMS_PER_PASS:
                break
            node = stack.pop()
            node.tried, tree_nodes = features, batch.setdefault(node.tree, [])
            if node.counts is None or node.counts.sum() >= 2 * criterion.smallest_child:
                tree_nodes.append(node)
        return batch


def _build_split_search(
    nodes: Sequence[_TreeNode], splits: dict[int, tuple[int, int]]
) -> _SplitSearch:
    ancestors = {
        node.number >> shift
        for node in nodes
        for shift in range(1, node.number.bit_length())
    }
    return _SplitSearch(
        {node.number: node.tried for node in nodes},
        {node_id: splits[node_id] for node_id in ancestors},
    )


def _find_best_splits(
    blocks: RDD,
    searches: dict[int, _SplitSearch],
    shape: tuple[int, ...],
    criterion: _SplitCriterion,
) -> dict[int, list]:
    """Compute ``best_splits`` for the requested nodes in one pass over the data, keyed by tree."""
    feature_count, label_count, bin_count = shape

    def build_histograms(
        partition: Iterator[tuple[np.ndarray, ...]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        settle_worker()
        size = label_count * bin_count
        histograms = {
            tree: np.zeros((len(search.tried), feature_count, size))
            for tree, search in searches.items()
        }
        for bins, labels, bootstrap_counts in partition:
            label_offsets = labels.astype(np.min_scalar_type(size)) * bin_count
            for tree, search in searches.items():
                node_histograms = dict(zip(search.tried, histograms[tree]))
                for node_id, rows in _rows_by_node(
                    bins, bootstrap_counts[tree] > 0, search
                ):
                    offsets = label_offsets.take(rows)
                    weights = bootstrap_counts[tree].take(rows).astype(float)
                    for feature, histogram in zip(
                        search.tried[node_id], node_histograms[node_id]
                    ):
                        histogram += np.bincount(
                            offsets + bins[feature].take(rows), weights, size
                        )
        for tree, histogram in histograms.items():
            yield tree, histogram.astype(
                np.min_scalar_type(int(histogram.max()))
            ).reshape(-1, *shape)

    def merge_histograms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add(left, right, dtype=float)

    counts, num_partitions = (
        blocks.mapPartitions(build_histograms),
        blocks.getNumPartitions(),
    )
    if num_partitions > 1:
        num_cells = (
            num_partitions
            * sum(len(search.tried) for search in searches.values())
            * feature_count
            * label_count
            * bin_count
        )
        if num_cells <= MAX_COLLECTED_COUNTS:
            return {
                tree: criterion.best_splits(total)
                for tree, total in counts.reduceByKeyLocally(merge_histograms).items()
            }
        counts = counts.reduceByKey(
            merge_histograms, min(num_cells // MAX_COLLECTED_COUNTS, len(searches)), int
        )
    return counts.mapValues(criterion.best_splits).collectAsMap()


def _rows_by_node(
    bins: np.ndarray, is_in_bag: np.ndarray, search: _SplitSearch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested node's id and the indices of the in-bag rows that reach it."""
    stack = [(1, None, is_in_bag)]
    while stack:
        node_id, rows, mask = stack.pop()
        if node_id in search.tried:
            yield node_id, mask.nonzero()[0] if rows is None else rows.compress(mask)
        elif node_id in search.splits:
            if np.count_nonzero(mask) < _MIN_MASK_SHARE * len(mask):
                rows = mask.nonzero()[0] if rows is None else rows.compress(mask)
                mask = np.ones(len(rows), bool)
            feature, split_bin = search.splits[node_id]
            right_mask = (
                (bins[feature] if rows is None else bins[feature].take(rows))
                > split_bin
            ) & mask
            stack += (2 * node_id, rows, mask ^ right_mask), (
                2 * node_id + 1,
                rows,
                right_mask,
            )


def _prune(node: _TreeNode, criterion: _SplitCriterion) -> float | None:
    """Merge sibling leaves with equal predictions. Return the prediction if ``node`` ends up a leaf, otherwise None."""
    if not node.children:
        return (
            node.counts.argmax()
            if criterion.targets is None
            else criterion.votes(node.counts)[0]
        )
    left, right = (_prune(child, criterion) for child in node.children)
    if left is None or left != right:
        return None
    node.children = ()
    return left


def _serialize_tree(
    root: _TreeNode,
    splits: dict[int, tuple[int, int]],
    limits: Sequence[np.ndarray],
    criterion: _SplitCriterion,
) -> dict:
    nodes = [root]
    tree = {"inputs": [], "limits": [], "children": [], "votes": []}
    zero_votes = [0] * len(criterion.votes(root.counts))
    for index, node in enumerate(nodes):
        if node.children:
            feature, split_bin = splits[node.number]
            entries = (
                feature,
                limits[feature][split_bin].item(),
                [len(nodes), len(nodes) + 1],
                zero_votes,
            )
        else:
            entries = 0, 0.0, [index, index], criterion.votes(node.counts)
        for column, entry in zip(tree.values(), entries):
            column.append(entry)
        nodes += node.children
    return tree | {"depth": nodes[-1].number.bit_length() - 1}
