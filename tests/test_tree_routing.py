"""Tests that vectorized forest traversal routes rows to the same leaves as traversing each tree individually."""

from __future__ import annotations

import numpy as np
import pytest

from couponcast.models import voting


def make_random_tree(rng, num_splits):
    children = [[0, 0]]
    for _ in range(num_splits):
        leaf = rng.choice(
            [node for node, (left, _) in enumerate(children) if left == node]
        )
        children[leaf] = left, right = [len(children), len(children) + 1]
        children += [left, left], [right, right]
    feature_indices, thresholds = rng.integers(6, size=(2, len(children))).tolist()
    return {
        "inputs": feature_indices,
        "limits": thresholds,
        "children": children,
        "votes": rng.random((len(feature_indices), 2)).tolist(),
    }


def reference_leaf_votes(tree, row):
    node = 0
    while tree["children"][node][0] != node:
        node = tree["children"][node][
            int(row[tree["inputs"][node]] > tree["limits"][node])
        ]
    return np.array(tree["votes"][node])


@pytest.mark.parametrize("count", [0, 1, 203])
def test_splits_are_deduplicated_and_votes_match_reference(monkeypatch, count):
    monkeypatch.setattr(voting, "MAX_ROUTED_ROWS", 50)
    rng = np.random.default_rng(0)
    trees = [make_random_tree(rng, num_splits) for num_splits in (0, 1, 7, 255, 300)]
    features = rng.integers(7, size=(count, 6))
    forest_arrays = voting.VotingTrees(trees=trees).arrays()
    expected = [
        sum(reference_leaf_votes(tree, row) for tree in trees).tolist()
        for row in features
    ]
    assert voting.sum_votes(forest_arrays, features).tolist() == expected
    assert sum(len(thresholds) for _, _, thresholds, _ in forest_arrays.splits) == 36
