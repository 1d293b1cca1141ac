"""Tests that vectorized tree traversal matches row-by-row traversal and uses a bounded number of lookups."""

import numpy as np
import pytest

from tabassay.models import adaboost, tree_nodes
from tabassay.models.tree_nodes import SplitParams, Tree

BINS = np.random.default_rng(0).integers(16, size=(3, 400), dtype=np.uint8)
ROW_INDICES = np.arange(400)


def grown(targets: np.ndarray, depth: int) -> Tree:
    params = SplitParams(3, 16, 0, 3, 10, 0)
    tree = Tree.root(1)
    for _ in range(depth):
        for search in params.searches(0, tree, 10_000):
            tree = tree.grown(
                search,
                search.best_splits(
                    search.histogram([(BINS, ROW_INDICES, targets, np.ones(400))])
                ),
            )
    return tree


def traverse_to_leaf(tree: Tree, row: np.ndarray) -> int:
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
    return node


@pytest.mark.parametrize(("depth", "most_lookups"), [(1, 1), (3, 1), (6, 9)])
def test_top_levels_use_one_lookup_per_row(monkeypatch, depth, most_lookups):
    tree = grown(BINS.prod(axis=0, dtype=float), depth)
    original_pick = tree_nodes._pick
    lookups = []
    monkeypatch.setattr(
        tree_nodes,
        "_pick",
        lambda values, indices: lookups.append(indices)
        or original_pick(values, indices),
    )
    assert tree.leaves(BINS, ROW_INDICES[::2]).tolist() == [
        traverse_to_leaf(tree, row) for row in BINS.T[::2]
    ]
    assert tree.depth == depth and len(lookups) <= most_lookups


def test_tree_without_useful_split_predicts_mean():
    assert grown(np.full(400, 7.0), 3).predict(BINS).tolist() == [[7.0]] * 400


@pytest.mark.parametrize("depth", [0, 1, 3, 9])
def test_adaboost_tree_leaves_are_indexed_left_to_right(depth):
    rng = np.random.default_rng(1)
    levels = [
        (rng.integers(3, size=2**level), rng.integers(16, size=2**level))
        for level in range(depth)
    ]
    expected = np.zeros(400, int)
    for features, thresholds in levels:
        expected = 2 * expected + (
            BINS[features[expected], ROW_INDICES] > thresholds[expected]
        )
    np.testing.assert_array_equal(adaboost._Tree(levels).leaves(BINS.T), expected)
