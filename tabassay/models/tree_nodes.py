"""Task-level decision tree operations: route binned rows to nodes, build histograms, and select the best splits."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tabassay.functions.matrices import chunk_slices

_NO_SPLIT = 255
# In a tree's top levels, comparing whole columns with every threshold is faster than a per-row threshold lookup.
_COMPARED_LEVELS = 4


class Splits(NamedTuple):
    """The best split of each node, with the values of the node and both children. `gain` is 0 if no split helps."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    values: np.ndarray
    sides: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as node arrays in level order. Nodes from `n_searched` on are pending a split search.

    A row whose bin exceeds the threshold `cut` goes to node `left + 1`. For a leaf, `left` points to the leaf itself
    and the threshold is above all bins.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray | None
    values: np.ndarray | None
    depth: int = 0
    n_searched: int = 0

    @classmethod
    def root(cls, n_outputs: int) -> "Tree":
        return cls(*_make_leaves(0, np.zeros((1, n_outputs))))

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.cut[0] == _NO_SPLIT:
            return np.zeros(len(rows), np.intp)
        flat_bins = bins.ravel()
        feature_offsets = self.feature * bins.shape[1]
        nodes = _pick(self._reached(bins, 0, _COMPARED_LEVELS), rows).astype(np.intp)
        for _ in range(_COMPARED_LEVELS, self.depth):
            flat_indices = _pick(feature_offsets, nodes)
            flat_indices += rows
            goes_right = _pick(flat_bins, flat_indices) > _pick(self.cut, nodes)
            nodes = _pick(self.left, nodes)
            nodes += goes_right
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(bins, np.arange(bins.shape[1])), axis=0)

    def grown(self, search: "Search", splits: Splits) -> "Tree":
        has_gain = splits.gain > 0
        parents = search.nodes[has_gain]
        children = splits.sides[has_gain].reshape(-1, self.values.shape[1])
        feature, cut, left, gain, values = map(
            np.concatenate, zip(self, _make_leaves(len(self.left), children))
        )
        feature[parents], cut[parents], gain[parents] = (
            splits.feature[has_gain],
            splits.cut[has_gain],
            splits.gain[has_gain],
        )
        left[parents] = len(self.left) + 2 * np.arange(len(parents))
        values[search.nodes] = splits.values
        return Tree(
            feature,
            cut,
            left,
            gain,
            values,
            search.tree.depth + 1,
            self.n_searched + len(search.nodes),
        )

    def pruned(self) -> "Tree":
        """Return the tree with every subtree whose leaves all predict the same class collapsed into a leaf."""
        cut = self.cut.copy()
        left = self.left.copy()
        gain = self.gain.copy()
        labels = self.values.argmax(axis=1)
        for _ in range(self.depth):
            nodes = np.flatnonzero(cut != _NO_SPLIT)
            low, high = left[nodes], left[nodes] + 1
            redundant = nodes[
                (cut[low] == _NO_SPLIT)
                & (cut[high] == _NO_SPLIT)
                & (labels[low] == labels[high])
            ]
            cut[redundant], left[redundant], gain[redundant] = _NO_SPLIT, redundant, 0
        return self._replace(cut=cut, left=left, gain=gain)

    def _reached(self, bins: np.ndarray, node: int, levels: int) -> np.ndarray:
        """Return the node each row reaches within `levels` levels below `node`, or a single node if no split applies."""
        if not levels or self.left[node] == node:
            return np.full(1, node, np.uint8)
        low, high = (
            self._reached(bins, self.left[node] + side, levels - 1) for side in (0, 1)
        )
        return low + (bins[self.feature[node]] > self.cut[node]).view(np.uint8) * (
            high - low
        )


class SplitParams(NamedTuple):
    """Parameters for splitting nodes. `n_classes` is 0 for regression."""

    n_features: int
    n_bins: int
    n_classes: int
    n_tried: int
    leaf_rows: int
    seed: int

    @property
    def sums_per_node(self) -> int:
        return self.n_tried * self.n_bins * (self.n_classes or 2)

    @property
    def bytes_per_sum(self) -> int:
        """Size of one histogram entry. Class counts are sent as short integers once a level has many nodes."""
        return 2 if self.n_classes else 8

    def searches(self, tree_index: int, tree: Tree, max_sums: int) -> list["Search"]:
        """Sample candidate features for each pending node, and batch the nodes by at most `max_sums` histogram sums."""
        nodes = np.arange(tree.n_searched, len(tree.left))
        random_keys = np.random.default_rng([self.seed, tree_index, tree.depth]).random(
            (len(nodes), self.n_features)
        )
        candidates = np.sort(
            random_keys.argsort(axis=1)[:, : self.n_tried], axis=1
        ).astype(np.min_scalar_type(self.n_features))
        routing_tree = tree._replace(gain=None, values=None)
        batches = chunk_slices(len(nodes), max(1, max_sums // self.sums_per_node))
        return [
            Search(self, tree_index, routing_tree, nodes[batch], candidates[batch])
            for batch in batches
        ]


class Search(NamedTuple):
    rules: SplitParams
    tree_no: int
    tree: Tree
    nodes: np.ndarray
    tried: np.ndarray

    def histogram(self, samples: Iterable[tuple]) -> np.ndarray:
        """Sum by candidate feature, channel, node and bin. Channels are classes, or weights and weighted targets."""
        n_bins, n_classes, (n_nodes, n_candidates) = (
            self.rules.n_bins,
            self.rules.n_classes,
            self.tried.shape,
        )
        # Rows in nodes outside this search accumulate in an extra slot that is dropped at the end.
        node_to_slot = np.full(len(self.tree.left), n_nodes)
        node_to_slot[self.nodes] = np.arange(n_nodes)
        candidates = self.tried.T.astype(np.intp).take(
            node_to_slot, axis=1, mode="clip"
        )
        channel_size = (n_nodes + 1) * n_bins
        # Pack each row's weight and weighted target into a complex number to accumulate both in one pass.
        sums = (
            np.zeros((n_candidates, n_classes * channel_size))
            if n_classes
            else np.zeros((n_candidates, channel_size), complex)
        )
        for bins, rows, targets, weights in samples:
            leaves = self.tree.leaves(bins, rows)
            offsets = _pick(node_to_slot * n_bins, leaves)
            if n_classes:
                offsets += targets * np.intp(channel_size)
                increments = weights
            else:
                increments = np.empty(len(rows), complex)
                increments.real, increments.imag = weights, targets * weights
            for feature_sums, features in zip(sums, candidates):
                if n_candidates < len(bins):
                    column = _pick(
                        bins.ravel(), _pick(features * bins.shape[1], leaves) + rows
                    )
                else:
                    column = (
                        bins[features[0]]
                        if len(rows) == bins.shape[1]
                        else _pick(bins[features[0]], rows)
                    )
                np.add.at(feature_sums, offsets + column, increments)
        if not n_classes:
            sums = np.hstack([sums.real, sums.imag])
        sums = sums.reshape(n_candidates, -1, n_nodes + 1, n_bins)[:, :, :-1]
        return sums.astype(np.min_scalar_type(int(sums.max())) if n_classes else float)

    def best_splits(self, histogram: np.ndarray) -> Splits:
        """Select the splits that most reduce target variance, which for one-hot classes equals Gini impurity."""
        left_sums = histogram.cumsum(axis=3, dtype=float)
        sizes, means = [], []
        for side in (left_sums, left_sums[..., -1:] - left_sums):
            sizes.append(side.sum(axis=1) if self.rules.n_classes else side[:, 0])
            means.append(
                (side if self.rules.n_classes else side[:, 1:])
                / np.maximum(sizes[-1], 1)[:, None]
            )
        gains = (
            ((means[0] - means[1]) ** 2).sum(axis=1)
            * (sizes[0] * sizes[1])
            / np.maximum(sizes[0] + sizes[1], 1)
        )
        gains[np.minimum(*sizes) < self.rules.leaf_rows] = 0
        slots = np.arange(len(self.nodes))
        best, cut = np.divmod(
            gains.transpose(1, 0, 2).reshape(len(slots), -1).argmax(axis=1),
            self.rules.n_bins,
        )
        child_values = np.stack([mean[best, :, slots, cut] for mean in means], axis=1)
        return Splits(
            self.tried[slots, best],
            cut,
            gains[best, slots, cut],
            means[0][0, :, :, -1].T.copy(),
            child_values,
        )


def _make_leaves(first: int, values: np.ndarray) -> tuple:
    n = len(values)
    return (
        np.zeros(n, np.intp),
        np.full(n, _NO_SPLIT, np.uint8),
        first + np.arange(n),
        np.zeros(n),
        values,
    )


def _pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Faster equivalent of `values[indices]` for indices known to be in bounds."""
    return values.take(indices, mode="clip")
