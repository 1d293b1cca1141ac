"""AdaBoost with shallow trees, which Spark ML lacks: SAMME for classification and AdaBoost.R2 for regression.

Features are binned once and cached alongside the sample weights. Each tree level then takes a single pass that
aggregates small weighted histograms over all rows. Refitting a Spark ML tree in each round would re-bin the table
for every one of the hundred trees.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabassay.functions.frames import task_count
from tabassay.functions.matrices import matrix_udf
from tabassay.models.examples import Examples, Model, to_bins, with_scores

N_BINS = 64
# Weight updates are recomputed in each pass until this many have accumulated, then the result is cached.
UPDATES_PER_CACHE = 10
# Use few, large tasks: every task returns a result to the driver in each of hundreds of passes.
LEAST_ROWS_PER_TASK = 100_000
MOST_BINS_PER_TASK = 12_000_000


class _Tree(NamedTuple):
    """A perfect binary tree: each node's split feature and threshold (last left bin) by level, and the leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray | None = None

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row.

        With so few nodes, comparing whole columns against every threshold is faster than a per-row lookup.
        """
        nodes = np.zeros(len(bins), np.min_scalar_type(2 ** len(self.levels)))
        for features, thresholds in self.levels:
            parents, nodes = nodes, nodes + nodes
            for node_idx, (feature, threshold) in enumerate(
                zip(features, thresholds.tolist())
            ):
                nodes += (parents == node_idx) & (bins[:, feature] > threshold)
        return nodes.astype(np.intp)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(bins))


class _WeightedRows:
    """Cached blocks of (bins, labels, weights)."""

    def __init__(self, examples: Examples, edges: np.ndarray):
        binned = examples.blocks.map(
            lambda _, x, y: (to_bins(x, edges).astype(np.uint8), y, np.ones(len(y)))
        )
        n_partitions = task_count(
            examples.spark,
            examples.size,
            LEAST_ROWS_PER_TASK,
            MOST_BINS_PER_TASK // len(edges),
        )
        self._caches = [binned.coalesce(n_partitions).cache()]
        self._current = self._caches[0]
        self._n_updates = 0

    def __enter__(self) -> "_WeightedRows":
        return self

    def __exit__(self, *_) -> None:
        for cache in self._caches:
            cache.release()

    def reduce(self, *functions: Callable):
        result = self._current.reduce(*functions)
        while len(self._caches) > 1:
            self._caches.pop(0).release()
        return result

    def reweight(
        self, factor_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        self._current = self._current.map(
            lambda bins, labels, weights: (
                bins,
                labels,
                weights * factor_fn(bins, labels),
            )
        )
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CACHE == 0:
            self._caches.append(self._current.cache())


def fit_adaboost_classifier(examples: Examples, n_trees: int = 100) -> Model:
    """Boost decision stumps by upweighting misclassified rows. Scores are each class's share of the weighted vote."""
    n_classes = len(examples.classes)
    edges = _bin_edges(examples)
    trees, tree_weights = [], []

    def compute_weight_factors(tree, boost_factor, normalizer, bins, labels):
        return (np.array([1.0, boost_factor]) / normalizer).take(
            tree.predict(bins) != labels
        )

    with _WeightedRows(examples, edges) as rows:
        for _ in range(n_trees):
            tree, leaf_sums = _grow_tree(
                rows, 1, lambda labels: labels == np.arange(n_classes)[:, None]
            )
            tree = tree._replace(values=leaf_sums[1:].argmax(axis=0))
            error = 1 - leaf_sums[1:].max(axis=0).sum() / leaf_sums[0].sum()
            if error < 1e-12:
                trees, tree_weights = [tree], [1.0]
                break
            if error >= 1 - 1 / n_classes - 1e-12:
                trees, tree_weights = trees or [tree], tree_weights or [1.0]
                break
            boost_factor = (1 - error) / error * (n_classes - 1)
            trees.append(tree)
            tree_weights.append(np.log(boost_factor))
            rows.reweight(
                partial(
                    compute_weight_factors,
                    tree,
                    boost_factor,
                    1 - error + error * boost_factor,
                )
            )

    def predict_scores(features: np.ndarray) -> np.ndarray:
        bins = to_bins(features, edges)
        votes = np.zeros((len(features), n_classes))
        for tree, tree_weight in zip(trees, tree_weights):
            votes[np.arange(len(bins)), tree.predict(bins)] += tree_weight
        return votes / sum(tree_weights)

    return lambda df: with_scores(df, matrix_udf(predict_scores, "array<double>"))


class WeightedMedianEnsemble(NamedTuple):
    """Predicts the weighted median of the outputs of `trees`, with the estimator weights in `says`."""

    edges: np.ndarray
    trees: list[_Tree]
    says: np.ndarray

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", matrix_udf(self._predict, "double"))

    def _predict(self, features: np.ndarray) -> np.ndarray:
        bins = to_bins(features, self.edges)
        predictions = np.column_stack([tree.predict(bins) for tree in self.trees])
        order = np.argsort(predictions, axis=1, kind="stable")
        median_idx = (
            np.cumsum(self.says[order], axis=1) >= self.says.sum() / 2
        ).argmax(axis=1)
        return np.take_along_axis(predictions, order, axis=1)[
            np.arange(len(features)), median_idx
        ]


def fit_adaboost_regressor(
    examples: Examples, n_trees: int = 100, depth: int = 3, rate: float = 0.01
) -> WeightedMedianEnsemble:
    """Boost trees by downweighting well-predicted rows, and predict with their weighted median.

    Errors are normalized by the maximum error, so a single outlier label would gain a hundredfold in weight with every
    tree. The learning `rate` is an exponent that damps each update. Boosting stops early on a perfect fit, or if a
    tree's weighted mean error is zero or reaches half of its maximum error (Drucker, 1997).
    """
    edges = _bin_edges(examples)
    trees, tree_weights = [], []

    def compute_errors(tree, bins, labels, weights):
        abs_errors = np.abs(tree.predict(bins) - labels)
        return weights @ abs_errors, abs_errors.max()

    def compute_weight_factors(tree, beta, max_error, normalizer, bins, labels):
        return (
            beta ** (1 - np.abs(tree.predict(bins) - labels) / max_error) / normalizer
        )

    with _WeightedRows(examples, edges) as rows:
        for _ in range(n_trees):
            tree, (leaf_weights, label_sums) = _grow_tree(
                rows, depth, lambda labels: labels[None]
            )
            total_weight = leaf_weights.sum()
            global_mean = np.full(len(leaf_weights), label_sums.sum() / total_weight)
            tree = tree._replace(
                values=np.divide(
                    label_sums, leaf_weights, out=global_mean, where=leaf_weights > 0
                )
            )
            error_sum, max_error = rows.reduce(
                partial(compute_errors, tree),
                lambda a, b: (a[0] + b[0], max(a[1], b[1])),
            )
            if max_error <= 1e-12 * np.abs(tree.values).max():
                trees, tree_weights = [tree], [1.0]
                break
            loss = error_sum / total_weight / max_error
            if not 0 < loss < 0.5:
                trees, tree_weights = trees or [tree], tree_weights or [1.0]
                break
            trees.append(tree)
            tree_weights.append(np.log((1 - loss) / loss))
            rows.reweight(
                partial(
                    compute_weight_factors,
                    tree,
                    (loss / (1 - loss)) ** rate,
                    max_error,
                    total_weight / examples.size,
                )
            )
    return WeightedMedianEnsemble(edges, trees, np.array(tree_weights))


def _bin_edges(examples: Examples) -> np.ndarray:
    return examples.bin_edges(N_BINS)[:-1]


def _grow_tree(
    rows: _WeightedRows, depth: int, target_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[_Tree, np.ndarray]:
    """Grow a tree that reduces the weighted variance of the targets, which equals Gini impurity for one-hot labels.

    Also returns the per-leaf sums of weights (first row) and of weighted targets (remaining rows).
    """
    tree = _Tree([])

    def compute_histograms(current_tree, bins, labels, weights):
        n_nodes = 2 ** len(current_tree.levels)
        node_offsets = current_tree.leaves(bins) * N_BINS
        channels = np.vstack([weights, weights * target_fn(labels)])
        sums = [
            [
                np.bincount(node_offsets + column, channel, n_nodes * N_BINS)
                for channel in channels
            ]
            for column in bins.T
        ]
        return np.reshape(
            sums, (bins.shape[1], len(channels), n_nodes, N_BINS)
        ).transpose(1, 2, 0, 3)

    for _ in range(depth):
        histograms = rows.reduce(partial(compute_histograms, tree))
        left = histograms.cumsum(axis=3)
        # Use a reverse cumulative sum: weights span too many orders of magnitude to subtract from the total accurately.
        right = np.zeros_like(left)
        right[..., -2::-1] = histograms[..., :0:-1].cumsum(axis=3)
        split_scores = sum(
            (side[1:] ** 2).sum(axis=0) / np.where(side[0] > 0, side[0], np.inf)
            for side in (left, right)
        )
        features, thresholds = np.divmod(
            split_scores.reshape(len(split_scores), -1).argmax(axis=1), N_BINS
        )
        tree = _Tree([*tree.levels, (features, thresholds)])
    child_sums = [
        side[:, np.arange(len(features)), features, thresholds]
        for side in (left, right)
    ]
    return tree, np.stack(child_sums, axis=2).reshape(len(histograms), -1)
