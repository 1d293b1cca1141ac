"""Random forests and gradient-boosted trees for large tables, trained on one cached byte per row and feature.

Spark ML caches a weight and a node ID for every row and tree, about a kilobyte per row for one forest. Here both
are recomputed in each pass. A pass adds one level to many trees: tasks build histograms over their rows, a shuffle
aggregates them by tree, and only the best splits are collected. Splitting and pruning follow Spark ML's rules.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabassay.functions.blocks import Blocks, create_block_rng
from tabassay.functions.frames import task_count
from tabassay.functions.matrices import chunk_slices, matrix_udf
from tabassay.models.examples import Examples, to_bins, with_scores
from tabassay.models.tree_nodes import SplitParams, Search, Tree

# Every shard emits histograms for all nodes of all trees, so forests use few, large shards.
LEAST_ROWS_PER_SHARD = 300_000
MOST_ROWS_PER_SHARD = 2_000_000
MOST_BINS_PER_SHARD = 50_000_000
TARGET_SHARDS = 6
MIN_BOOSTING_ROWS_PER_TASK = 200_000
# Approximate limit on the number of histogram entries a task emits.
MAX_SUMS_PER_TASK = 8_000_000
# Histograms stay on disk until their pass ends. A level takes multiple passes if a shard would emit more than this.
MAX_BYTES_PER_PASS = 32 * 2**20
# Boosting caches its margins at most this many times. Each pass reapplies the trees added since the last cache.
MAX_CACHES = 50

# Maps a random 16-bit integer to a Poisson(1) count: the number of times a row appears in a tree's bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class Forest(NamedTuple):
    """Predicts the mean of its trees' regression values or class probabilities."""

    edges: np.ndarray
    trees: list[Tree]
    n_classes: int

    @property
    def importances(self) -> np.ndarray:
        """Each feature's normalized impurity decrease, with all trees weighted equally."""
        gains = (
            np.bincount(tree.feature, tree.gain, len(self.edges)) for tree in self.trees
        )
        importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return importances / (importances.sum() or 1)

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.n_classes:
            return with_scores(df, matrix_udf(self._mean, "array<double>"))
        return df.withColumn("prediction", matrix_udf(self.predict_values, "double"))

    def predict_values(self, features: np.ndarray) -> np.ndarray:
        return self._mean(features)[:, 0]

    def _mean(self, features: np.ndarray) -> np.ndarray:
        """Average the tree predictions with a running mean, so rounding cannot push the result outside their range."""
        bins = _bin_features(features, self.edges)
        mean = 0.0
        for count, tree in enumerate(self.trees, 1):
            mean += (tree.predict(bins) - mean) / count
        return mean


class BoostedTrees(NamedTuple):
    """Adds the tree outputs to the base score `start`, giving a regression value or half the log odds of a class."""

    edges: np.ndarray
    start: float
    trees: list[Tree]
    is_classifier: bool

    def __call__(self, df: DataFrame) -> DataFrame:
        margins_df = df.withColumn("_sum", matrix_udf(self.predict_values, "double"))
        if not self.is_classifier:
            return margins_df.withColumnRenamed("_sum", "prediction")
        return with_scores(
            margins_df, "array(1 / (1 + exp(2 * _sum)), 1 / (1 + exp(-2 * _sum)))"
        ).drop("_sum")

    def predict_values(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        return self.start + sum(tree.predict(bins)[:, 0] for tree in self.trees)


def compute_candidate_splits(examples: Examples, n_bins: int) -> np.ndarray:
    """Return each feature's candidate split thresholds, padded with infinity.

    Thresholds are midpoints between adjacent values near the quantiles of a sample as large as Spark ML's.
    """
    sample, _ = examples.draw(max(n_bins**2, 10_000))
    edges = np.full((sample.shape[1], n_bins - 1), np.inf)
    for feature_edges, column in zip(edges, sample.T):
        values, counts = np.unique(column, return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > n_bins:
            midranks = (counts.cumsum() - counts / 2)[1:]
            offsets = np.arange(n_bins - 1)
            nearest = np.searchsorted(
                midranks,
                np.full(n_bins - 1, len(column) / n_bins).cumsum(),
                side="right",
            )
            # Shift quantiles that fall on the same frequent value to the following values to avoid duplicate splits.
            split_idx = np.maximum.accumulate(nearest - offsets) + offsets
            split_idx = split_idx[split_idx < len(midranks)]
        feature_edges[: len(split_idx)] = (
            values[split_idx] + values[split_idx + 1]
        ) / 2
    return edges


def grow_forest(
    examples: Examples,
    edges: np.ndarray,
    n_trees: int,
    max_features: int,
    bootstrap: bool,
    depth: int,
    leaf_rows: int,
    seed: int,
) -> Forest:
    """Train a forest whose nodes each consider `max_features` rows of `edges`.

    A single feature may occupy several consecutive rows of `edges`.
    """
    n_classes = len(examples.classes or ())
    split_params = SplitParams(
        len(edges), edges.shape[1] + 1, n_classes, max_features, leaf_rows, seed
    )
    center, step = (
        (0.0, 1.0)
        if n_classes
        else _label_quantization_params(examples, int(_POISSON_LOOKUP.max()))
    )

    def prepare_block(row_ids, features, labels):
        targets = (
            labels.astype(np.int16) if n_classes else _quantize(labels - center, step)
        )
        return row_ids[:1], _bin_features(features, edges), targets

    def sample_block(tree_idx, row_ids, bins, targets):
        if not bootstrap:
            return bins, np.arange(len(targets)), targets, 1.0
        counts = _POISSON_LOOKUP.take(
            create_block_rng(row_ids, seed, tree_idx).integers(
                2**16, size=len(targets), dtype=np.uint16
            )
        )
        row_idx = np.flatnonzero(counts > 0)
        return bins, row_idx, targets.take(row_idx), counts.take(row_idx).astype(float)

    preferred_shards = min(
        TARGET_SHARDS, math.ceil(examples.size / LEAST_ROWS_PER_SHARD)
    )
    n_shards = max(
        preferred_shards, math.ceil(examples.size / _max_rows_per_shard(edges))
    )
    blocks = examples.blocks.map(prepare_block).coalesce(n_shards).cache(compress=False)
    try:
        trees = _grow_trees(blocks, sample_block, split_params, n_trees, depth)
    finally:
        blocks.release()
    if n_classes:
        return Forest(edges, [tree.pruned() for tree in trees], n_classes)
    label_range = examples.moments.low[-1], examples.moments.high[-1]
    return Forest(
        edges,
        [
            tree._replace(values=np.clip(tree.values + center, *label_range))
            for tree in trees
        ],
        0,
    )


def boost(
    examples: Examples,
    edges: np.ndarray,
    n_trees: int,
    rate: float,
    depth: int,
    leaf_rows: int,
    positive_class: int | None = None,
) -> BoostedTrees:
    """Train gradient-boosted trees on squared error, or on one-vs-rest log loss if `positive_class` is given.

    The first tree is fitted to the labels without shrinkage. Later trees are fitted to the negative loss gradient.
    """
    split_params = SplitParams(
        len(edges), edges.shape[1] + 1, 0, len(edges), leaf_rows, 0
    )
    center, step = (
        _label_quantization_params(examples, 1)
        if positive_class is None
        else (0.0, _quantization_step(4.0 * examples.size))
    )

    def prepare_block(_, features, labels):
        labels = (
            labels - center
            if positive_class is None
            else np.where(labels == positive_class, 1, -1).astype(np.int8)
        )
        return _bin_features(features, edges), labels, np.zeros(len(labels))

    def compute_residuals(is_first, _, bins, labels, margins):
        residuals = (
            labels - margins
            if positive_class is None or is_first
            else 4 * labels / (1 + _odds(2 * labels * margins))
        )
        return bins, np.arange(len(labels)), _quantize(residuals, step), 1.0

    def update_margins(tree, bins, labels, margins):
        return bins, labels, margins + tree.predict(bins)[:, 0]

    n_partitions = task_count(
        examples.spark,
        examples.size,
        MIN_BOOSTING_ROWS_PER_TASK,
        _max_rows_per_shard(edges),
    )
    blocks = examples.blocks.map(prepare_block).coalesce(n_partitions)
    trees, caches = [], []
    try:
        for tree_idx in range(n_trees):
            if tree_idx % math.ceil(n_trees / MAX_CACHES) == 0:
                caches.append(blocks.cache(compress=False))
            (tree,) = _grow_trees(
                blocks,
                partial(compute_residuals, tree_idx == 0),
                split_params,
                1,
                depth,
            )
            if len(caches) > 1:
                caches.pop(0).release()
            trees.append(tree._replace(values=tree.values * rate) if tree_idx else tree)
            blocks = blocks.map(partial(update_margins, trees[-1]))
    finally:
        for cache in caches:
            cache.release()
    return BoostedTrees(edges, center, trees, positive_class is not None)


def _grow_trees(
    blocks: Blocks,
    sample_fn: Callable[..., tuple],
    split_params: SplitParams,
    n_trees: int,
    depth: int,
) -> list[Tree]:
    """Grow trees level by level.

    `sample_fn` maps a tree index and a block to the block's bins and that tree's row indices, targets and weights.
    """

    def compute_histogram(
        search: Search, partition_blocks: Iterable[tuple]
    ) -> np.ndarray:
        return search.histogram(
            sample_fn(search.tree_no, *block) for block in partition_blocks
        )

    trees = [Tree.root(split_params.n_classes or 1)] * n_trees
    for _ in range(depth):
        searches = [
            search
            for tree_idx, tree in enumerate(trees)
            for search in split_params.searches(tree_idx, tree, MAX_SUMS_PER_TASK)
        ]
        if not searches:
            break
        n_sums = split_params.sums_per_node * sum(
            len(search.nodes) for search in searches
        )
        n_passes = math.ceil(n_sums * split_params.bytes_per_sum / MAX_BYTES_PER_PASS)
        n_groups = math.ceil(n_sums / n_passes / MAX_SUMS_PER_TASK)
        for batch in chunk_slices(len(searches), math.ceil(len(searches) / n_passes)):
            splits = blocks.sum_for_each(
                searches[batch], compute_histogram, Search.best_splits, n_groups
            )
            for search, best_splits in zip(searches[batch], splits):
                trees[search.tree_no] = trees[search.tree_no].grown(search, best_splits)
    return trees


def _bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices as a matrix of shape (len(edges), len(features))."""
    n_copies = len(edges) // features.shape[1]
    bins = np.empty((len(edges), len(features)), np.uint8)
    for copy_idx in range(n_copies):
        bins[copy_idx::n_copies] = to_bins(features, edges[copy_idx::n_copies]).T
    return bins


def _max_rows_per_shard(edges: np.ndarray) -> int:
    return min(MOST_ROWS_PER_SHARD, MOST_BINS_PER_SHARD // len(edges))


def _odds(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(log_odds, 700))


def _label_quantization_params(
    examples: Examples, max_weight: int
) -> tuple[float, float]:
    """Return the mean label and the `_quantization_step` for the centered labels."""
    return examples.moments.mean[-1], _quantization_step(
        max_weight * examples.size * examples.moments.spread[-1]
    )


def _quantization_step(max_sum: float) -> float:
    """Return a step whose multiples sum without rounding error, so task completion order cannot change a split."""
    return float(np.spacing(2 * max_sum))


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values * (1 / step)) * step
