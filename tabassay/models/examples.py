"""Training data preparation and the interface shared by all models.

A learner takes `Examples` and returns a model. A model takes a DataFrame with `features` and adds `prediction`. For
classifiers, the prediction is an index into `Examples.classes`, and `scores` holds one score per class.
A regression model may also provide `predict_values`, which returns the same predictions for a NumPy feature matrix.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabassay.functions.blocks import Blocks
from tabassay.functions.frames import collect_bounded
from tabassay.functions.matrices import sample_rows, matrix_udf
from tabassay.functions.sql import (
    all_not_missing,
    array_of,
    literal_array,
    array_argmax,
    quoted,
)
from tabassay.functions.statistics import (
    compute_order_statistics,
    summarize,
    summarize_groups,
)
from tabassay.models.moments import (
    Moments,
    merge_groups,
    merge_moments,
    compute_moments_by_group,
    compute_moments,
)
from tabassay.operators.scaling import compute_scaler_params
from tabassay.session import materialize

MAX_CLASSES = 1000
# Above this many rows, the number of tasks doubles each time the row count quadruples.
SINGLE_TASK_MAX_ROWS = 1_000
MAX_CELLS_PER_TASK = 8_000_000

Model = Callable[[DataFrame], DataFrame]


class MatrixModel(NamedTuple):
    """A regression model defined by a NumPy function of the feature matrix."""

    predict_values: Callable[[np.ndarray], np.ndarray]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", matrix_udf(self.predict_values, "double"))


class Examples:
    """Materialized rows of (row_id, features, label) and the memoized results derived from them.

    Models fitted on the same examples share one cached copy of the rows and one pass to compute their moments. Exiting
    the `with` block releases the cache.
    """

    def __init__(
        self,
        df: DataFrame,
        size: int,
        names: Sequence[str],
        classes: Sequence | None = None,
    ):
        self.frame = df.select("row_id", "features", "label")
        self.spark = df.sparkSession
        self.size = size
        self.names = list(names)
        self.classes = classes
        self._shared = {}
        self._locks = defaultdict(threading.Lock)

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *_) -> None:
        if "blocks" in self._shared:
            self._shared.pop("blocks").release()

    def shared(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Memoize a value by key, computing it only once even when several models request it concurrently."""
        with self._locks[key]:
            if key not in self._shared:
                self._shared[key] = compute()
            return self._shared[key]

    @property
    def blocks(self) -> Blocks:
        """Cached blocks of (row IDs, feature matrix, labels)."""
        return self.shared("blocks", lambda: Blocks.of(self.frame).cache())

    @property
    def designs(self) -> Blocks:
        """Blocks of (design matrix, labels). The design matrix holds the centered features, then a column of ones."""
        center = self.moments.mean[:-1]
        return self.blocks.map(
            lambda _, x, y: (np.column_stack([x - center, np.ones(len(x))]), y)
        )

    @property
    def moments(self) -> Moments:
        """Moments of the features, with the label as the last column."""
        return self.shared(
            "moments",
            lambda: self.blocks.reduce(
                lambda _, x, y: compute_moments(x, y), merge_moments
            ),
        )

    @property
    def class_moments(self) -> list[Moments]:
        moments_by_class = self.shared(
            "classes",
            lambda: self.blocks.reduce(
                lambda _, x, y: compute_moments_by_group(x, y), merge_groups
            ),
        )
        return [moments_by_class[class_idx] for class_idx in range(len(self.classes))]

    def draw(self, size: int) -> list[np.ndarray]:
        """Return the features and labels of a reproducible random sample."""
        return self.shared(
            ("draw", size),
            lambda: sample_rows(self.frame, self.size, size, "features", "label"),
        )

    def bin_edges(self, n_bins: int) -> np.ndarray:
        """Return the inclusive upper edge of every exact quantile bin but the last, for each feature and then the label."""

        def compute_edges() -> np.ndarray:
            values_df = self.frame.selectExpr(
                "posexplode(array_append(features, label)) AS (position, value)"
            )
            ranks = [
                -(-bin_idx * self.size // n_bins) - 1 for bin_idx in range(1, n_bins)
            ]
            summaries = summarize_groups(values_df)
            order_stats = compute_order_statistics(
                values_df, summaries, dict.fromkeys(summaries, ranks)
            )
            return np.array(
                [
                    [order_stats[position][rank] for rank in ranks]
                    for position in sorted(order_stats)
                ]
            )

        return self.shared(("edges", n_bins), compute_edges)

    def where(self, condition: str) -> "Examples":
        filtered_df = self.frame.where(condition)
        return Examples(filtered_df, filtered_df.count(), self.names, self.classes)


Learner = Callable[[Examples], Model]


@dataclass(frozen=True)
class Dataset:
    """A fixed train/test split of complete rows. `rows` has row_id, features, actual (raw target), label and is_test."""

    rows: DataFrame
    train: Examples
    n_test: int

    @property
    def test(self) -> DataFrame:
        return self.train.shared("test", lambda: self.rows.where("is_test"))

    @property
    def size(self) -> int:
        return self.train.size + self.n_test

    @property
    def is_classification(self) -> bool:
        return self.train.classes is not None


def make_dataset(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    target: str,
    classify: bool = False,
    standardize: bool = True,
) -> Dataset:
    """Build a dataset from a DataFrame with an `is_test` column, dropping rows that lack the target or any feature."""
    target_expr = quoted(target) if classify else f"double({quoted(target)})"
    labeled_df = df.where(all_not_missing(df, [target]))
    prepared_df, size = prepare_feature_rows(
        labeled_df,
        id_column,
        features,
        standardize,
        f"{target_expr} AS actual",
        "is_test",
    )
    if not classify:
        prepared_df = prepared_df.selectExpr("*", "actual AS label")
        n_test = prepared_df.where("is_test").count()
        return Dataset(
            prepared_df,
            Examples(prepared_df.where("NOT is_test"), size - n_test, features),
            n_test,
        )

    counts = collect_bounded(
        prepared_df.groupBy("actual", "is_test").count(),
        2 * MAX_CLASSES,
        f"class counts for {target}",
    )
    classes = sorted(name for name, is_test, _ in counts if not is_test)
    unseen_classes = sorted({name for name, _, _ in counts} - set(classes))
    position_expr = (
        f"array_position({literal_array(classes + unseen_classes)}, actual)"
        if counts
        else "0"
    )
    prepared_df = prepared_df.selectExpr("*", f"double({position_expr} - 1) AS label")
    n_test = sum(n for _, is_test, n in counts if is_test)
    return Dataset(
        prepared_df,
        Examples(prepared_df.where("NOT is_test"), size - n_test, features, classes),
        n_test,
    )


def make_examples(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    target: str,
    classify: bool = False,
) -> Examples:
    """Build examples from all complete rows, without scaling or a holdout set."""
    train_df = df.withColumn("is_test", lit(False))
    return make_dataset(
        train_df, id_column, features, target, classify, standardize=False
    ).train


def make_unlabeled_examples(
    df: DataFrame, id_column: str, features: Sequence[str]
) -> Examples:
    """Build standardized examples from the complete rows of a DataFrame with no target."""
    return Examples(
        *prepare_feature_rows(df, id_column, features, True, "0D AS label"), features
    )


def with_scores(df: DataFrame, scores: Column | str) -> DataFrame:
    """Add a classifier's `scores` column and its argmax as `prediction`. Ties resolve to the first class."""
    scored_df = df.withColumn(
        "scores", F.expr(scores) if isinstance(scores, str) else scores
    )
    return scored_df.selectExpr("*", f"double({array_argmax('scores')}) AS prediction")


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value in a matrix, given each column's sorted edges. Equal values share a bin."""
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    ).T


def shuffle_rows(df: DataFrame, size: int, n_features: int) -> DataFrame:
    """Materialize rows in balanced partitions, in a pseudo-random order that depends only on their IDs.

    The partition count depends only on the data size, so seeded fits are reproducible on any input layout or cluster.
    """
    doublings = (max(size // SINGLE_TASK_MAX_ROWS, 1).bit_length() - 1) // 2
    return materialize(
        repartition_by_id(
            df, max(2**doublings, math.ceil(size * n_features / MAX_CELLS_PER_TASK))
        )
    )


def repartition_by_id(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.repartition(n_partitions, "row_id").sortWithinPartitions(
        F.expr("xxhash64(row_id, 'order')")
    )


def prepare_feature_rows(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    standardize: bool,
    *extra_exprs: str,
) -> tuple[DataFrame, int]:
    """Materialize rows with no missing features as row_id, features and `extra_exprs`. Return them and their count."""
    if not features:
        raise ValueError("the table has no numeric feature")
    complete_df = df.where(all_not_missing(df, features))
    feature_exprs = [f"double({quoted(name)})" for name in features]
    if standardize:
        summaries = summarize(complete_df, features)
        size = summaries[features[0]].rows
        feature_exprs = [
            compute_scaler_params(summaries[name]).scaled(expr)
            for name, expr in zip(features, feature_exprs)
        ]
    else:
        size = complete_df.count()
    features_df = complete_df.selectExpr(
        f"bigint({quoted(id_column)}) AS row_id",
        f"{array_of(feature_exprs)} AS features",
        *extra_exprs,
    )
    return shuffle_rows(features_df, size, len(features)), size
