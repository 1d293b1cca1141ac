"""Decision trees, forests, gradient boosting and logistic regression, fitted with Spark ML.

On large tables, `binned_trees` trains the trees instead, with the same settings and rules but different random draws.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.matrices import matrix_udf
from tabassay.functions.sql import array_of, sum_of
from tabassay.models import binned_trees
from tabassay.models.examples import (
    Examples,
    Model,
    repartition_by_id,
    to_bins,
    with_scores,
)
from tabassay.session import materialize
from tabassay.settings import SEED

N_TREES = 100
TREE_DEPTH = 10
# Minimum rows per leaf, so an outlier label cannot become a prediction. Forests average their trees and need fewer.
FOREST_LEAF_ROWS, LEAF_ROWS = 5, 20
# Candidate splits per feature. Forests use fewer, as they search thousands of times more nodes than boosted trees.
FOREST_BINS, FINE_BINS = 48, 128
# Extra trees use this many copies of each feature, each with its own random subset of the candidate splits.
N_RANDOM_SPLIT_SETS = 4
# Boosting runs hundreds of short jobs, and every forest task sends a histogram for each of its many nodes.
# That overhead would dominate smaller tasks.
MIN_ENSEMBLE_ROWS_PER_TASK = 25_000
MIN_FOREST_TASKS = 6
# Tables with more cells (rows times features) than this use `binned_trees` instead of Spark ML trees.
MAX_SPARK_ML_CELLS = 1_000_000

_VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class SparkModel:
    """Adapts a fitted Spark ML model to this library's model interface."""

    fitted: Transformer

    @property
    def importances(self) -> np.ndarray:
        """Normalised impurity-based feature importances of a tree model."""
        return self.fitted.featureImportances.toArray()

    def __call__(self, df: DataFrame) -> DataFrame:
        predictions_df = self.fitted.transform(
            df.withColumn(_VECTOR_COLUMN, array_to_vector("features"))
        )
        if "probability" not in predictions_df.columns:
            return predictions_df.drop(_VECTOR_COLUMN)
        probabilities_df = predictions_df.select(*df.columns, "probability")
        return with_scores(probabilities_df, vector_to_array("probability")).drop(
            "probability"
        )


TreeModel = SparkModel | binned_trees.Forest


def fit_logistic(
    examples: Examples, c: float = 1.0, tolerance: float = 1e-7
) -> SparkModel:
    """Minimise the total log loss plus the squared L2 norm of the coefficients divided by 2c."""
    estimator = LogisticRegression(
        featuresCol=_VECTOR_COLUMN,
        regParam=1 / (c * examples.size),
        standardization=False,
        maxIter=2000,
        tol=tolerance,
    )
    return SparkModel(estimator.fit(_vectors(examples)))


def fit_tree(
    examples: Examples, depth: int = TREE_DEPTH, leaf_rows: int = LEAF_ROWS
) -> TreeModel:
    if _exceeds_spark_ml_limit(examples):
        splits = binned_trees.compute_candidate_splits(examples, FINE_BINS)
        return binned_trees.grow_forest(
            examples, splits, 1, len(splits), False, depth, leaf_rows, SEED
        )
    estimator_cls = (
        DecisionTreeClassifier if examples.classes else DecisionTreeRegressor
    )
    return SparkModel(
        estimator_cls(**_tree_params(depth, FINE_BINS, leaf_rows)).fit(
            _vectors(examples)
        )
    )


def fit_forest(
    examples: Examples,
    n_trees: int = N_TREES,
    feature_share: str | None = None,
    bootstrap: bool = True,
    depth: int = TREE_DEPTH,
    leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> TreeModel:
    """Fit a random forest. By default each node samples sqrt(n) of n features for classification, n/3 for regression."""
    if _exceeds_spark_ml_limit(examples):
        splits = binned_trees.compute_candidate_splits(examples, FOREST_BINS)
        max_features = _feature_subset_size(feature_share, examples, n_trees)
        return binned_trees.grow_forest(
            examples, splits, n_trees, max_features, bootstrap, depth, leaf_rows, seed
        )
    estimator_cls = (
        RandomForestClassifier if examples.classes else RandomForestRegressor
    )
    estimator = estimator_cls(
        numTrees=n_trees,
        bootstrap=bootstrap,
        featureSubsetStrategy=feature_share or str(_features_per_node(examples)),
        cacheNodeIds=True,
        **_tree_params(depth, FOREST_BINS, leaf_rows) | {"seed": seed},
    )
    return SparkModel(estimator.fit(_vectors(examples, MIN_ENSEMBLE_ROWS_PER_TASK)))


def compute_impurity_importances(examples: Examples, n_trees: int) -> np.ndarray:
    """Return normalised impurity-based importances from a forest that samples a third of the features per node.

    Spark searches the splits of all trees with one task per input partition. When there are few partitions, the trees
    are trained in concurrent groups to increase parallelism.
    """
    n_groups = min(
        n_trees,
        max(
            1, MIN_FOREST_TASKS // math.ceil(examples.size / MIN_ENSEMBLE_ROWS_PER_TASK)
        ),
    )
    group_sizes = [len(group) for group in np.array_split(range(n_trees), n_groups)]
    jobs = {
        i: partial(fit_forest, examples, size, "onethird", seed=SEED + i)
        for i, size in enumerate(group_sizes)
    }
    totals = sum(
        group_sizes[i] * forest.importances
        for i, forest in run_concurrently(examples.spark, jobs).items()
    )
    return totals / (totals.sum() or 1)


def fit_bagging(
    examples: Examples, depth: int = TREE_DEPTH, leaf_rows: int = FOREST_LEAF_ROWS
) -> TreeModel:
    """Fit trees on bootstrap samples, considering all features at every node."""
    return fit_forest(examples, feature_share="all", depth=depth, leaf_rows=leaf_rows)


def fit_extra_trees(
    examples: Examples, depth: int = TREE_DEPTH, leaf_rows: int = FOREST_LEAF_ROWS
) -> Model:
    """Fit trees with randomised splits on all rows, without bootstrapping.

    Each feature's candidate splits are randomly divided into a few sets, and each node samples only some of the sets.
    """
    splits = np.pad(
        examples.bin_edges(FOREST_BINS)[:-1], ((0, 0), (0, 1)), constant_values=np.inf
    )
    shuffled_splits = np.random.default_rng(SEED).permuted(
        splits.reshape(len(splits), -1, N_RANDOM_SPLIT_SETS), axis=2
    )
    split_sets = shuffled_splits.transpose(0, 2, 1).reshape(
        len(splits) * N_RANDOM_SPLIT_SETS, -1
    )
    if _exceeds_spark_ml_limit(examples):
        max_features = _features_per_node(examples)
        return binned_trees.grow_forest(
            examples, split_sets, N_TREES, max_features, False, depth, leaf_rows, SEED
        )
    names = np.repeat(examples.names, N_RANDOM_SPLIT_SETS)
    binned = Examples(
        materialize(_bin_by_split_sets(examples.frame, split_sets)),
        examples.size,
        names,
        examples.classes,
    )
    subset_strategy = str(_features_per_node(examples))
    return ExtraTrees(
        fit_forest(binned, N_TREES, subset_strategy, False, depth, leaf_rows),
        split_sets,
    )


@dataclass(frozen=True)
class ExtraTrees:
    forest: SparkModel
    cut_sets: np.ndarray

    def __call__(self, df: DataFrame) -> DataFrame:
        predictions_df = self.forest(
            _bin_by_split_sets(df.selectExpr("*", "features AS _plain"), self.cut_sets)
        )
        return predictions_df.withColumn("features", col("_plain")).drop("_plain")


def fit_boosting(
    examples: Examples,
    depth: int = 3,
    rate: float = 0.1,
    n_trees: int = N_TREES,
    leaf_rows: int = LEAF_ROWS,
) -> Model:
    """Fit gradient-boosted trees. Multiclass problems use one-vs-rest models, trained concurrently."""
    if _exceeds_spark_ml_limit(examples):
        splits = binned_trees.compute_candidate_splits(examples, FINE_BINS)
        fit_class = partial(
            binned_trees.boost, examples, splits, n_trees, rate, depth, leaf_rows
        )
    else:
        fit_class = partial(
            _fit_boosted_trees, examples, n_trees, rate, depth, leaf_rows
        )
    if not examples.classes:
        return fit_class(None)
    if len(examples.classes) == 2:
        return fit_class(1)
    models = run_concurrently(
        examples.spark,
        {f"_class_{i}": partial(fit_class, i) for i in range(len(examples.classes))},
    )

    def predict(df: DataFrame) -> DataFrame:
        for name, model in models.items():
            df = model(df).selectExpr(
                *df.columns, f"greatest(scores[1], 1e-300) AS {name}"
            )
        return with_scores(
            df, array_of(f"{name} / {sum_of(models)}" for name in models)
        ).drop(*models)

    return predict


def fit_deep_boosting(examples: Examples) -> Model:
    """Fit boosted trees with the greater depth and learning rate that dedicated boosting libraries default to."""
    return fit_boosting(examples, depth=6, rate=0.3)


def _fit_boosted_trees(
    examples: Examples,
    n_trees: int,
    rate: float,
    depth: int,
    leaf_rows: int,
    class_index: int | None,
) -> SparkModel:
    """Boost on the one-vs-rest log loss for `class_index`, or on squared error if it is None."""
    params = {"maxIter": n_trees, **_tree_params(depth, FINE_BINS, leaf_rows)}
    train_df = _vectors(examples, MIN_ENSEMBLE_ROWS_PER_TASK)
    if class_index is None:
        # Halve the step size because Spark fits each tree to twice the residuals.
        return SparkModel(GBTRegressor(stepSize=rate / 2, **params).fit(train_df))
    binary_df = train_df.withColumn("label", expr(f"double(label = {class_index})"))
    return SparkModel(GBTClassifier(stepSize=rate, **params).fit(binary_df))


def _exceeds_spark_ml_limit(examples: Examples) -> bool:
    return examples.size * len(examples.names) > MAX_SPARK_ML_CELLS


def _tree_params(depth: int, max_bins: int, leaf_rows: int) -> dict:
    return {
        "featuresCol": _VECTOR_COLUMN,
        "maxDepth": depth,
        "maxBins": max_bins,
        "minInstancesPerNode": leaf_rows,
        "seed": SEED,
    }


def _features_per_node(examples: Examples) -> int:
    return (
        math.ceil(math.sqrt(len(examples.names)))
        if examples.classes
        else max(3, len(examples.names) // 3)
    )


def _feature_subset_size(
    feature_share: str | None, examples: Examples, n_trees: int
) -> int:
    """Resolve a Spark ML `featureSubsetStrategy` value to a number of features."""
    n = len(examples.names)
    strategy = (feature_share or str(_features_per_node(examples))).lower()
    subset_sizes = {
        "all": n,
        "sqrt": math.sqrt(n),
        "log2": max(1, math.log2(n)),
        "onethird": n / 3,
    }
    subset_sizes["auto"] = subset_sizes[
        "all" if n_trees == 1 else "sqrt" if examples.classes else "onethird"
    ]
    return min(
        n,
        math.ceil(
            subset_sizes.get(strategy)
            or (int(strategy) if strategy.isdigit() else float(strategy) * n)
        ),
    )


def _bin_by_split_sets(df: DataFrame, split_sets: np.ndarray) -> DataFrame:
    """Replace each feature with one bin index for each of its split sets."""

    def bin_features(features: np.ndarray) -> np.ndarray:
        return to_bins(
            np.repeat(features, N_RANDOM_SPLIT_SETS, axis=1), split_sets
        ).astype(float)

    return df.withColumn("features", matrix_udf(bin_features, "array<double>"))


def _vectors(examples: Examples, min_rows_per_task: int = 1) -> DataFrame:
    """Build the Spark ML input. Column metadata saves a pass and sets the class count even if a fold lacks a class."""
    df = examples.frame
    n_partitions = math.ceil(examples.size / min_rows_per_task)
    if n_partitions < df.rdd.getNumPartitions():
        df = examples.shared(
            ("dealt", n_partitions),
            lambda: materialize(repartition_by_id(examples.frame, n_partitions)),
        )
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": len(examples.classes)}}
        if examples.classes
        else {}
    )
    return df.select(
        array_to_vector("features").alias(
            _VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": len(examples.names)}}
        ),
        col("label").alias("label", metadata=label_metadata),
    )
