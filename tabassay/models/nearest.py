"""Exact k-nearest-neighbours regression and classification."""

from pyspark.sql import DataFrame

from tabassay.functions.sql import array_of
from tabassay.models.examples import Examples, Model, with_scores
from tabassay.neighbors.index import NeighborIndex
from tabassay.session import materialize

# Retrieve at least this many neighbours, so that models with a smaller k can reuse the same search result.
NUM_SEARCH_NEIGHBORS = 10


def fit_neighbors(examples: Examples, k: int = 5) -> Model:
    """Fit a model that predicts the mean label or the majority class of the k nearest training rows."""

    def predict(df: DataFrame) -> DataFrame:
        neighbors_df = with_neighbors(examples, df, max(k, NUM_SEARCH_NEIGHBORS))
        if examples.classes:
            return with_scores(
                neighbors_df, neighbor_class_probabilities(k, len(examples.classes))
            ).drop("neighbors")
        return neighbors_df.selectExpr(
            "*", f"{mean_neighbor_label(k)} AS prediction"
        ).drop("neighbors")

    return predict


def with_neighbors(
    examples: Examples, df: DataFrame, k: int = NUM_SEARCH_NEIGHBORS
) -> DataFrame:
    """Add a `neighbors` column with each row's nearest training rows, storing their labels in the `value` field."""

    def build_index() -> NeighborIndex:
        return NeighborIndex.build(
            examples.frame.withColumnRenamed("label", "value"), k, examples.size
        )

    def find_neighbors() -> DataFrame:
        has_row_id = "row_id" in df.columns
        keyed_df = (
            df
            if has_row_id
            else materialize(
                df.selectExpr("*", "monotonically_increasing_id() AS row_id")
            )
        )
        neighbors_df = examples.shared(("index", k), build_index).nearest(keyed_df)
        return materialize(
            keyed_df.join(neighbors_df.hint("merge"), "row_id", "left").select(
                *df.columns, "neighbors"
            )
        )

    return examples.shared(("neighbors", k, df), find_neighbors)


def mean_neighbor_label(k: int) -> str:
    labels = f"slice(neighbors.value, 1, {k})"
    return f"aggregate({labels}, 0D, (total, label) -> total + label) / size({labels})"


def neighbor_class_probabilities(k: int, n_classes: int) -> str:
    labels = f"slice(neighbors.value, 1, {k})"
    probs = (
        f"(size({labels}) - size(array_remove({labels}, {i}D))) / size({labels})"
        for i in range(n_classes)
    )
    return f"CAST({array_of(probs)} AS array<double>)"
