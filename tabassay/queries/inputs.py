"""Column lists for the carrier's tables, and dataset and prediction helpers shared by several queries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.frames import union_by_name
from tabassay.models.catalog import fit
from tabassay.models.examples import (
    Dataset,
    Examples,
    Learner,
    Model,
    make_dataset,
    make_unlabeled_examples,
)
from tabassay.operators.splits import split_by_hash
from tabassay.sources.tables import read_table

SHIPMENT_FEATURES = [
    "weight_kg",
    "volume_l",
    "distance_km",
    "declared_value",
    "hub_hours",
    "temp_c",
]
SHIPMENT_MEASURES = [*SHIPMENT_FEATURES, "discount_pct"]
BATTERY_FEATURES = [f"x{i:02}" for i in range(1, 33)]
ENGINE_MEASURES = ["rpm", "oil_c", "vibration", "voltage", "pressure"]
HAS_LATE_LABEL = "is_late IN (0, 1)"


def load_charge_dataset(spark: SparkSession, sf_dir: str) -> Dataset:
    """Load standardized shipment features with `charge` as the regression target."""
    return make_dataset(
        _split_shipments(spark, sf_dir), "shipment_id", SHIPMENT_FEATURES, "charge"
    )


def load_outcome_dataset(spark: SparkSession, sf_dir: str) -> Dataset:
    """Load standardized shipment features with `outcome` as the multiclass target."""
    return make_dataset(
        _split_shipments(spark, sf_dir),
        "shipment_id",
        SHIPMENT_FEATURES,
        "outcome",
        classify=True,
    )


def load_lateness_dataset(spark: SparkSession, sf_dir: str) -> Dataset:
    """Load standardized shipment features with `is_late` as the binary target."""
    labeled_df = _split_shipments(spark, sf_dir).where(HAS_LATE_LABEL)
    return make_dataset(
        labeled_df, "shipment_id", SHIPMENT_FEATURES, "is_late", classify=True
    )


def load_capacity_dataset(spark: SparkSession, sf_dir: str) -> Dataset:
    """Load standardized battery test features with `capacity` as the regression target."""
    battery_df = split_by_hash(read_table(spark, sf_dir, "battery_tests"), "test_id")
    return make_dataset(battery_df, "test_id", BATTERY_FEATURES, "capacity")


def load_engine_points(spark: SparkSession, sf_dir: str) -> Examples:
    """Load engine checks with no missing measures as standardized, unlabeled examples."""
    return make_unlabeled_examples(
        read_table(spark, sf_dir, "engine_checks"), "check_id", ENGINE_MEASURES
    )


def fit_models(dataset: Dataset, learners: Mapping[str, Learner]) -> dict[str, Model]:
    with dataset.train as train:
        return run_concurrently(
            train.spark,
            {name: partial(fit, learner, train) for name, learner in learners.items()},
        )


def predict_long_format(dataset: Dataset, learners: Mapping[str, Learner]) -> DataFrame:
    """Return one prediction per test row and `model`. The result is empty if the training set is empty."""
    test_df = dataset.test if dataset.train.size else dataset.test.limit(0)
    models = fit_models(dataset, learners)
    return union_by_name(
        model(test_df).selectExpr("*", f"'{name}' AS model")
        for name, model in models.items()
    )


def predict_wide_format(
    dataset: Dataset, learners: Mapping[str, Learner], value_expr: str = "prediction"
) -> DataFrame:
    """Return the test rows with one added column per model, holding `value_expr` evaluated on that model's output."""
    df = dataset.test
    for name, model in fit_models(dataset, learners).items():
        df = model(df).selectExpr(*df.columns, f"{value_expr} AS {name}")
    return df


def _split_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_by_hash(read_table(spark, sf_dir, "shipments"), "shipment_id")
