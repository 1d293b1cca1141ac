"""Anomaly detection queries on engine checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabassay.anomalies.boundary import boundary_distances
from tabassay.anomalies.envelope import robust_distances
from tabassay.anomalies.isolation import isolation_scores
from tabassay.anomalies.local_density import NEIGHBOR_COUNTS, local_outlier_factors
from tabassay.anomalies.rules import flag_extremes
from tabassay.functions.frames import create_local_df
from tabassay.models.generative import SingularCovarianceError
from tabassay.plans.anomalies import find_anomalies
from tabassay.queries.inputs import ENGINE_MEASURES, load_engine_points
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table

log = logging.getLogger(__name__)


def anomaly_consensus_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the votes of twelve anomaly detectors for each check, and save their flags and a detector comparison."""
    outputs = OutputFolder.for_job(spark, "anomaly_consensus_report")
    return find_anomalies(
        read_table(spark, sf_dir, "engine_checks"), "check_id", ENGINE_MEASURES, outputs
    )


def statistical_anomaly_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag checks that are outliers in any measure, using IQR, z-score and median-based rules."""
    return flag_extremes(
        read_table(spark, sf_dir, "engine_checks"), "check_id", ENGINE_MEASURES
    )


def isolation_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each check with an isolation forest and flag the top 1%, 5% and 10%."""
    return isolation_scores(load_engine_points(spark, sf_dir)).withColumnRenamed(
        "row_id", "check_id"
    )


def local_outlier_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each check's local outlier factor (LOF) for 10, 20 and 30 neighbors."""
    stack_args = ", ".join(
        f"{k}, k_distance_{k}, factor_{k}, lof_{k}" for k in NEIGHBOR_COUNTS
    )
    return local_outlier_factors(load_engine_points(spark, sf_dir)).selectExpr(
        "row_id AS check_id",
        f"stack({len(NEIGHBOR_COUNTS)}, {stack_args}) AS (k, k_distance, lof, is_anomaly)",
    )


def elliptic_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check's robust distance from the most concentrated half, or no rows if its covariance is singular."""
    try:
        return robust_distances(load_engine_points(spark, sf_dir)).withColumnRenamed(
            "row_id", "check_id"
        )
    except SingularCovarianceError as exc:
        log.warning("no envelope: %s", exc)
        return create_local_df(
            spark,
            [],
            "check_id long, in_support boolean, distance double, is_anomaly boolean",
        )


def one_class_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each check's distance beyond a one-class SVM decision boundary that encloses 95% of checks."""
    with load_engine_points(spark, sf_dir) as points:
        return boundary_distances(points).withColumnRenamed("row_id", "check_id")
