"""Clustering queries on engine checks, and nearest neighbor search on battery tests."""

from pyspark.sql import DataFrame, SparkSession

from tabassay.clustering.agglomerative import merged_labels
from tabassay.clustering.density import dbscan, stable_clusters
from tabassay.clustering.hierarchy import fit_hierarchy
from tabassay.clustering.kmeans import Centers, assign, fit_kmeans, fit_mini_batch
from tabassay.clustering.mean_shift import find_peaks
from tabassay.clustering.mixture import fit_mixtures
from tabassay.clustering.projection import with_projection
from tabassay.clustering.quality import judge_column
from tabassay.clustering.spectral import spectral_labels
from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.frames import create_local_df, union_by_name
from tabassay.models.examples import make_unlabeled_examples
from tabassay.neighbors.approximate import find_approximate_neighbors
from tabassay.plans.clustering import benchmark_clusterings, search_count
from tabassay.queries.inputs import (
    BATTERY_FEATURES,
    ENGINE_MEASURES,
    load_engine_points,
)
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table

N_CLUSTERS = 5
DBSCAN_RADIUS = 0.5


def clustering_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank partitional, density-based, mixture and hierarchical clusterings of the checks by silhouette score."""
    outputs = OutputFolder.for_job(spark, "clustering_benchmark")
    return benchmark_clusterings(load_engine_points(spark, sf_dir), outputs).drop(
        "train_time_sec"
    )


def optimal_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute k-means inertia and silhouette score for k from 2 to 15, and flag the best k."""
    with load_engine_points(spark, sf_dir) as points:
        return search_count(points).table


def kmeans_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check's cluster and distance to its centroid, for both standard and mini-batch k-means."""
    with load_engine_points(spark, sf_dir) as points:
        if not points.size:
            return create_local_df(
                spark,
                [],
                "check_id long, model string, cluster_no int, distance double",
            )
        assignments = run_concurrently(
            spark,
            {
                "kmeans": lambda: assign(
                    points, fit_kmeans(points, [N_CLUSTERS])[N_CLUSTERS]
                ),
                "minibatch_kmeans": lambda: assign(
                    points, fit_mini_batch(points, N_CLUSTERS)
                ),
            },
        )
    return union_by_name(
        df.selectExpr(
            "row_id AS check_id", f"'{model}' AS model", "cluster_no", "distance"
        )
        for model, df in assignments.items()
    )


def dbscan_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the checks with DBSCAN, labeling each as core, border or noise."""
    return dbscan(load_engine_points(spark, sf_dir), [DBSCAN_RADIUS]).selectExpr(
        "row_id AS check_id", "kind", "cluster_id"
    )


def variable_density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of at least ten checks, adapting the radius to each one's density. Noise has a null cluster_id."""
    return stable_clusters(load_engine_points(spark, sf_dir)).withColumnRenamed(
        "row_id", "check_id"
    )


def gaussian_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check's membership probabilities and log density under a five-component Gaussian mixture."""
    with load_engine_points(spark, sf_dir) as points:
        if not points.size:
            return create_local_df(
                spark,
                [],
                "check_id long, cluster_no int, memberships array<double>, log_density double",
            )
        mixture = fit_mixtures(points, fit_kmeans(points, [N_CLUSTERS]))[N_CLUSTERS]
    return mixture.describe(points.frame).withColumnRenamed("row_id", "check_id")


def spectral_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the checks to five clusters by spectral clustering of their 10-nearest-neighbor graph."""
    with load_engine_points(spark, sf_dir) as points:
        return spectral_labels(points, N_CLUSTERS).withColumnRenamed(
            "row_id", "check_id"
        )


def hierarchical_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check's cluster at every level of a divisive hierarchy, from 2 to 8 clusters."""
    with load_engine_points(spark, sf_dir) as points:
        return (
            fit_hierarchy(points)
            .describe(points.frame)
            .withColumnRenamed("row_id", "check_id")
        )


def agglomerative_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the checks to five clusters by agglomerative clustering with Ward, complete and average linkage."""
    with load_engine_points(spark, sf_dir) as points:
        return merged_labels(points, N_CLUSTERS).withColumnRenamed("row_id", "check_id")


def mean_shift_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the checks with mean shift, returning each check's cluster and distance to its density peak."""
    with load_engine_points(spark, sf_dir) as points:
        if not points.size:
            return create_local_df(
                spark, [], "check_id long, cluster_no int, distance double"
            )
        return assign(points, Centers(find_peaks(points))).withColumnRenamed(
            "row_id", "check_id"
        )


def cluster_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute clustering quality metrics for the checks, using van type as the cluster label."""
    return judge_column(
        read_table(spark, sf_dir, "engine_checks"),
        "check_id",
        ENGINE_MEASURES,
        "van_type",
    )


def pca_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each check onto the first two principal components."""
    with load_engine_points(spark, sf_dir) as points:
        return with_projection(points.frame, points).selectExpr(
            "row_id AS check_id", "pc1", "pc2", "ratio_1", "ratio_2"
        )


def nearest_neighbors_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbors of each battery test."""
    points = make_unlabeled_examples(
        read_table(spark, sf_dir, "battery_tests"), "test_id", BATTERY_FEATURES
    )
    return find_approximate_neighbors(points.frame, points.size).withColumnRenamed(
        "row_id", "test_id"
    )
