"""Exploratory data analysis queries: distributions, correlations, target analysis and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.frames import create_local_df
from tabassay.functions.statistics import QUARTILES, summarize
from tabassay.models import selection
from tabassay.models.examples import Examples, make_examples
from tabassay.operators.correlation import correlations
from tabassay.operators.distributions import (
    box_plots,
    histogram,
    pair_class_shares,
    pair_grid,
)
from tabassay.operators.roles import infer_roles
from tabassay.operators.targets import (
    class_balance,
    class_shares,
    group_columns,
    target_per_category,
)
from tabassay.plans.exploration import explore
from tabassay.plans.features import analyze_features
from tabassay.queries.inputs import BATTERY_FEATURES
from tabassay.session import materialize
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table


def eda_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for shipments, and save distributions, correlations and an analysis of `charge`."""
    shipments = read_table(spark, sf_dir, "shipments")
    return explore(
        shipments,
        infer_roles(shipments, "shipment_id"),
        OutputFolder.for_job(spark, "eda_report"),
        "charge",
    )


def target_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count shipments per class of `is_late` and of `outcome`."""
    return class_balance(read_table(spark, sf_dir, "shipments"), ["is_late", "outcome"])


def target_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize `charge` for each value of the low-cardinality shipment columns."""
    shipments = read_table(spark, sf_dir, "shipments")
    return target_per_category(
        shipments,
        group_columns(infer_roles(shipments, "shipment_id"), "charge"),
        "charge",
    )


def class_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the class proportions of `outcome` for each value of the low-cardinality shipment columns."""
    shipments = read_table(spark, sf_dir, "shipments")
    return class_shares(
        shipments,
        group_columns(infer_roles(shipments, "shipment_id"), "outcome"),
        "outcome",
    )


def histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each shipment column of type double."""
    shipments = read_table(spark, sf_dir, "shipments")
    return histogram(
        shipments,
        summarize(
            shipments, [name for name, dtype in shipments.dtypes if dtype == "double"]
        ),
    )


def correlation_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of battery measurements, flagging the ten strongest of each sign."""
    return correlations(
        read_table(spark, sf_dir, "battery_tests"), [*BATTERY_FEATURES, "capacity"]
    )


def box_plot_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each battery measurement."""
    battery_tests = read_table(spark, sf_dir, "battery_tests")
    return box_plots(
        battery_tests,
        summarize(battery_tests, [*BATTERY_FEATURES, "capacity"], QUARTILES),
    )


def feature_pair_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean capacity over 2D bins of high-variance feature pairs, as an alternative to scatter plots."""
    battery_tests = read_table(spark, sf_dir, "battery_tests")
    return pair_grid(
        battery_tests, summarize(battery_tests, BATTERY_FEATURES), "capacity"
    )


def pair_grid_class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return grade proportions per `feature_pair_grid` bin, in place of scatter plots colored by class."""
    battery_tests = read_table(spark, sf_dir, "battery_tests")
    proportions = materialize(
        pair_class_shares(
            battery_tests, summarize(battery_tests, BATTERY_FEATURES), "grade"
        )
    )
    OutputFolder.for_job(spark, "pair_grid_class_shares").save_csv(
        pair_grid=proportions
    )
    return proportions


def feature_analysis_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate battery features as predictors of capacity, using four importance scores and three selectors' votes."""
    examples = make_examples(
        read_table(spark, sf_dir, "battery_tests"),
        "test_id",
        BATTERY_FEATURES,
        "capacity",
    )
    return analyze_features(
        examples, OutputFolder.for_job(spark, "feature_analysis_report")
    )


def anova_feature_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select battery features by ANOVA F-statistic against `grade`, and by variance threshold."""
    with _load_battery_grade_examples(spark, sf_dir) as examples:
        f_scores = selection.f_scores(examples)
        variances = selection.variances(examples)
    rows = zip(
        examples.names, f_scores, variances, selection.ranks(examples.names, f_scores)
    )
    return create_local_df(
        spark, rows, "feature string, f_score double, variance double, rank int"
    ).selectExpr(
        "feature",
        "f_score",
        f"IF({examples.size} > 0, variance, NULL) AS variance",
        "rank",
        f"rank <= {selection.selection_size(len(f_scores))} AS by_f_score",
        f"variance > {selection.MIN_VARIANCE} AS by_variance",
    )


def mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each battery feature's mutual information with `grade`, which also captures nonlinear dependence."""
    mi_scores, n_bins = selection.mutual_informations(
        _load_battery_grade_examples(spark, sf_dir)
    )
    return create_local_df(
        spark,
        zip(BATTERY_FEATURES, n_bins, mi_scores),
        "feature string, n_bins int, mutual_info double",
    )


def forest_feature_elimination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select half of the battery features by recursive feature elimination with a random forest predicting `grade`."""
    with _load_battery_grade_examples(spark, sf_dir) as examples:
        importances, elimination_rounds = selection.eliminate_features(examples)
    rows = zip(BATTERY_FEATURES, importances, elimination_rounds)
    df = create_local_df(
        spark, rows, "feature string, first_importance double, dropped_in int"
    )
    return df.selectExpr("*", "dropped_in IS NULL AS selected")


def _load_battery_grade_examples(spark: SparkSession, sf_dir: str) -> Examples:
    return make_examples(
        read_table(spark, sf_dir, "battery_tests"),
        "test_id",
        BATTERY_FEATURES,
        "grade",
        classify=True,
    )
