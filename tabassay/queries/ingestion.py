"""Queries for CSV ingestion, table joins and column profiling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.frames import create_local_df
from tabassay.operators.merge import detect_keys, merge, merge_in_turn
from tabassay.operators.profile import compute_approx_profile, top_values
from tabassay.operators.roles import infer_roles
from tabassay.plans.ingest import ingest_layout, build_upload_report
from tabassay.plans.metadata import describe_table
from tabassay.plans.working_table import TableChoice, working_table
from tabassay.session import materialize
from tabassay.sources.csv_text import infer_schemas, parse_uploads
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table

# Column names and types of the scanner exports.
SCAN_COLUMNS = {
    "scan_no": "integer",
    "scanned_at": "timestamp",
    "station": "string",
    "weight_kg": "double",
    "damaged": "boolean",
    "remark": "string",
}
RELATED_TABLES = ("shipments", "accounts", "depots")
# Three configurations for building a run's working table from those tables.
TABLE_CHOICES = {
    "declined": TableChoice(["accounts"]),
    "named_keys": TableChoice(
        ["shipments", "accounts"], keys=["account_id"], merge_type="left"
    ),
    "named_pair": TableChoice(["accounts", "depots"], merge_type="outer"),
}


def csv_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each upload's status (loaded, not found, unsupported or malformed) and whether it is current."""
    return build_upload_report(
        read_table(spark, sf_dir, "uploads"),
        OutputFolder.for_job(spark, "csv_load_report"),
    )


def csv_ingest_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all scan exports into one typed table. A re-uploaded file replaces its earlier versions."""
    outputs = OutputFolder.for_job(spark, "csv_ingest_table")
    return ingest_layout(
        read_table(spark, sf_dir, "uploads"), "scans_", SCAN_COLUMNS, outputs
    )


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of every readable file, using all values of each column."""
    return infer_schemas(parse_uploads(read_table(spark, sf_dir, "uploads")))


def join_key_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect candidate join keys between shipments, accounts and depots, and measure how well their values match."""
    return detect_keys(
        {name: read_table(spark, sf_dir, name) for name in RELATED_TABLES}
    )


def merge_outer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join shipments and accounts, keeping unmatched rows from both sides."""
    shipments = read_table(spark, sf_dir, "shipments")
    accounts = read_table(spark, sf_dir, "accounts")
    return merge(
        shipments, accounts, on=["account_id"], how="outer", side="side"
    ).select(
        "account_id",
        "shipment_id",
        "market_x",
        "charge",
        "market_y",
        "account_name",
        "segment",
        "credit_limit",
        "side",
    )


def merge_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each shipment to its account, then to that account's depot."""
    return merge_in_turn(
        [read_table(spark, sf_dir, name) for name in RELATED_TABLES], how="left"
    ).select(
        "shipment_id",
        "account_id",
        "market",
        "charge",
        "segment",
        "opened_on",
        "depot_id",
        "depot_name",
        "docks",
        "floor_m2",
    )


def metadata_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an exact profile of every column of shipments joined with accounts."""
    outputs = OutputFolder.for_job(spark, "metadata_report")
    merged_df = merge(
        read_table(spark, sf_dir, "shipments"), read_table(spark, sf_dir, "accounts")
    )
    working_df = outputs.save_parquet("working_table", merged_df)
    return describe_table(working_df, infer_roles(working_df, "shipment_id"), outputs)


def auto_run_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build three working tables from the same inputs, save their metadata, and list columns and candidate targets."""
    inputs = {name: read_table(spark, sf_dir, name) for name in RELATED_TABLES}
    outputs = OutputFolder.for_job(spark, "auto_run_setup")

    def set_up_run(run: str) -> list[tuple]:
        df = materialize(
            working_table(inputs, TABLE_CHOICES[run], outputs.folder(run))[0]
        )
        metadata = infer_roles(
            df,
            "shipment_id" if "shipment_id" in df.columns else "account_id",
            exact_counts=True,
        )
        describe_table(df, metadata, outputs.folder(run))
        return [
            (
                run,
                c.name,
                metadata.n_rows,
                c.n_missing,
                c.n_unique,
                c.role,
                c.is_regression_candidate,
                c.is_classification_candidate,
            )
            for c in metadata.columns.values()
        ]

    rows_by_run = run_concurrently(
        spark, {run: partial(set_up_run, run) for run in TABLE_CHOICES}
    )
    return create_local_df(
        spark,
        [row for rows in rows_by_run.values() for row in rows],
        "choice string, column_name string, n_rows long, missing_count long, n_unique long, role string, "
        "regression_candidate boolean, classification_candidate boolean",
    )


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each shipment column's role and its problem type if used as a target."""
    metadata = infer_roles(
        read_table(spark, sf_dir, "shipments"), "shipment_id", exact_counts=True
    )
    return create_local_df(
        spark,
        [
            (
                c.name,
                c.role,
                c.n_unique,
                c.is_regression_candidate,
                c.is_classification_candidate,
                c.problem_type,
            )
            for c in metadata.columns.values()
        ],
        "column_name string, role string, n_unique long, regression_candidate boolean, "
        "classification_candidate boolean, problem_type string",
    )


def top_category_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent values of each categorical shipment column."""
    columns = ["market", "service", "lane", "pieces", "tariff", "is_late", "outcome"]
    return top_values(read_table(spark, sf_dir, "shipments"), columns)


def approximate_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile shipments in a single scan, with approximate distinct counts and quartiles."""
    return compute_approx_profile(read_table(spark, sf_dir, "shipments"))
