"""Streaming queries over the carrier's tables. Each processes all available input and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from tabassay.forecasting.series import usable_readings
from tabassay.operators.splits import split_by_hash
from tabassay.queries.inputs import ENGINE_MEASURES, SHIPMENT_FEATURES
from tabassay.sources.csv_text import UPLOAD_SCHEMA
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table, stream_table
from tabassay.streaming.alerts import start_alert_stream
from tabassay.streaming.daily_means import start_daily_means_stream
from tabassay.streaming.files import start_file_upsert_stream
from tabassay.streaming.scoring import start_scoring_stream

# Column names and types of the fuel exports.
FUEL_COLUMNS = {
    "van": "string",
    "filled_on": "date",
    "station": "string",
    "litres": "double",
    "odometer": "integer",
}
# Engine checks before this date form the baseline profile for anomaly detection.
PROFILE_END_DATE = "2024-01-01"


def stream_csv_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert fuel exports and return the current records. A re-uploaded file replaces its earlier version."""
    uploads = stream_table(spark, sf_dir, "uploads", UPLOAD_SCHEMA)
    job = start_file_upsert_stream(
        uploads, "fuel_", FUEL_COLUMNS, OutputFolder.for_job(spark, "stream_csv_upsert")
    )
    return job.result().select("file_name", "record_no", "upload_id", *FUEL_COLUMNS)


def stream_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each meter's daily mean, including all late-arriving readings."""
    stream_df = stream_table(
        spark,
        sf_dir,
        "meter_readings",
        "meter_id long, read_at timestamp_ntz, kwh double",
    )
    readings = usable_readings(stream_df, "meter_id", "read_at", "kwh")
    job = start_daily_means_stream(
        readings, OutputFolder.for_job(spark, "stream_resample")
    )
    return job.result().toDF("meter_id", "read_on", "n_readings", "mean_kwh")


def stream_clean_and_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each incoming shipment's charge, using preprocessing and a model fitted once on the training set."""
    train_df = split_by_hash(
        read_table(spark, sf_dir, "shipments"), "shipment_id"
    ).where("NOT is_test")
    stream_df = split_by_hash(
        stream_table(
            spark,
            sf_dir,
            "shipments",
            _build_schema_ddl("shipment_id", SHIPMENT_FEATURES),
        ),
        "shipment_id",
    )
    outputs = OutputFolder.for_job(spark, "stream_clean_and_score")
    job = start_scoring_stream(
        train_df, stream_df, SHIPMENT_FEATURES, "charge", outputs
    )
    return job.result().select(
        "shipment_id", "is_test", "n_filled", "n_clipped", "prediction"
    )


def stream_anomaly_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for incoming engine checks that are outliers relative to the historical baseline."""
    history_df = read_table(spark, sf_dir, "engine_checks").where(
        f"checked_at < TIMESTAMP_NTZ '{PROFILE_END_DATE}'"
    )
    stream_df = stream_table(
        spark, sf_dir, "engine_checks", _build_schema_ddl("check_id", ENGINE_MEASURES)
    )
    outputs = OutputFolder.for_job(spark, "stream_anomaly_flags")
    return start_alert_stream(
        history_df, stream_df, "check_id", ENGINE_MEASURES, outputs
    ).result()


def _build_schema_ddl(id_column: str, measures: list[str]) -> str:
    return ", ".join([f"{id_column} long", *(f"{name} double" for name in measures)])
