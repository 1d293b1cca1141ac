"""Batch ingestion of uploaded CSV files: a per-file status report, and one typed table per file layout."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabassay.operators.dates import unpivot_date_parts, select_date_parts
from tabassay.operators.roles import infer_roles
from tabassay.session import materialize
from tabassay.sources.csv_text import (
    named_like,
    newest_uploads,
    parse_uploads,
    skipped_files,
    typed_records,
)
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_file

log = logging.getLogger(__name__)


def build_upload_report(uploads: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Report each upload's status, row and column counts, and whether it is the latest loaded version of its file."""
    upload_stats = materialize(
        parse_uploads(uploads).selectExpr(
            "upload_id",
            "file_name",
            "status",
            "reason",
            "bigint(array_size(records)) AS n_rows",
            "array_size(header) AS n_columns",
        )
    )
    _log_skipped_files(upload_stats, outputs)
    latest_uploads = newest_uploads(upload_stats.where("status = 'loaded'")).selectExpr(
        "*", "true AS is_current"
    )
    return (
        upload_stats.drop("reason")
        .join(latest_uploads, "upload_id", "left")
        .fillna(False, ["is_current"])
    )


def ingest_layout(
    uploads: DataFrame, layout: str, schema: Mapping[str, str], outputs: OutputFolder
) -> DataFrame:
    """Save and return the typed records of the latest readable version of each file whose name matches `layout`."""
    parsed = materialize(parse_uploads(named_like(uploads, layout)))
    _log_skipped_files(parsed, outputs)
    latest_uploads = parsed.join(
        newest_uploads(parsed.where("status = 'loaded'")), "upload_id", "left_semi"
    )
    return outputs.save_parquet(
        "typed_table", typed_records(latest_uploads, schema).drop("file_name")
    )


def load_date_features(
    spark: SparkSession, path: str, id_column: str, outputs: OutputFolder
) -> DataFrame:
    """Load a file, infer its datetime columns from their values, and return their date parts in long format."""
    df = read_file(spark, path, id_column)
    metadata = infer_roles(df, id_column)
    date_parts = {
        name: select_date_parts(metadata.columns[name].has_hours)
        for name in metadata.with_role("datetime")
    }
    outputs.save_report("date_parts", date_parts)
    return unpivot_date_parts(df, id_column, date_parts)


def _log_skipped_files(parsed: DataFrame, outputs: OutputFolder) -> None:
    """Save the skipped files and their reasons as CSV. Log only counts per reason, since there may be millions."""
    skipped = skipped_files(parsed)
    outputs.save_csv(skipped_files=skipped)
    for reason, count in skipped.groupBy("reason").count().collect():
        log.warning(
            "skipped %d file(s): %s; see %s",
            count,
            reason,
            outputs.current("skipped_files"),
        )
