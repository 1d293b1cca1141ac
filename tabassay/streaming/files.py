"""Streaming upsert of CSV files into a typed table, where a re-uploaded file replaces its earlier version."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tabassay.functions.frames import union_by_name
from tabassay.session import materialize
from tabassay.sources.csv_text import (
    named_like,
    newest_uploads,
    parse_uploads,
    skipped_files,
    typed_records,
)
from tabassay.sources.outputs import OutputFolder
from tabassay.streaming.sinks import ChangeLog, RunningJob, start


def start_file_upsert_stream(
    uploads: DataFrame,
    file_prefix: str,
    schema: Mapping[str, str],
    outputs: OutputFolder,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Upsert the latest readable version of each file matching `file_prefix`, regardless of arrival order.

    Each version also gets a marker row with `record_no` 0, so that even an empty version supersedes older ones.
    """

    def to_changelog_rows(parsed_df: DataFrame) -> DataFrame:
        markers_df = parsed_df.where("status = 'loaded'").selectExpr(
            "upload_id", "file_name", "0 AS record_no"
        )
        return union_by_name([typed_records(parsed_df, schema), markers_df])

    def filter_latest_versions(df: DataFrame) -> DataFrame:
        return df.join(
            newest_uploads(df.where("record_no = 0")), "upload_id", "left_semi"
        )

    changelog = ChangeLog(
        outputs,
        to_changelog_rows(parse_uploads(uploads)).schema,
        filter_latest_versions,
    )
    skipped_outputs = outputs.folder("skipped_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_uploads(batch_df))
        if not skipped_outputs.is_saved(str(batch_id)):
            skipped_outputs.save_csv(**{str(batch_id): skipped_files(parsed_df)})
        changelog.append(to_changelog_rows(parsed_df), batch_id)

    query = start(
        named_like(uploads, file_prefix).writeStream.foreachBatch(process_batch),
        outputs,
        trigger_interval,
    )
    return RunningJob(query, lambda: changelog.read().where("record_no > 0"))
