"""Versioned storage for job output tables and reports."""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.frames import create_local_df
from tabassay.session import get_app_checkpoint_dir
from tabassay.sources.folders import locate

OUTPUT_DIR_KEY = "spark.tabassay.outputDir"
# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_VERSION_PATTERN = re.compile(r"v([1-9][0-9]*)")
# A version is only committed once it has a _SUCCESS marker, so enable the marker even if the cluster disables it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named outputs, each versioned in subdirectories v1, v2 and so on.

    Saving an output again adds a version, which supersedes the earlier ones once the write is committed.
    Nothing is deleted, so the last committed version stays current if a job fails mid-write.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str) -> "OutputFolder":
        """Return the job's directory under `spark.tabassay.outputDir`, where reruns add versions and streams resume.

        If unset, each call gets a new directory under the checkpoint directory, which all executors can access.
        """
        parent = (
            spark.conf.get(OUTPUT_DIR_KEY, None)
            or f"{get_app_checkpoint_dir(spark)}/outputs-{uuid.uuid4().hex}"
        )
        return cls(spark, f"{parent}/{job_name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        fs, path = locate(self.spark, self.path(name))
        return fs.exists(path)

    def is_saved(self, name: str) -> bool:
        return self._current_version(name) is not None

    def subfolders(self) -> list[str]:
        fs, root = locate(self.spark, self.root)
        entries = fs.listStatus(root) if fs.exists(root) else ()
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def current(self, name: str) -> str:
        """Return the path of an output's latest committed version."""
        if (version := self._current_version(name)) is None:
            raise FileNotFoundError(f"{self.path(name)} has no finished version")
        return self.path(f"{name}/v{version}")

    def stored_bytes(self, name: str) -> int:
        fs, path = locate(self.spark, self.current(name))
        return fs.getContentSummary(path).getLength()

    def save_csv(self, **tables: DataFrame) -> None:
        """Save each table as CSV with a header, using its keyword as the output name."""

        def save_table(name: str) -> None:
            self._save(
                name,
                tables[name].coalesce(1) if tables[name].isLocal() else tables[name],
                "csv",
                **CSV_OPTIONS,
            )

        run_concurrently(
            self.spark, {name: partial(save_table, name) for name in tables}
        )

    def save_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as Parquet and return a DataFrame that reads the saved files."""
        return self.spark.read.schema(df.schema).parquet(
            self._save(name, df, "parquet")
        )

    def save_json_lines(self, name: str, df: DataFrame) -> None:
        self._save(name, df, "json", ignoreNullFields=False)

    def save_report(self, name: str, report: dict) -> None:
        """Save a report as one JSON document, writing through Spark so that any supported file system works."""
        report_df = create_local_df(
            self.spark, [(json.dumps(report, indent=2, default=str),)], "value string"
        )
        self._save(name, report_df, "text")

    def load_report(self, name: str) -> dict:
        return json.loads(
            self.spark.read.text(self.current(name), wholetext=True).first().value
        )

    def keep_report(self, name: str, build_report: Callable[[], dict]) -> dict:
        """Load a report, building and saving it first if it has no committed version."""
        if not self.is_saved(name):
            self.save_report(name, build_report())
        return self.load_report(name)

    def _save(self, name: str, df: DataFrame, file_format: str, **options) -> str:
        path = self.path(f"{name}/v{max(self._versions(name), default=0) + 1}")
        df.write.options(**_SUCCESS_MARKER_OPTIONS, **options).save(path, file_format)
        return path

    def _current_version(self, name: str) -> int | None:
        return next(
            (
                version
                for version in self._versions(name)
                if self.exists(f"{name}/v{version}/_SUCCESS")
            ),
            None,
        )

    def _versions(self, name: str) -> list[int]:
        """List all version numbers, including uncommitted ones, newest first."""
        matches = map(_VERSION_PATTERN.fullmatch, self.folder(name).subfolders())
        return sorted((int(match[1]) for match in matches if match), reverse=True)
