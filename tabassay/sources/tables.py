"""Batch and streaming readers for file-based tables."""

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabassay.functions.concurrent import try_run_concurrently, get_successful_results
from tabassay.functions.sql import quoted
from tabassay.session import materialize
from tabassay.sources.csv_text import has_quoted_line_breaks
from tabassay.sources.csv_types import typed_columns

_SURPLUS = "_surplus_field"
_PLACE = "_place_in_files"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table stored in a few small files to one partition per core, and checkpoint it for repeated scans.

    Parquet row groups and CSV files with quoted line breaks are not splittable, so every scan would otherwise run on
    one core. Tables that already have enough parallelism are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism:
        return df
    return materialize(df.repartition(parallelism))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a Parquet table as a file stream. The braces make the path a glob, which matches a file or a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{base_dir}/{{{name}.parquet}}")


def read_csv(spark: SparkSession, path: str, id_column: str | None = None) -> DataFrame:
    """Read a CSV file or a directory of files with the same columns, infer column types, and checkpoint the result.

    Short records are padded. Extra fields and unclosed quotes are errors. Files are split across tasks unless they
    contain multiline records. Row order is defined by the integer `id_column` if present, otherwise by file position.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": has_quoted_line_breaks(spark, path),
    }
    header_schema = spark.read.csv(path, **options).schema
    extended_df = spark.read.csv(
        path,
        schema=StructType(header_schema.fields[:]).add(_SURPLUS, "string"),
        **options,
    )
    order_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    if id_column in header_schema.names:
        order_expr = f"try_cast({quoted(id_column)} AS bigint)"
    raw_df = materialize(extended_df.selectExpr("*", f"{order_expr} AS {_PLACE}"))
    if not raw_df.where(f"{_SURPLUS} IS NOT NULL").isEmpty():
        raise ValueError("a record has more fields than the header")
    return materialize(
        typed_columns(raw_df, header_schema.names, _PLACE).drop(_SURPLUS, _PLACE)
    )


def read_file(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Read a table in the format given by its file extension: .csv, .parquet, .orc or .json (JSON Lines)."""
    extension = PurePosixPath(path).suffix.lower().lstrip(".")
    if extension == "csv":
        return read_csv(spark, path, id_column)
    if extension in ("parquet", "orc", "json"):
        return spark.read.format(extension).load(path)
    raise ValueError(f"unsupported file type: {path}")


def load_tables(
    spark: SparkSession, paths: Sequence[str], id_column: str | None = None
) -> dict[str, DataFrame]:
    """Read several tables concurrently. Missing, unsupported, empty and malformed files are logged and skipped.

    Each table is keyed by its file name without the extension, or by its full path if those names collide.
    """

    def load_table(path: str) -> DataFrame:
        df = read_file(spark, path, id_column)
        if not df.columns:
            raise ValueError("the file has no header")
        return df

    tables = get_successful_results(
        try_run_concurrently(spark, {path: partial(load_table, path) for path in paths})
    )
    stems = [PurePosixPath(path).stem for path in tables]
    return {
        stem if stems.count(stem) == 1 else path: tables[path]
        for stem, path in zip(stems, tables)
    }
