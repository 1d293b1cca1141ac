"""Helpers for reshaping DataFrames and moving small results between the driver and Spark."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabassay.functions.sql import array_of, quoted, string_array_literal


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_exprs: Sequence[str] = (),
    **fields: Callable[[DataFrame, str], str],
) -> DataFrame:
    """Unpivot to one row per input row and column, so that a single aggregation covers a table of any width.

    The result contains `id_exprs`, the column's `position` in `columns`, its `column_name`, and one column per
    field. Each field maps the DataFrame and a column name to a SQL expression of the same type for all columns.
    """
    array_exprs = (
        f"{array_of(field(df, name) for name in columns)} AS {alias}"
        for alias, field in fields.items()
    )
    arrays_df = df.selectExpr(*id_exprs, *array_exprs)
    return arrays_df.selectExpr(
        "*", f"posexplode({string_array_literal(columns)}) AS (position, column_name)"
    ).selectExpr(
        *map(quoted, arrays_df.columns[: len(id_exprs)]),
        "position",
        "column_name",
        *(f"{alias}[position] AS {alias}" for alias in fields),
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute named aggregates from SQL expressions."""
    grouped = df.groupBy(*map(quoted, keys))
    return grouped.agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregates.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_rank(
    summary_df: DataFrame, order_by: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` column to a summary that has one row per model or feature in each group."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    return summary_df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS rank"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted constants or report rows. Arrow makes it a local relation, so no job runs."""
    columns = [pa.array(column) for column in zip(*rows)]
    struct_type = StructType.fromDDL(schema)
    if not columns:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ValueError instead of truncating if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def collect_as_dicts(summary_df: DataFrame) -> list[dict]:
    """Collect a per-model or per-column summary as a list of dicts for a JSON report."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the number of tasks to use for compute-heavy work.

    All cores are used once each gets `min_rows_per_task` rows, and no task gets more than `max_rows_per_task`.
    Adaptive query execution sizes tasks by bytes, which would put small but expensive inputs on a single core.
    """
    busy_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows_per_task)
    )
    return max(1, busy_cores, math.ceil(n_rows / max_rows_per_task))
