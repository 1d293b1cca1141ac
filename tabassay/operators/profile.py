"""Column profiling: counts, cardinality, summary statistics and most frequent values."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, DoubleType

from tabassay.functions.frames import aggregate, unpivot_columns
from tabassay.functions.sql import (
    array_of,
    as_number,
    cast_to_string,
    has_type,
    literal,
    valid_or_null,
)

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate quartiles is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 4000


def value_hash_expr(df: DataFrame, column: str) -> str:
    """Return a SQL expression that hashes non-missing values, so the same sketch works for any column type."""
    value_expr = (
        valid_or_null(df, column)
        if has_type(df, column, AtomicType)
        else cast_to_string(df, column)
    )
    return f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value, returning position, column_name, number, category and n.

    `category` is the value as a string, and is null in the row that counts missing values. `number` is set for
    numeric columns, so ordering by (number, category) sorts any column's values in their natural order.
    """

    def category_expr(_: DataFrame, column: str) -> str:
        return (
            "string(NULL)"
            if has_type(df, column, DoubleType)
            else cast_to_string(df, column)
        )

    unpivoted = unpivot_columns(df, columns, number=as_number, category=category_expr)
    counts = aggregate(
        unpivoted, ["position", "column_name", "number", "category"], n="count(*)"
    )
    return counts.withColumn("category", expr("coalesce(category, string(number))"))


def top_values(df: DataFrame, columns: Sequence[str], top_n: int = 5) -> DataFrame:
    """Return each column's most frequent values. Spark applies the limit per partition before the final shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS rank"
    )
    counts = value_counts(df, columns).where("category IS NOT NULL")
    return counts.selectExpr("column_name", rank_expr, "category", "n").where(
        f"rank <= {top_n}"
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode as a string, omitting columns with no values. Ties resolve to the smallest value."""
    if not columns:
        return {}
    counts = value_counts(df, columns).where("category IS NOT NULL")
    return dict(
        aggregate(
            counts, ["column_name"], mode="min(struct(-n, number, category)).category"
        ).collect()
    )


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: data type, missing and distinct counts and, if numeric, mean, std, min and max."""
    stats = _aggregate_column_stats(
        df,
        lambda column, numeric_expr: f"""
        {literal(df.schema[column].dataType.simpleString())} AS data_type, count(*) AS n_rows,
        avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS std""",
    )
    distinct_counts = aggregate(
        value_counts(df, df.columns), ["column_name"], unique_count="count(category)"
    )
    return (
        stats.join(broadcast(distinct_counts), "column_name", "left")
        .fillna(0, ["unique_count"])
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows",
            "missing_count",
            "100 * missing_count / greatest(n_rows, 1) AS missing_pct",
            "unique_count",
            "100 * unique_count / greatest(n_rows, 1) AS unique_pct",
            "mean",
            "std",
            "min_value",
            "max_value",
        )
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan, shuffling only sketches. Distinct counts and quartiles are approximate."""
    stats = _aggregate_column_stats(
        df,
        lambda column, numeric_expr: f"""
        hll_sketch_estimate(hll_sketch_agg({value_hash_expr(df, column)}, {SKETCH_BITS})) AS approx_unique,
        percentile_approx({numeric_expr}, array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY}) AS quartiles""",
    )
    return stats.selectExpr(
        "column_name",
        "n",
        "missing_count",
        "least(approx_unique, n) AS approx_unique",
        "min_value",
        "quartiles[0] AS approx_q25",
        "quartiles[1] AS approx_q50",
        "quartiles[2] AS approx_q75",
        "max_value",
    )


def _aggregate_column_stats(
    df: DataFrame, extra_aggs: Callable[[str, str], str]
) -> DataFrame:
    """Return one row per column with counts, min, max and `extra_aggs(column, numeric_expr)`, in a single scan."""
    struct_exprs = []
    for column in df.columns:
        value_expr = valid_or_null(df, column)
        numeric_expr = as_number(df, column)
        struct_exprs.append(
            f"""struct(
            {literal(column)} AS column_name, count({value_expr}) AS n, count(*) - count({value_expr}) AS missing_count,
            min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, {extra_aggs(column, numeric_expr)})"""
        )
    return df.selectExpr(f"{array_of(struct_exprs)} AS columns").selectExpr(
        "inline(columns)"
    )
