"""Cumulative sums and row numbers over groups of any size.

A window function sorts each group in a single task. These functions instead range-partition the rows, run the window
within each partition, and add the total of the preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tabassay.functions.frames import aggregate, unpivot_columns
from tabassay.functions.sql import quoted
from tabassay.session import materialize

PARTITION_ID_COLUMN = "_slice"


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows and add a partition id column that increases with the sort order.

    Range boundaries come from a sample, so the result is materialised to keep partitions stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            PARTITION_ID_COLUMN, spark_partition_id()
        )
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_expr: str,
    output_column: str,
) -> DataFrame:
    """Add the sum of `value_expr` over preceding rows with the same non-null `keys`. `order_by` must have no ties."""
    partitioned_df = assign_range_partitions(df, [*keys, *order_by])
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that span a partition boundary have an offset, so this has at most one row per partition.
    offsets_df = (
        aggregate(
            partitioned_df, [*keys, PARTITION_ID_COLUMN], _total=f"sum({value_expr})"
        )
        .select(
            *keys,
            PARTITION_ID_COLUMN,
            F.sum("_total").over(preceding_partitions).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    preceding_rows = (
        Window.partitionBy(*keys, PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.withColumn(
            "_within", expr(f"sum({value_expr})").over(preceding_rows)
        )
        .join(broadcast(offsets_df), [*keys, PARTITION_ID_COLUMN], "left")
        .selectExpr(
            *map(quoted, df.columns),
            f"coalesce(_carried, 0) + coalesce(_within, 0) AS {quoted(output_column)}",
        )
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Add each row's 0-based index among the rows with the same `keys`."""
    return with_exclusive_cumsum(df, keys, order_by, "1", output_column)


def top_values_per_column(
    df: DataFrame, columns: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` non-null values of each string column, as (column_name, value) rows.

    Values are sorted by the SQL expression `order_by` with nulls last, and ties are broken by value. Each task keeps
    only its local top values.
    """
    values_df = unpivot_columns(
        df, columns, [f"{order_by} AS _order"], value=lambda _, name: quoted(name)
    ).where("value IS NOT NULL")
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY _order NULLS LAST, value) AS place"
    return (
        values_df.selectExpr("column_name", "value", rank_expr)
        .where(f"place <= {limit}")
        .drop("place")
    )


def with_row_ids(
    df: DataFrame, output_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add unique row ids, independent of the physical layout, to a table that has no primary key.

    Rows are numbered by `order_by`, then by a content hash. Physical position only breaks ties between exact
    duplicates, which are interchangeable.
    """
    indexed_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    hashed_df = indexed_df.selectExpr(
        "*",
        f"xxhash64(to_json(struct({', '.join(map(quoted, df.columns))}))) AS _content",
    )
    numbered_df = with_row_index(
        hashed_df, [], [*map(quoted, order_by), "_content", "_place"], output_column
    )
    return materialize(numbered_df.drop("_content", "_place"))
