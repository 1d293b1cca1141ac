"""Skew-resistant equi-joins that spread hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    greatest,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tabassay.functions.frames import aggregate
from tabassay.functions.sql import all_of, has_type, quoted, sum_of
from tabassay.session import materialize

# A hot key gets one salt per core once each salt has the minimum row count, and more if each would exceed the maximum.
LEAST_ROWS_PER_SALT = 2_000
MOST_ROWS_PER_SALT = 1_000_000
MAX_SALTS = 100_000
# Only the most frequent keys are salted. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, salting both sides to spread each hot key over a grid of tasks.

    Adaptive query execution cannot split skewed partitions in a full outer join or a join that follows an aggregation,
    so hot keys are detected and salted here. The two sides must not share any column names other than the join keys.
    """
    output_exprs = [
        (
            f"coalesce(_left_{keys.index(name)}, _right_{keys.index(name)}) AS {quoted(name)}"
            if name in keys
            else quoted(name)
        )
        for name in [
            *left.columns,
            *(name for name in right.columns if name not in keys),
        ]
    ]
    hot_keys_df = _find_hot_keys(left, right, keys)
    left, right = _rename_keys(left, keys, "_left"), _rename_keys(right, keys, "_right")
    join_condition = _null_safe_join_condition("_left", "_right", len(keys))
    if hot_keys_df.isEmpty():
        return left.join(right, expr(join_condition), how).selectExpr(*output_exprs)

    joined_df = _add_salt(left, hot_keys_df, "_left", "_right", len(keys)).join(
        _add_salt(right, hot_keys_df, "_right", "_left", len(keys)),
        expr(
            f"{join_condition} AND _left_salt = _right_visit AND _left_visit = _right_salt"
        ),
        how,
    )
    # Drop spurious outer-join rows: replicas with no match in their salt bucket whose key exists on the other side.
    is_valid = "(_left_salt IS NOT NULL AND _right_salt IS NOT NULL) OR NOT coalesce(_left_matches, _right_matches)"
    return joined_df.where(is_valid).selectExpr(*output_exprs)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with non-null keys. Broadcast the table if it is small, else use a salted join."""
    lookup_df = materialize(lookup_df)
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size: eight bytes per cell, plus the length of strings and nested values."""
    size_exprs = [str(8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0L)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(f"coalesce(8L * array_size({quoted(field.name)}), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0L)"
            )
    return df.selectExpr(f"sum({sum_of(size_exprs)})").first()[0] or 0


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = [f"_hot_{i}" for i in range(len(keys))]
    key_exprs = [f"{quoted(key)} AS {alias}" for key, alias in zip(keys, aliases)]
    keys_df = left.selectExpr(*key_exprs, "true AS is_left").union(
        right.selectExpr(*key_exprs, "false")
    )
    counts_df = aggregate(
        keys_df,
        aliases,
        _left_rows="count_if(is_left)",
        _right_rows="count_if(NOT is_left)",
    )
    max_count = greatest("_left_rows", "_right_rows")
    return materialize(
        counts_df.where(max_count > LEAST_ROWS_PER_SALT)
        .orderBy(max_count.desc())
        .limit(MAX_HOT_KEYS)
    )


def _add_salt(
    side: DataFrame, hot_keys_df: DataFrame, own: str, other: str, n_keys: int
) -> DataFrame:
    """Assign each row a salt for its own side, and replicate the row once per salt of the other side.

    The salt is a hash of the input partition id and the first atomic non-key column, which spreads out even exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    n_cores = side.sparkSession.sparkContext.defaultParallelism

    def salt_count_expr(prefix: str) -> str:
        row_count = f"greatest({prefix}_rows, 1)"
        core_capped_salts = (
            f"least(ceil({row_count} / {LEAST_ROWS_PER_SALT}), {n_cores})"
        )
        return f"int(least(greatest({core_capped_salts}, ceil({row_count} / {MOST_ROWS_PER_SALT})), {MAX_SALTS}))"

    non_key_columns = [
        quoted(name)
        for name in side.columns
        if has_type(side, name, AtomicType) and not name.startswith(own)
    ]
    hashed_df = side.withColumn(
        "_scatter", xxhash64(spark_partition_id(), *non_key_columns[:1])
    )
    return hashed_df.join(
        broadcast(hot_keys_df),
        expr(_null_safe_join_condition(own, "_hot", n_keys)),
        "left",
    ).selectExpr(
        *map(quoted, side.columns),
        f"int(pmod(_scatter, {salt_count_expr(own)})) AS {own}_salt",
        f"explode(sequence(0, {salt_count_expr(other)} - 1)) AS {own}_visit",
        f"coalesce({other}_rows > 0, false) AS {own}_matches",
    )


def _rename_keys(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({key: f"{prefix}_{i}" for i, key in enumerate(keys)})


def _null_safe_join_condition(first: str, second: str, n_keys: int) -> str:
    return all_of(f"{first}_{i} <=> {second}_{i}" for i in range(n_keys))
