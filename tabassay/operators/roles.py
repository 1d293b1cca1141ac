"""Column role inference: numeric, categorical, datetime, boolean or free text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabassay.functions.concurrent import run_concurrently
from tabassay.functions.frames import aggregate
from tabassay.functions.ordered import top_values_per_column
from tabassay.functions.sql import as_number, has_type, literal, valid_or_null, quoted
from tabassay.operators.dates import as_timestamp
from tabassay.operators.profile import value_hash_expr, value_counts
from tabassay.settings import DATE_INFERENCE_SAMPLE_SIZE

# Values recognized as booleans in string columns.
TRUE_STRINGS = ("True", "true", "1")
FALSE_STRINGS = ("False", "false", "0")

# A column is categorical if it has at most this many distinct values and its distinct-to-row ratio is below this share.
MAX_NUMBER_CATEGORIES, MAX_NUMBER_SHARE = 20, 0.05
MAX_TEXT_CATEGORIES, MAX_TEXT_SHARE = 50, 0.3

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


@dataclass(frozen=True)
class ColumnMetadata:
    """A column's role and statistics. `has_hours` is true if any hour is nonzero. Only numeric types have a `mean`."""

    name: str
    role: str
    n_unique: int
    n_missing: int
    date_text_share: float
    has_hours: bool
    mean: float | None

    @property
    def is_regression_candidate(self) -> bool:
        return self.role == "numeric"

    @property
    def is_classification_candidate(self) -> bool:
        return (
            self.role in ("categorical", "boolean", "numeric")
            and self.problem_type == "classification"
        )

    @property
    def problem_type(self) -> str:
        """The ML problem type when this column is the target."""
        if (
            self.role in ("categorical", "boolean")
            or self.n_unique <= MAX_NUMBER_CATEGORIES
        ):
            return "classification"
        return "regression" if self.role == "numeric" else "unknown"


@dataclass(frozen=True)
class TableMetadata:
    n_rows: int
    columns: Mapping[str, ColumnMetadata]

    def with_role(self, *roles: str) -> list[str]:
        return [name for name, column in self.columns.items() if column.role in roles]

    @property
    def target_candidates(self) -> dict[str, list[str]]:
        """Candidate target columns, keyed by problem type."""
        return {
            "regression": [
                name
                for name, column in self.columns.items()
                if column.is_regression_candidate
            ],
            "classification": [
                name
                for name, column in self.columns.items()
                if column.is_classification_candidate
            ],
        }

    def with_values(self, min_unique: int, max_unique: int) -> list[str]:
        """Return the columns whose distinct count is within the given inclusive range."""
        return [
            name
            for name, column in self.columns.items()
            if min_unique <= column.n_unique <= max_unique
        ]


def is_identifier(name: str) -> bool:
    """Return whether the name marks an ID column. IDs serve as join keys and are never used as features."""
    return name.endswith("_id")


def is_boolean_string(string_expr: str) -> str:
    return f"{string_expr} IN ({', '.join(map(literal, TRUE_STRINGS + FALSE_STRINGS))})"


def infer_roles(
    df: DataFrame, order_column: str, exact_counts: bool = False
) -> TableMetadata:
    """Infer the role of each column. `order_column` defines the row order, with nulls last.

    Inference only needs to know whether a column has low cardinality, so a first scan hashes its values into a 64-bit
    bitmap. The number of set bits is a lower bound on the distinct count. If it exceeds the categorical limit, it is
    reported as `n_unique`. Only the remaining columns are counted exactly, unless `exact_counts` is set.
    """
    n_rows, column_stats = _collect_column_stats(df)
    columns_to_count = [
        name
        for name, row in column_stats.items()
        if exact_counts or row.n_bits <= MAX_TEXT_CATEGORIES
    ]
    distinct_counts, date_columns = run_concurrently(
        df.sparkSession,
        {
            "counts": lambda: _count_distinct_values(df, columns_to_count),
            "dates": lambda: _detect_date_string_columns(
                df, order_column, column_stats
            ),
        },
    ).values()

    columns = {}
    for name, row in column_stats.items():
        n_unique = distinct_counts.get(name, row.n_bits)
        unique_ratio = n_unique / max(n_rows, 1)
        is_string = has_type(df, name, StringType)
        if has_type(df, name, BooleanType) or (is_string and row.n_boolean == row.n):
            role = "boolean"
        elif has_type(df, name, *_DATETIME_TYPES) or name in date_columns:
            role = "datetime"
        elif has_type(df, name, NumericType):
            role = (
                "categorical"
                if n_unique <= MAX_NUMBER_CATEGORIES and unique_ratio < MAX_NUMBER_SHARE
                else "numeric"
            )
        elif is_string:
            role = (
                "categorical"
                if n_unique <= MAX_TEXT_CATEGORIES and unique_ratio < MAX_TEXT_SHARE
                else "text"
            )
        else:
            role = "unknown"
        date_ratio = row.n_dates / max(row.n, 1)
        columns[name] = ColumnMetadata(
            name,
            role,
            n_unique,
            n_rows - row.n,
            date_ratio,
            bool(row.last_hour),
            row.mean,
        )
    return TableMetadata(n_rows, columns)


def _collect_column_stats(df: DataFrame) -> tuple[int, dict[str, Row]]:
    """Collect the row count and per-column statistics in a single scan."""

    def stats_expr(name: str) -> str:
        is_string = has_type(df, name, StringType)
        string_expr, date_expr = (
            (quoted(name), as_timestamp(df, name))
            if is_string
            else ("string(NULL)", _NULL_TIMESTAMP)
        )
        timestamp_expr = (
            as_timestamp(df, name)
            if has_type(df, name, *_DATETIME_TYPES)
            else date_expr
        )
        numeric_expr = as_number(df, name)
        return f"""struct(
            count({valid_or_null(df, name)}) AS n,
            coalesce(bit_count(bit_or(shiftleft(1L, int({value_hash_expr(df, name)} & 63)))), 0) AS n_bits,
            count_if({is_boolean_string(string_expr)}) AS n_boolean,
            count({date_expr}) AS n_dates,
            max(hour({timestamp_expr})) AS last_hour,
            IF(min({numeric_expr}) = max({numeric_expr}), min({numeric_expr}), avg({numeric_expr})) AS mean)"""

    n_rows, *column_stats = df.selectExpr(
        "count(*)", *map(stats_expr, df.columns)
    ).first()
    return n_rows, dict(zip(df.columns, column_stats))


def _count_distinct_values(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    return dict(
        aggregate(
            value_counts(df, columns), ["column_name"], n="count(category)"
        ).collect()
    )


def _detect_date_string_columns(
    df: DataFrame, order_column: str, column_stats: Mapping[str, Row]
) -> set[str]:
    """Return the string columns whose first values parse as dates. Only mixed columns need an ordered sample."""
    date_only_columns = {
        name for name, row in column_stats.items() if 0 < row.n_dates == row.n
    }
    mixed_columns = [
        name
        for name, row in column_stats.items()
        if DATE_INFERENCE_SAMPLE_SIZE <= row.n_dates < row.n
    ]
    if not mixed_columns:
        return date_only_columns
    sample = top_values_per_column(
        df, mixed_columns, quoted(order_column), DATE_INFERENCE_SAMPLE_SIZE
    )
    date_flags = aggregate(
        sample,
        ["column_name"],
        dated=f"count({as_timestamp(sample, 'value')}) = count(*)",
    )
    return date_only_columns | {
        name for name, is_date in date_flags.collect() if is_date
    }
