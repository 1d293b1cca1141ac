"""Builders for Spark SQL expression strings.

Operators generate one expression per column for arbitrary schemas. A SQL string reaches the JVM in a single call,
however long the expression is.
"""

import math
from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the brace so that Spark does not apply variable substitution to `${name}`.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable) -> str:
    return array_of(map(literal, values))


def string_array_literal(values: Iterable) -> str:
    """Build an `array<string>` literal that keeps its type even when empty."""
    return f"CAST({literal_array(values)} AS array<string>)"


def sum_of(expressions: Iterable[str]) -> str:
    """Build a sum as a balanced expression tree, so that thousands of terms do not produce a deeply nested plan."""
    terms = list(expressions)
    if len(terms) < 2:
        return f"({terms[0]})" if terms else "0"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def array_argmax(array_expr: str) -> str:
    """Build an expression for the 0-based index of an array's first maximum, or null if all elements are null."""
    return f"int(array_position({array_expr}, array_max({array_expr})) - 1)"


def is_finite(expression: str) -> str:
    """Build a predicate that is false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return f"(abs({expression}) < double('inf'))"


def finite(expression: str) -> str:
    return f"IF({is_finite(expression)}, {expression}, NULL)"


def has_type(df: DataFrame, name: str, *types: type) -> bool:
    return isinstance(df.schema[name].dataType, types)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def valid_or_null(df: DataFrame, name: str) -> str:
    """Build an expression that maps all missing values (null, NaN, infinity) to null, preserving the column's type."""
    return (
        finite(quoted(name))
        if has_type(df, name, DoubleType, FloatType)
        else quoted(name)
    )


def all_not_missing(df: DataFrame, columns: Iterable[str]) -> str:
    return all_of(f"{valid_or_null(df, name)} IS NOT NULL" for name in columns)


def as_number(df: DataFrame, name: str) -> str:
    """Cast a numeric column's non-missing values to double. Non-numeric columns become all null."""
    return f"double({valid_or_null(df, name) if has_type(df, name, NumericType) else 'NULL'})"


def cast_to_string(df: DataFrame, name: str) -> str:
    """Cast a column's non-missing values to string. Strings are unchanged, and booleans become True or False."""
    string_expr = f"string({valid_or_null(df, name)})"
    return f"initcap({string_expr})" if has_type(df, name, BooleanType) else string_expr
