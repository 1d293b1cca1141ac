"""Date and time operations: parsing strings, extracting date parts, and forward/backward filling nulls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StringType

from tabassay.functions.frames import aggregate, unpivot_columns, with_columns
from tabassay.functions.ordered import PARTITION_ID_COLUMN, assign_range_partitions
from tabassay.functions.sql import has_type, literal, quoted, string_array_literal

_DATE_PATTERN = literal(
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)

# SQL expression template for each date part. Weekdays are numbered from Monday = 0.
_DATE_PART_EXPRS = {
    "year": "year({})",
    "month": "month({})",
    "day": "day({})",
    "dayofweek": "weekday({})",
    "is_weekend": "IF(weekday({}) >= 5, 1, 0)",
    "hour": "hour({})",
}


def as_timestamp(df: DataFrame, name: str) -> str:
    """Return SQL that casts a date, timestamp or string column to timestamp_ntz. Invalid ISO dates become null."""
    cast_expr = f"try_cast({quoted(name)} AS timestamp_ntz)"
    is_string = has_type(df, name, StringType)
    return (
        f"IF({quoted(name)} RLIKE {_DATE_PATTERN}, {cast_expr}, NULL)"
        if is_string
        else cast_expr
    )


def select_date_parts(has_hours: bool) -> list[str]:
    """Return the date parts to extract from a column, including the hour only if the column has a non-zero hour."""
    return [part for part in _DATE_PART_EXPRS if has_hours or part != "hour"]


def unpivot_date_parts(
    df: DataFrame, id_column: str, parts_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot datetime columns into rows of the id, column_name, parsed_at and every date part (null if unrequested)."""
    unpivoted_df = unpivot_columns(
        df,
        list(parts_by_column),
        [quoted(id_column)],
        parsed_at=as_timestamp,
        wanted=lambda _, name: string_array_literal(parts_by_column[name]),
    )
    typed_df = with_columns(
        unpivoted_df,
        {
            "parsed_at": "CAST(parsed_at AS timestamp_ntz)",
            "wanted": "CAST(wanted AS array<string>)",
        },
    )
    templates = {
        part: f"IF(array_contains(wanted, '{part}'), {template}, NULL)"
        for part, template in _DATE_PART_EXPRS.items()
    }
    part_exprs = (
        f"{template.format('parsed_at')} AS {part}"
        for part, template in templates.items()
    )
    return typed_df.selectExpr(
        quoted(id_column), "column_name", "parsed_at", *part_exprs
    )


def expand_date_columns(
    df: DataFrame, parts_by_column: dict[str, list[str]]
) -> DataFrame:
    """Replace each datetime column with integer columns named `<column>_<part>`."""
    return with_columns(
        df, {name: as_timestamp(df, name) for name in parts_by_column}
    ).selectExpr(
        *(quoted(name) for name in df.columns if name not in parts_by_column),
        *(
            f"{_DATE_PART_EXPRS[part].format(quoted(name))} AS {quoted(f'{name}_{part}')}"
            for name, parts in parts_by_column.items()
            for part in parts
        ),
    )


def forward_backward_fill(df: DataFrame, order_column: str, column: str) -> DataFrame:
    """Forward-fill a column's nulls in `order_column` order, then backward-fill any leading nulls.

    Adds `filled_from`: own, earlier, later or none. Each range partition is filled in its own task, and only its
    first and last non-null values are broadcast to the other partitions.
    """
    order = quoted(order_column)
    value = quoted(column)
    partitioned_df = assign_range_partitions(df, [order])
    boundaries_df = aggregate(
        partitioned_df,
        [PARTITION_ID_COLUMN],
        first=f"min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        last=f"max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
    )
    carryover_df = boundaries_df.selectExpr(
        PARTITION_ID_COLUMN,
        f"last(last, true) OVER (ORDER BY {PARTITION_ID_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carried",
        f"min_by(first, IF(first IS NULL, NULL, {PARTITION_ID_COLUMN})) OVER () AS _first",
    )
    local_fill_df = partitioned_df.selectExpr(
        "*",
        f"last({value}, true) OVER (PARTITION BY {PARTITION_ID_COLUMN} ORDER BY {order}) AS _latest",
    )
    return local_fill_df.join(broadcast(carryover_df), PARTITION_ID_COLUMN).selectExpr(
        *(
            (
                f"coalesce(_latest, _carried, _first) AS {value}"
                if name == column
                else quoted(name)
            )
            for name in df.columns
        ),
        f"""CASE WHEN {value} IS NOT NULL THEN 'own' WHEN coalesce(_latest, _carried) IS NOT NULL THEN 'earlier'
                 WHEN _first IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from""",
    )
