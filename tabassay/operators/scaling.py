"""Standard, min-max and robust scaling of numeric columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabassay.functions.frames import with_columns
from tabassay.functions.sql import as_number, literal
from tabassay.functions.statistics import QUARTILES, Summary, summarize

SCALING_METHODS = ("standard", "minmax", "robust")


class ScalerParams(NamedTuple):
    center: float = 0.0
    spread: float = 1.0

    def scaled(self, value_expr: str) -> str:
        return f"(({value_expr} - {literal(self.center)}) / {literal(self.spread)})"


def compute_scaler_params(summary: Summary, method: str = "standard") -> ScalerParams:
    """Compute a column's center and spread. A spread of 0 is replaced with 1, so a constant column scales to 0."""
    if method not in SCALING_METHODS:
        raise ValueError(f"method must be one of {SCALING_METHODS}, not {method!r}")
    if not summary.n:
        return ScalerParams()
    if method == "standard":
        return ScalerParams(summary.mean, summary.deviation or 1.0)
    if method == "minmax":
        return ScalerParams(summary.low, (summary.high - summary.low) or 1.0)
    q1, median, q3 = summary.quartiles
    return ScalerParams(median, (q3 - q1) or 1.0)


def fit_scalers(
    df: DataFrame, columns: Sequence[str], method: str = "standard"
) -> dict[str, ScalerParams]:
    summaries = summarize(df, columns, QUARTILES if method == "robust" else ())
    return {
        name: compute_scaler_params(summary, method)
        for name, summary in summaries.items()
    }


def apply_scalers(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    return with_columns(
        df,
        {name: scaler.scaled(as_number(df, name)) for name, scaler in scalers.items()},
    )
