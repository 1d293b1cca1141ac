"""Moments and exact quantiles of columns, computed without sorting or collecting their values.

Spark's exact `percentile` holds an entire column in one task. Here, each pass builds a histogram of every value range
that contains an unresolved target rank, then narrows the range to the bin containing that rank. A pass shuffles only
bin counts and shrinks the ranges by a factor of thousands, so a few scans are enough for any table.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabassay.functions.frames import (
    aggregate,
    unpivot_columns,
    collect_bounded,
    create_local_df,
)
from tabassay.functions.sql import as_number

QUARTILES = (0.25, 0.5, 0.75)
MAX_GROUPS = 50_000
MAX_BINS_PER_RANGE = 32_768
MAX_BINS_PER_PASS = 500_000


@dataclass(frozen=True)
class Summary:
    """Summary statistics of the `n` non-missing values in `rows` rows. Statistics are None if there are no values.

    `skewness` and excess `kurtosis` are population statistics, and are computed only on request.
    """

    rows: int = 0
    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None
    skewness: float | None = None
    kurtosis: float | None = None
    quantiles: Mapping[float, float] = field(default_factory=dict)

    @property
    def deviation(self) -> float | None:
        """The population standard deviation."""
        return math.sqrt(self.variance) if self.n else None

    @property
    def sample_deviation(self) -> float | None:
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None

    @property
    def median(self) -> float | None:
        return self.quantiles.get(0.5)

    @property
    def quartiles(self) -> tuple:
        return tuple(self.quantiles.get(q) for q in QUARTILES)


class _ValueRange(NamedTuple):
    """A group's value range [`low`, `high`] containing the target `ranks`. `below` counts the values under `low`."""

    position: int
    low: float
    high: float
    below: int
    ranks: list[int]


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (),
    shape: bool = False,
) -> dict[str, Summary]:
    """Summarise numeric columns, with exact, linearly interpolated `quantiles`. `shape` adds skewness and kurtosis."""
    summaries = (
        summarize_groups(
            unpivot_columns(df, columns, value=as_number), quantiles, shape
        )
        if columns
        else {}
    )
    return {
        name: summaries.get(position, Summary())
        for position, name in enumerate(columns)
    }


def summarize_groups(
    values: DataFrame, quantiles: Sequence[float] = (), shape: bool = False
) -> dict[int, Summary]:
    """Summarise `value` grouped by `position`, for up to `MAX_GROUPS` groups. Values must be finite or null."""
    higher_moments = (
        {"skewness": "skewness(value)", "kurtosis": "kurtosis(value)"} if shape else {}
    )
    moments_df = aggregate(
        values,
        ["position"],
        rows="count(*)",
        n="count(value)",
        mean="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
        **higher_moments,
    )
    summaries = {}
    for position, *statistics in collect_bounded(
        moments_df, MAX_GROUPS, "groups to summarise"
    ):
        summary = Summary(*statistics)
        is_constant = summary.n and summary.low == summary.high
        summaries[position] = (
            replace(summary, mean=summary.low, variance=0.0) if is_constant else summary
        )

    fractional_ranks = {
        key: {q: q * (group.n - 1) for q in quantiles}
        for key, group in summaries.items()
        if group.n
    }
    ranks = {
        key: [fn(r) for r in by_q.values() for fn in (math.floor, math.ceil)]
        for key, by_q in fractional_ranks.items()
    }
    for key, values_by_rank in compute_order_statistics(
        values, summaries, ranks
    ).items():
        interpolated = {
            q: _interpolate(values_by_rank, rank)
            for q, rank in fractional_ranks[key].items()
        }
        summaries[key] = replace(summaries[key], quantiles=interpolated)
    return summaries


def compute_order_statistics(
    values: DataFrame,
    summaries: Mapping[int, Summary],
    ranks: Mapping[int, Iterable[int]],
) -> dict[int, dict[int, float]]:
    """Return, for each group, the value at each requested 0-based rank in sorted order."""
    order_stats = defaultdict(dict)
    ranges = [
        _ValueRange(
            key, summaries[key].low, summaries[key].high, 0, sorted(set(targets))
        )
        for key, targets in ranks.items()
        if targets
    ]
    while ranges:
        next_ranges = []
        for range_idx, bins in _compute_histograms(values, ranges).groupby("range_no"):
            parent = ranges[range_idx]
            counts, lows, highs = (
                bins[name].tolist() for name in ("size", "low", "high")
            )
            cum_counts = parent.below + np.cumsum(counts)
            unresolved_ranks = defaultdict(list)
            for rank, bin_idx in zip(
                parent.ranks, np.searchsorted(cum_counts, parent.ranks, side="right")
            ):
                if (
                    lows[bin_idx] == highs[bin_idx]
                    or rank == cum_counts[bin_idx] - counts[bin_idx]
                ):
                    order_stats[parent.position][rank] = lows[bin_idx]
                elif rank == cum_counts[bin_idx] - 1:
                    order_stats[parent.position][rank] = highs[bin_idx]
                else:
                    unresolved_ranks[bin_idx].append(rank)
            next_ranges += [
                _ValueRange(
                    parent.position,
                    lows[i],
                    highs[i],
                    int(cum_counts[i] - counts[i]),
                    bin_ranks,
                )
                for i, bin_ranks in unresolved_ranks.items()
            ]
        ranges = next_ranges
    return order_stats


def _compute_histograms(values: DataFrame, ranges: list[_ValueRange]):
    """Return the count, minimum and maximum of each non-empty bin as a pandas DataFrame, sorted by range and bin."""
    n_bins = max(2, min(MAX_BINS_PER_RANGE, MAX_BINS_PER_PASS // len(ranges)))
    bounds_df = create_local_df(
        values.sparkSession,
        [
            (
                range_idx,
                r.position,
                r.low,
                r.high,
                min(r.high - r.low, sys.float_info.max) or 1.0,
            )
            for range_idx, r in enumerate(ranges)
        ],
        "range_no int, position int, low double, high double, width double",
    )
    binned_df = (
        values.join(broadcast(bounds_df), "position")
        .where("value BETWEEN low AND high")
        .selectExpr(
            "range_no", f"int((value / width - low / width) * {n_bins}) AS bin", "value"
        )
    )
    histogram_df = aggregate(
        binned_df,
        ["range_no", "bin"],
        size="count(*)",
        low="min(value)",
        high="max(value)",
    )
    return histogram_df.toArrow().to_pandas().sort_values(["range_no", "bin"])


def _interpolate(values_by_rank: Mapping[int, float], fractional_rank: float) -> float:
    lower = values_by_rank[math.floor(fractional_rank)]
    upper = values_by_rank[math.ceil(fractional_rank)]
    return lower + (upper - lower) * (fractional_rank - math.floor(fractional_rank))
