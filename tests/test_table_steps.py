"""Tests for joins, imputation, flagging, encoding, scaling, resampling and their saved outputs against pandas."""

import numpy as np
import pandas as pd
import pytest

from tabassay.queries import anomalies, ingestion, streams
from tabassay.queries.inputs import ENGINE_MEASURES
from tests.helpers import assert_same_rows


def compute_iqr_bounds(
    values: pd.DataFrame, multiplier: float = 1.5
) -> tuple[pd.Series, pd.Series]:
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def is_out_of_bounds(
    values: pd.DataFrame, lower: pd.Series, upper: pd.Series
) -> pd.DataFrame:
    return (values < lower - 1e-9) | (values > upper + 1e-9)


def test_joins_and_predicted_row_counts_match_pandas(tables):
    inputs = {name: tables.read(name) for name in ingestion.RELATED_TABLES}
    shipments, accounts, depots = inputs.values()
    outer = tables.run(ingestion.merge_outer)
    chained = tables.run(ingestion.merge_chain)
    assert_same_rows(
        outer,
        shipments.merge(accounts, "outer", "account_id", indicator="side")[
            outer.columns
        ],
    )
    assert_same_rows(
        chained,
        shipments.merge(accounts, "left").merge(depots, "left")[chained.columns],
    )
    for key in tables.run(ingestion.join_key_detection).itertuples():
        left, right = (
            inputs[name][[key.column_name]]
            for name in (key.left_table, key.right_table)
        )
        assert (key.merged_rows, key.shared_distinct) == (
            len(left.merge(right)),
            left.merge(right).nunique().item(),
        )


def test_batch_and_streaming_anomaly_flags_match_pandas(tables):
    checks = (
        tables.finite("engine_checks")
        .dropna(subset=ENGINE_MEASURES)
        .set_index("check_id")
    )
    values = checks[ENGINE_MEASURES]
    z = ((values - values.mean()) / values.std(ddof=0)).abs()
    abs_deviations = (values - values.median()).abs()
    outlier_masks = [
        is_out_of_bounds(values, *compute_iqr_bounds(values, multiplier))
        for multiplier in (1.5, 2)
    ] + [z > 3, z > 2.5, 0.6745 * abs_deviations / abs_deviations.median() > 3.5]
    expected = np.column_stack(
        [*(mask.any(axis=1) for mask in outlier_masks), z.max(axis=1)]
    )
    np.testing.assert_allclose(
        tables.run(anomalies.statistical_anomaly_flags).iloc[:, 1:].astype(float),
        expected,
    )

    baseline = values[checks["checked_at"] < streams.PROFILE_END_DATE]
    is_outlier = is_out_of_bounds(values, *compute_iqr_bounds(baseline)) | (
        (values - baseline.mean()).abs() > 3 * baseline.std(ddof=0)
    )
    alerts = tables.run(streams.stream_anomaly_flags)
    assert set(zip(alerts["check_id"], alerts["column_name"])) == set(
        is_outlier.stack().loc[lambda flags: flags].index
    )
