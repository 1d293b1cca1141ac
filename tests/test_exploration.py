"""Test summary statistics, distributions and target analysis against pandas and numpy."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tabassay.queries import exploration, ingestion
from tabassay.queries.inputs import BATTERY_FEATURES
from tests.helpers import assert_same_rows


def test_eda_report_returns_and_saves_statistics_matching_pandas(tables):
    numeric = (
        tables.finite("shipments")
        .select_dtypes("number")
        .drop(columns=["shipment_id", "account_id"])
    )
    expected = numeric.describe().T.assign(
        skewness=numeric.skew(), kurtosis=numeric.kurt(), gaps=numeric.isna().sum()
    )
    for summary in (
        tables.run(exploration.eda_report),
        tables.saved_csv(exploration.eda_report, "statistical_summary"),
    ):
        np.testing.assert_allclose(
            summary.set_index("column_name").loc[expected.index, :"missing_count"],
            expected,
        )

    histograms, box_plots, correlations = (
        tables.saved_csv(exploration.eda_report, name)
        for name in ("histograms", "box_plots", "correlations")
    )
    assert (
        histograms.groupby("column_name")["n"].sum().to_dict()
        == numeric.count().to_dict()
    )
    upper_fence = expected["75%"] + 1.5 * (expected["75%"] - expected["25%"])
    assert (
        box_plots.set_index("column_name")["n_above"].to_dict()
        == (numeric > upper_fence + 1e-9).sum().to_dict()
    )
    report = tables.saved_report(exploration.eda_report, "eda_report")
    max_correlation = (
        numeric.corr().mask(np.eye(numeric.shape[1], dtype=bool)).max(axis=None)
    )
    assert [
        report["strongest_positive"][0]["correlation"],
        correlations["correlation"].max(),
    ] == pytest.approx([max_correlation] * 2)


def test_histograms_match_numpy_except_at_bin_edges(tables):
    shipments = tables.finite("shipments")
    for name, bins in tables.run(exploration.histograms, "bin").groupby("column_name"):
        values = np.sort(shipments[name].dropna())
        edges = np.histogram_bin_edges(values, 30)
        np.testing.assert_allclose(
            bins[["lower_edge", "upper_edge"]].T, [edges[:-1], edges[1:]], atol=1e-12
        )
        assert (
            bins["n"]
            .cumsum()
            .between(
                *(
                    np.searchsorted(values, edges[1:] + tolerance)
                    for tolerance in (-1e-9, 1e-9)
                )
            )
            .all()
        )


def test_box_plot_stats_match_pandas(tables):
    battery_tests = tables.finite("battery_tests")
    for name, *actual in tables.run(exploration.box_plot_stats).itertuples(index=False):
        values = battery_tests[name].dropna()
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        is_below = values < q1 - 1.5 * (q3 - q1) - 1e-9
        is_above = values > q3 + 1.5 * (q3 - q1) + 1e-9
        within_fences = [*values[~is_below & ~is_above], q1, q3]
        assert actual == pytest.approx(
            [
                len(values),
                q1,
                median,
                q3,
                min(within_fences),
                max(within_fences),
                is_below.sum(),
                is_above.sum(),
            ]
        )


def test_correlations_use_pairwise_complete_rows(tables):
    corr_matrix = tables.finite("battery_tests")[[*BATTERY_FEATURES, "capacity"]].corr()
    pairs = tables.run(exploration.correlation_pairs)
    np.testing.assert_allclose(
        pairs["correlation"],
        [corr_matrix.loc[a, b] for a, b in pairs.iloc[:, :2].values],
        atol=1e-9,
    )
    assert (
        len(pairs) == 528 and pairs.loc[pairs["correlation"].idxmin(), "top_rank"] == 1
    )


def test_class_balance_and_category_stats_match_pandas(tables):
    shipments = tables.finite("shipments")
    balance = tables.run(exploration.target_class_balance).query("target == 'outcome'")
    counts = shipments["outcome"].value_counts()
    assert balance.set_index("class_name")["n"].to_dict() == counts.to_dict()
    assert set(balance["balance_ratio"]) == {counts.min() / counts.max()}

    def get_service_rows(query) -> pd.DataFrame:
        return (
            tables.run(query)
            .query("column_name == 'service'")
            .drop(columns="column_name")
        )

    charges = shipments.groupby(shipments["service"].rename("category"))["charge"]
    expected = charges.agg(
        n="count", mean="mean", median="median", std="std"
    ).reset_index()
    assert_same_rows(get_service_rows(exploration.target_by_category), expected)
    shares = get_service_rows(exploration.class_crosstab).pivot(
        index="category", columns="class_name", values="share"
    )
    np.testing.assert_allclose(
        shares,
        pd.crosstab(shipments["service"], shipments["outcome"], normalize="index"),
    )

    top_lanes = tables.run(ingestion.top_category_values, "rank").query(
        "column_name == 'lane'"
    )
    ranked_lanes = sorted(
        shipments["lane"].value_counts().items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    assert list(zip(top_lanes["category"], top_lanes["n"])) == ranked_lanes[:5]


def test_pair_grids_compute_target_means_and_class_shares(tables):
    battery_tests = tables.finite("battery_tests")
    features = battery_tests[BATTERY_FEATURES]
    bins = np.floor(
        (features - features.min()) / (features.max() - features.min()) * 10
    ).clip(upper=9)
    top_variance_features = sorted(
        BATTERY_FEATURES, key=lambda name: (-features[name].var(), name)
    )[:10]
    binned = pd.concat(
        battery_tests.assign(
            feature_1=a,
            feature_2=b,
            bin_1=bins[a],
            bin_2=bins[b],
            class_name=battery_tests["grade"],
        )
        for a, b in list(combinations(top_variance_features, 2))[:30]
    )
    cell_keys = ["feature_1", "feature_2", "bin_1", "bin_2"]
    means = (
        binned.groupby(cell_keys)["capacity"]
        .agg(n="count", mean_target="mean")
        .query("n > 0")
        .reset_index()
    )
    assert_same_rows(tables.run(exploration.feature_pair_grid), means)
    shares = binned.groupby([*cell_keys, "class_name"]).size().reset_index(name="n")
    shares["share"] = shares["n"] / shares.groupby(cell_keys)["n"].transform("sum")
    assert_same_rows(tables.run(exploration.pair_grid_class_shares), shares)
    assert (
        tables.saved_csv(exploration.pair_grid_class_shares, "pair_grid")["n"].sum()
        == shares["n"].sum()
    )


def test_anova_f_scores_and_mutual_information(tables):
    battery_tests = tables.finite("battery_tests").dropna(
        subset=[*BATTERY_FEATURES, "grade"]
    )
    features = battery_tests[BATTERY_FEATURES]
    n_classes = battery_tests["grade"].nunique()
    class_means = features.groupby(battery_tests["grade"]).transform("mean")
    ss_between = ((class_means - features.mean()) ** 2).sum()
    ss_within = ((features - class_means) ** 2).sum()
    f_scores = (
        ss_between / (n_classes - 1) / ss_within * (len(battery_tests) - n_classes)
    ).where(features.nunique() > 1, 0)
    np.testing.assert_allclose(
        tables.run(exploration.anova_feature_selection)["f_score"], f_scores, rtol=1e-6
    )

    def entropy(*columns: pd.Series) -> float:
        probs = pd.concat(columns, axis=1).value_counts(normalize=True)
        return -(probs * np.log(probs)).sum()

    bins = (features.rank(method="min") - 1) * 20 // len(battery_tests)
    expected = [
        entropy(bins[name])
        + entropy(battery_tests["grade"])
        - entropy(bins[name], battery_tests["grade"])
        for name in bins
    ]
    np.testing.assert_allclose(
        tables.run(exploration.mutual_information)["mutual_info"], expected, atol=1e-12
    )
