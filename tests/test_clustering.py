"""Test clustering algorithms and metrics against brute-force implementations and ground-truth labels."""

import numpy as np
import pandas as pd
import pytest
from tabassay.neighbors import index
from tabassay.queries import clustering
from tests.helpers import pairwise_distances, to_pandas


def brute_force_dbscan(
    points: np.ndarray, ids: np.ndarray, radius: float
) -> tuple[list, np.ndarray]:
    is_neighbor = pairwise_distances(points, points) <= radius
    is_core = is_neighbor.sum(axis=1) >= 5
    labels, prev_labels = np.where(is_core, ids, np.inf), None
    while not np.array_equal(labels, prev_labels):
        prev_labels, labels = labels, np.array(
            [labels[row & is_core].min(initial=np.inf) for row in is_neighbor]
        )
    point_types = np.where(
        is_core, "core", np.where(np.isfinite(labels), "border", "noise")
    )
    return point_types.tolist(), np.where(np.isfinite(labels), labels, np.nan)


def brute_force_cluster_scores(points: np.ndarray, labels) -> list[float]:
    """Return the silhouette, Calinski-Harabasz and Davies-Bouldin scores, ignoring unlabeled points."""
    codes = pd.factorize(labels)[0]
    points = points[codes >= 0]
    codes = codes[codes >= 0]
    one_hot = np.eye(codes.max() + 1)[codes]
    sizes = one_hot.sum(axis=0)
    dist_sums = pairwise_distances(points, points) @ one_hot
    intra_dist = dist_sums[one_hot > 0] / np.maximum(sizes[codes] - 1, 1)
    inter_dist = np.where(one_hot > 0, np.inf, dist_sums / sizes).min(axis=1)
    centers = one_hot.T @ points / sizes[:, None]
    center_dist = np.linalg.norm(points - centers[codes], axis=1)
    ss_between = sizes @ ((centers - points.mean(axis=0)) ** 2).sum(axis=1)
    scatter = center_dist @ one_hot / sizes
    return [
        np.mean(
            (sizes[codes] > 1)
            * (inter_dist - intra_dist)
            / np.maximum(intra_dist, inter_dist)
        ),
        ss_between
        / (len(sizes) - 1)
        / (center_dist @ center_dist / (len(codes) - len(sizes))),
        (
            (scatter[:, None] + scatter)
            / (pairwise_distances(centers, centers) + np.diag(sizes * np.inf))
        )
        .max(axis=1)
        .mean(),
    ]


def lloyd_inertia(points: np.ndarray, k: int, seed: int) -> float:
    centers = np.random.default_rng(seed).permutation(points)[:k]
    for _ in range(40):
        labels = pairwise_distances(centers, points).argmin(axis=0)
        centers = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return np.sum(pairwise_distances(centers, points).min(axis=0) ** 2)


def cluster_agreement(predicted_labels, true_labels) -> float:
    """Return the lower of purity and inverse purity for two labelings."""
    contingency = pd.crosstab(np.asarray(predicted_labels), np.asarray(true_labels))
    return (
        min(contingency.max(axis=0).sum(), contingency.max(axis=1).sum())
        / contingency.to_numpy().sum()
    )


def test_dbscan_matches_brute_force(tables):
    ids, points = tables.engines()
    point_types, labels = brute_force_dbscan(points, ids, 0.5)
    actual = tables.run(clustering.dbscan_clusters)
    assert actual["kind"].tolist() == point_types
    np.testing.assert_array_equal(actual["cluster_id"], labels)


def test_variable_density_clusters_separate_van_types(tables):
    actual = tables.run(clustering.variable_density_clusters).merge(
        tables.read("engine_checks")
    )
    contingency = pd.crosstab(actual["cluster_id"], actual["van_type"])
    assert len(actual) == len(tables.engines()[0])
    assert actual["cluster_id"].value_counts().min() >= 10
    assert contingency.max(axis=1).sum() > 0.9 * actual["van_type"].count()


def test_spectral_clusters_cut_few_knn_edges(tables):
    _, points = tables.engines()
    labels = tables.run(clustering.spectral_clusters)["cluster_no"].to_numpy()
    assert pd.unique(labels).tolist() == [0, 1, 2, 3, 4]
    assert (
        np.mean(
            labels[pairwise_distances(points, points).argsort(axis=1)[:, :10]]
            == labels[:, None]
        )
        > 0.95
    )


def test_ward_linkage_and_mean_shift_recover_van_types(tables):
    checks = tables.read("engine_checks")
    ward = (
        tables.run(clustering.agglomerative_clusters)
        .query("linkage == 'ward'")
        .merge(checks)
    )
    mean_shift = tables.run(clustering.mean_shift_clusters).merge(checks)
    assert cluster_agreement(ward["cluster_no"], ward["van_type"]) > 0.9
    assert cluster_agreement(mean_shift["cluster_no"], mean_shift["van_type"]) > 0.9


def test_kmeans_converges_and_is_deterministic(tables):
    _, points = tables.engines()
    assignments = tables.run(clustering.kmeans_clusters, "model", "check_id")
    full_batch, mini_batch = (rows for _, rows in assignments.groupby("model"))
    centers = (
        pd.DataFrame(points)
        .groupby(full_batch["cluster_no"].to_numpy())
        .mean()
        .to_numpy()
    )
    np.testing.assert_allclose(
        full_batch["distance"],
        pairwise_distances(points, centers).min(axis=1),
        atol=0.01,
    )
    assert (
        full_batch["cluster_no"].unique().tolist()
        == mini_batch["cluster_no"].unique().tolist()
        == [0, 1, 2, 3, 4]
    )
    assert (mini_batch["distance"] ** 2).sum() <= 1.1 * (
        full_batch["distance"] ** 2
    ).sum()
    pd.testing.assert_frame_equal(
        assignments,
        tables.run(clustering.kmeans_clusters, "model", "check_id"),
        check_exact=True,
    )


def test_optimal_k_search_reaches_low_inertia_and_selects_highest_silhouette(tables):
    results = tables.run(clustering.optimal_k_search).set_index("k")
    assert results.index.tolist() == list(range(2, 16))
    _, points = tables.engines()
    for k in (2, 4, 5, 9, 15):
        assert results["inertia"][k] <= 1.02 * min(
            lloyd_inertia(points, k, seed) for seed in range(10)
        )
    assert results.index[results["is_best"]].tolist() == [
        results["silhouette"].idxmax()
    ]
    # The best fifth cluster holds only a few outliers, so k=5 scores about the same as k=4 (one per van type).
    assert results["silhouette"][4] == pytest.approx(
        results["silhouette"].max(), abs=0.005
    )


def test_gaussian_mixture_converges_to_em_fixed_point(tables):
    def weighted_density(weights):
        covariance = np.cov(points.T, aweights=weights, bias=True) + 1e-6 * np.eye(5)
        centered = points - np.average(points, axis=0, weights=weights)
        mahalanobis_sq = np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
        return (
            weights.mean()
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )

    _, points = tables.engines()
    fitted = tables.run(clustering.gaussian_mixture)
    memberships = np.stack(fitted["memberships"])
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert (fitted["cluster_no"] == memberships.argmax(axis=1)).all()
    assert np.log(sum(map(weighted_density, memberships.T))).mean() == pytest.approx(
        fitted["log_density"].mean(), abs=0.002
    )
    assert (
        fitted["log_density"].mean()
        > np.log(weighted_density(np.ones(len(points)))).mean()
    )


def test_each_hierarchy_level_is_converged_split_of_highest_sse_cluster(tables):
    _, points = tables.engines()
    prev_labels = np.zeros(len(points), dtype=int)
    for k, level in tables.run(clustering.hierarchical_clusters).groupby("k"):
        labels = level["cluster_no"].to_numpy()
        parent = np.argmax(
            [
                points[prev_labels == label].var(axis=0).sum()
                * np.sum(prev_labels == label)
                for label in range(k - 1)
            ]
        )
        assert (np.where(labels == k - 1, parent, labels) == prev_labels).all()
        in_new_cluster = labels[prev_labels == parent] == k - 1
        parent_points = points[prev_labels == parent]
        nearest_center = pairwise_distances(
            parent_points,
            np.array(
                [
                    parent_points[~in_new_cluster].mean(axis=0),
                    parent_points[in_new_cluster].mean(axis=0),
                ]
            ),
        ).argmin(axis=1)
        assert not in_new_cluster[0]
        assert np.mean(nearest_center == in_new_cluster) >= 0.99
        prev_labels = labels
    assert prev_labels.max() == 7


def test_pca_projection_matches_svd(tables):
    _, points = tables.engines()
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:2]
    ]
    projected = tables.run(clustering.pca_projection)
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]], points @ np.transpose(components), atol=1e-9
    )
    np.testing.assert_allclose(
        projected[["ratio_1", "ratio_2"]].iloc[0],
        singular_values[:2] ** 2 / np.sum(singular_values**2),
    )


def test_benchmark_scores_match_saved_labels(tables):
    ids, points = tables.engines()
    results = tables.run(clustering.clustering_benchmark, "rank").set_index("model")
    scores = results[["silhouette", "calinski_harabasz", "davies_bouldin"]]
    assert results["error_text"].isna().all()
    assert results["silhouette"].dropna().is_monotonic_decreasing
    saved_labels = tables.saved_csv(
        clustering.clustering_benchmark, "top_labels"
    ).sort_values("row_id")
    assert set(saved_labels["model"]) == set(results.index[:6])
    for model, rows in saved_labels.groupby("model"):
        np.testing.assert_allclose(
            scores.loc[model],
            brute_force_cluster_scores(points, rows["cluster"]),
            rtol=1e-5,
        )
    _, labels = brute_force_dbscan(points, ids, 1.0)
    assert results.loc["dbscan_1.0", "n_noise"] == np.isnan(labels).sum()
