"""Tests for nearest-neighbor search against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tabassay.neighbors import approximate, index, tiles
from tabassay.neighbors.cells import CellTree
from tabassay.queries import clustering, regression
from tabassay.queries.inputs import BATTERY_FEATURES
from tests.helpers import (
    drop_incomplete_rows,
    pairwise_distances,
    standardize,
    to_pandas,
    to_spark,
)


@settings(deadline=None, database=None)
@given(
    arrays(float, (40, 3), elements=st.sampled_from([0.0, 0.5, 1.0, 3.0, 1e9, np.nan])),
    st.floats(0, 3),
)
def test_radius_query_includes_cell_of_every_point_in_range(points, radius):
    tree = CellTree.fit(points[:25], 3)
    cells = tree.locate(points)
    candidates = {
        (cell, row)
        for cell, rows in tree.within_reach(points, np.full(40, radius))
        for row in rows
    }
    distances = np.sqrt(np.nansum((points[:, None] - points) ** 2, axis=2))
    assert {
        (cells[neighbor], row) for row, neighbor in np.argwhere(distances <= radius)
    } <= candidates


def test_search_is_exact_with_many_cells_split_tiles_and_ties(spark, monkeypatch):
    monkeypatch.setattr(index, "MOST_ROWS_PER_CELL", 60)
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 40)
    monkeypatch.setattr(tiles, "task_count", lambda *_: 8)
    rng = np.random.default_rng(0)
    points = rng.integers(0, 9, (900, 3)).astype(float)
    points[::3] = points[0]
    points[1] = 1e7
    df = to_spark(spark, row_id=np.arange(900), features=points.tolist()).repartition(4)
    actual = to_pandas(
        index.NeighborIndex.build(df, 7)
        .nearest(df)
        .selectExpr("row_id", "neighbors.neighbor_id")
    )
    np.testing.assert_array_equal(
        np.stack(actual["neighbor_id"]),
        pairwise_distances(points, points).argsort(axis=1, kind="stable")[:, :7],
    )


def find_nearest_neighbors(split) -> tuple[np.ndarray, np.ndarray]:
    nearest = np.array(
        [
            pairwise_distances([point], split.train_x)[0]
            .argsort(kind="stable")[:10]
            .copy()
            for point in split.test_x
        ]
    )
    return split.train_y[nearest], np.linalg.norm(
        split.test_x - split.train_x[nearest[:, 0]], axis=1
    )


def test_knn_regression_averages_neighbor_targets(tables):
    targets, min_distances = find_nearest_neighbors(tables.shipments("charge"))
    expected = np.column_stack(
        [targets[:, :5].mean(axis=1), targets.mean(axis=1), min_distances]
    )
    np.testing.assert_allclose(
        tables.run(regression.knn_regression)[["knn_5", "knn_10", "nearest_distance"]],
        expected,
    )


@pytest.mark.parametrize("rows_per_cell", [24, approximate.ROWS_PER_CELL])
def test_approximate_neighbors_are_close_to_exact(tables, monkeypatch, rows_per_cell):
    monkeypatch.setattr(approximate, "ROWS_PER_CELL", rows_per_cell)
    battery_tests = drop_incomplete_rows(tables.read("battery_tests"), BATTERY_FEATURES)
    ids = battery_tests["test_id"].to_numpy()
    points = standardize(battery_tests[BATTERY_FEATURES].to_numpy())
    exact = pairwise_distances(points, points) + np.diag(np.full(len(ids), np.inf))
    actual = tables.run(clustering.nearest_neighbors_approx, "test_id", "rank")

    assert actual["rank"].tolist() == list(range(1, 11)) * len(ids)
    assert not actual.duplicated(["test_id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        actual["distance"],
        exact[
            ids.searchsorted(actual["test_id"]), ids.searchsorted(actual["neighbor_id"])
        ],
    )
    assert actual["distance"].sum() <= 1.04 * np.sort(exact)[:, :10].sum()
    assert ((actual["distance"][::10] == 0) == (exact.min(axis=1) == 0)).all()


def test_cell_size_is_bounded_when_multiple_sampling_rounds_are_needed(
    spark, monkeypatch
):
    monkeypatch.setattr(index, "MOST_ROWS_PER_CELL", 100)
    monkeypatch.setattr(index, "MAX_CELLS_PER_DRAW", 4)
    points = np.random.default_rng(0).normal(size=(4000, 2))
    df = to_spark(spark, row_id=np.arange(4000), features=points.tolist())
    neighbor_index = index.NeighborIndex.build(df, 3)
    assert max(neighbor_index.population.values()) <= 200
    actual = to_pandas(
        neighbor_index.nearest(df.where("row_id < 300")).selectExpr(
            "row_id", "neighbors.neighbor_id"
        )
    )
    np.testing.assert_array_equal(
        np.stack(actual["neighbor_id"]),
        pairwise_distances(points[:300], points).argsort(axis=1)[:, :3],
    )
