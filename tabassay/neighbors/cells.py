"""Spatial partitioning into cells with roughly equal row counts, which serve as shuffle keys."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from tabassay.functions.matrices import group_indices_by_value

# Relative tolerance on distance bounds, so that rounding never excludes a point at exactly the radius.
DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellTree:
    """A k-d tree built by recursive median splits along the axis of greatest spread.

    An internal node has three consecutive children: points at or below the threshold `cut`, points above it, and
    points with a missing value (NaN) on its axis. A cell is a leaf; every possible point lies in exactly one.
    """

    axis: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray
    center: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cell_size: float) -> "CellTree":
        node_rows, nodes = [np.arange(len(points))], []
        for rows in node_rows:
            node_points = points[rows]
            counts = np.maximum((~np.isnan(node_points)).sum(axis=0), 1)
            center = np.nansum(node_points, axis=0) / counts
            split = (
                _find_median_split(node_points, center)
                if len(rows) > cell_size
                else None
            )
            nodes.append((*(split or (-1, 0.0)), len(node_rows), center))
            if split:
                values = node_points[:, split[0]]
                node_rows += [
                    rows[values <= split[1]],
                    rows[values > split[1]],
                    rows[np.isnan(values)],
                ]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def n_nodes(self) -> int:
        return len(self.axis)

    def grafted(self, subtrees: Mapping[int, "CellTree"]) -> "CellTree":
        """Return a copy of this tree with the given cells replaced by subtrees."""
        base_arrays = [
            self.axis.copy(),
            self.cut.copy(),
            self.first_child.copy(),
            self.center.copy(),
        ]
        parts, n_nodes = [base_arrays], self.n_nodes
        for cell, subtree in sorted(subtrees.items()):
            subtree_arrays = [
                subtree.axis,
                subtree.cut,
                subtree.first_child + n_nodes - 1,
                subtree.center,
            ]
            for base_array, subtree_array in zip(base_arrays, subtree_arrays):
                base_array[cell] = subtree_array[0]
            parts.append([subtree_array[1:] for subtree_array in subtree_arrays])
            n_nodes += subtree.n_nodes - 1
        return CellTree(*map(np.concatenate, zip(*parts)))

    def locate(self, points: np.ndarray, guess_missing: bool = False) -> np.ndarray:
        """Return each point's cell. With `guess_missing`, a NaN on a split axis goes to the nearer child by centroid."""
        cells = np.zeros(len(points), dtype=np.int64)
        rows = np.flatnonzero(self.axis[cells] >= 0)
        while len(rows):
            nodes = cells[rows]
            values = points[rows, self.axis[nodes]]
            cells[rows] = self.first_child[nodes] + (values > self.cut[nodes])
            missing_rows = rows[np.isnan(values)]
            if guess_missing:
                left_sq_dist, right_sq_dist = (
                    np.nansum(
                        (points[missing_rows] - self.center[cells[missing_rows] + i])
                        ** 2,
                        axis=1,
                    )
                    for i in (0, 1)
                )
                cells[missing_rows] += right_sq_dist < left_sq_dist
            else:
                cells[missing_rows] += 2
            rows = rows[self.axis[cells[rows]] >= 0]
        return cells

    def members(self, points: np.ndarray) -> dict[int, np.ndarray]:
        return group_indices_by_value(self.locate(points))

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search radius intersects it.

        Shrinking `radii` in place during iteration takes effect immediately.
        """
        unbounded = np.full(points.shape[1], np.inf)
        stack = [
            (0, np.arange(len(points)), np.zeros(len(points)), -unbounded, unbounded)
        ]
        while stack:
            node, rows, sq_dists, lows, highs = stack.pop()
            in_range = sq_dists <= radii[rows] ** 2 * (1 + DISTANCE_TOLERANCE)
            rows = rows[in_range]
            sq_dists = sq_dists[in_range]
            axis = self.axis[node]
            if not len(rows):
                continue
            if axis < 0:
                yield node, rows
                continue
            values = points[rows, axis]
            first_child = self.first_child[node]
            other_axes_sq_dists = sq_dists - _gap(values, lows[axis], highs[axis]) ** 2
            left_highs, right_lows = highs.copy(), lows.copy()
            left_highs[axis] = right_lows[axis] = self.cut[node]
            stack.append((first_child + 2, rows, sq_dists, lows, highs))
            for child, low, high in (
                (first_child, lows, left_highs),
                (first_child + 1, right_lows, highs),
            ):
                stack.append(
                    (
                        child,
                        rows,
                        other_axes_sq_dists + _gap(values, low[axis], high[axis]) ** 2,
                        low,
                        high,
                    )
                )


def _gap(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return the distance from each value to the interval [low, high], or 0 for a missing value."""
    return np.fmax(np.fmax(low - values, values - high), 0)


def _find_median_split(
    points: np.ndarray, center: np.ndarray
) -> tuple[int, float] | None:
    has_spread = np.fmin.reduce(points, axis=0) < np.fmax.reduce(points, axis=0)
    if not has_spread.any():
        return None
    axis = int(
        np.argmax(np.where(has_spread, np.nansum((points - center) ** 2, axis=0), -1))
    )
    values, counts = np.unique(
        points[~np.isnan(points[:, axis]), axis], return_counts=True
    )
    split_index = int(np.argmin(np.abs(np.cumsum(counts)[:-1] - counts.sum() / 2)))
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, float(
        midpoint if midpoint < values[split_index + 1] else values[split_index]
    )
