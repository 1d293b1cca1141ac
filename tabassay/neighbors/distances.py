"""Distance computations within one tile.

Matrix products select candidate pairs, and exact distances are computed only for those, summed axis by axis so that
duplicate points tie exactly. Where points have missing features (NaN), the distance is computed over the features
present in both and scaled up to the full feature count.
"""

from collections.abc import Iterator

import numpy as np

from tabassay.functions.matrices import (
    chunk_slices,
    group_indices_by_value,
    squared_distances,
    nonzero_indices,
)
from tabassay.neighbors.cells import DISTANCE_TOLERANCE, CellTree

# A tile is subdivided into patches of PATCH_SIZE points, which are compared with QUERIES_PER_BATCH queries at a time.
PATCH_SIZE = 384
QUERIES_PER_BATCH = 4096
PAIRS_PER_BATCH = 16_384


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact distance between each row of `left` and the corresponding row of `right`."""
    sq_diffs = (left - right) ** 2
    is_shared = ~np.isnan(sq_diffs)
    totals = np.cumsum(np.where(is_shared, sq_diffs, 0.0), axis=1)[:, -1]
    return np.sqrt(sq_diffs.shape[1] / is_shared.sum(axis=1) * totals)


def approximate_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances, infinite where no feature is shared, and each row's rounding error bound."""
    origin = np.nan_to_num(right[0])
    left, right = left - origin, right - origin
    left_present = ~np.isnan(left)
    right_present = ~np.isnan(right)
    if left_present.all() and right_present.all():
        sq_dists = squared_distances(left, right)
    else:
        left = np.nan_to_num(left)
        right = np.nan_to_num(right)
        totals = (
            left**2 @ right_present.T + left_present @ (right**2).T - 2 * left @ right.T
        )
        n_shared = left_present.astype(float) @ right_present.T
        sq_dists = np.where(
            n_shared > 0,
            np.maximum(totals, 0) * left.shape[1] / np.maximum(n_shared, 1),
            np.inf,
        )
    return sq_dists, DISTANCE_TOLERANCE * (
        (left**2).sum(axis=1) + (right**2).sum(axis=1).max()
    )


def find_nearest_in_tile(
    queries: np.ndarray,
    references: np.ndarray,
    k: int,
    radii: np.ndarray,
    required_axes: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find each query's k nearest reference points within its radius, in batches of a few thousand queries.

    Yields each batch's query row indices, and sorted arrays of (index within the batch, reference index, distance).
    Ties go to the lower reference index. `required_axes` gives, per query, an axis its neighbours must not be NaN on.
    """
    tree = CellTree.fit(references, PATCH_SIZE)
    patches = tree.members(references)
    initial_patches = tree.locate(queries, guess_missing=True)
    query_order = np.argsort(initial_patches, kind="stable")

    def search_batch(rows: np.ndarray) -> tuple[np.ndarray, ...]:
        points = queries[rows]
        batch_radii = radii[rows]
        candidate_pairs = [np.empty((2, 0), dtype=np.int64)]

        def scan_patch(patch: int, batch_idx: np.ndarray) -> None:
            if patch in patches and len(batch_idx):
                sq_dists, error = approximate_squared_distances(
                    points[batch_idx], references[patches[patch]]
                )
                if required_axes is not None:
                    sq_dists[
                        np.isnan(references[patches[patch]]).T[
                            required_axes[rows[batch_idx]]
                        ]
                    ] = np.inf
                candidates, batch_radii[batch_idx] = _select_candidates(
                    sq_dists, error, batch_radii[batch_idx], k
                )
                candidate_pairs.append(
                    np.stack([batch_idx[candidates[0]], patches[patch][candidates[1]]])
                )

        for patch, batch_idx in group_indices_by_value(initial_patches[rows]).items():
            scan_patch(patch, batch_idx)
        for patch, batch_idx in tree.within_reach(points, batch_radii):
            scan_patch(patch, batch_idx[initial_patches[rows[batch_idx]] != patch])
        query_idx, reference_idx = np.concatenate(candidate_pairs, axis=1)
        distances = np.empty(len(query_idx))
        for chunk in chunk_slices(len(query_idx), PAIRS_PER_BATCH):
            distances[chunk] = paired_distances(
                points[query_idx[chunk]], references[reference_idx[chunk]]
            )
        return rows, *_top_k_per_query(query_idx, reference_idx, distances, k)

    return (
        search_batch(query_order[batch])
        for batch in chunk_slices(len(queries), QUERIES_PER_BATCH)
    )


def _select_candidates(
    sq_dists: np.ndarray, error: np.ndarray, radii: np.ndarray, k: int
) -> tuple[tuple, np.ndarray]:
    """Return the indices of entries that may be among a row's k smallest within its radius, and the tightened radii."""
    limits = radii**2
    rows_with_k = np.flatnonzero((sq_dists <= limits[:, None]).sum(axis=1) >= k)
    if len(rows_with_k):
        kth = np.partition(sq_dists[rows_with_k], k - 1, axis=1)[:, k - 1]
        limits[rows_with_k] = np.minimum(limits[rows_with_k], kth + error[rows_with_k])
    padded_limits = np.minimum(
        limits * (1 + DISTANCE_TOLERANCE) + error, np.finfo(float).max
    )
    return nonzero_indices(sq_dists <= padded_limits[:, None]), np.sqrt(limits)


def _top_k_per_query(
    query_idx: np.ndarray, reference_idx: np.ndarray, distances: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((reference_idx, distances, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return [values[order[rank < k]] for values in (query_idx, reference_idx, distances)]
