"""Approximate nearest neighbours for high-dimensional data, where an exact search would scan nearly every cell.

Each of several randomly rotated cell trees compares a point with its own cell only. Trees are added until the
result passes validation against the exact neighbours of a few hundred points, so accuracy holds at any table size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, xxhash64

from tabassay.functions.frames import aggregate
from tabassay.functions.matrices import matrix_udf, product, to_numpy
from tabassay.neighbors.cells import CellTree
from tabassay.neighbors.index import (
    NEIGHBORS_TYPE,
    NeighborIndex,
    cell_count,
    fit_cell_tree,
    make_tile_search_fn,
)
from tabassay.neighbors.tiles import count_by_cell, cogroup_in_tiles
from tabassay.session import materialize
from tabassay.settings import SEED

ROWS_PER_CELL = 512
TREES_PER_STEP = 4
VALIDATION_SAMPLE_SIZE = 256


def find_approximate_neighbors(
    points: DataFrame, n_points: int, k: int = 10, max_relative_error: float = 0.03
) -> DataFrame:
    """Return each point's approximate k nearest neighbours, excluding itself: (row_id, rank, neighbor_id, distance).

    Reported distances are exact. On the validation sample they sum to at most 1 + `max_relative_error` times the sum
    for the true neighbours. Duplicate points always share a cell, so they always find each other.
    """
    points = points.select("row_id", "features")
    index = NeighborIndex.build(points, k + 1, n_points)
    validation_df = materialize(
        points.orderBy(xxhash64("row_id", lit("audit"))).limit(VALIDATION_SAMPLE_SIZE)
    )
    exact_df = materialize(
        index.nearest(validation_df).withColumnRenamed("neighbors", "exact")
    )

    neighbors_df, step = None, 0
    while (
        neighbors_df is None
        or _relative_distance_error(neighbors_df, exact_df) > max_relative_error
    ):
        candidates_df = _search_within_cells(points, n_points, index, step)
        # A neighbour found in several trees has the same distance in each, so sorting makes the duplicates adjacent.
        merged_df = aggregate(
            candidates_df.union(neighbors_df) if step else candidates_df,
            ["row_id"],
            all="sort_array(flatten(collect_list(neighbors)))",
        )
        dedup_expr = "filter(all, (entry, i) -> NOT entry.neighbor_id <=> get(all, i - 1).neighbor_id)"
        neighbors_df = materialize(
            merged_df.selectExpr(
                "row_id", f"slice({dedup_expr}, 1, {k + 1}) AS neighbors"
            )
        )
        step += 1

    neighbors_df = neighbors_df.where(f"size(neighbors) = {min(k + 1, n_points)}")
    if neighbors_df.count() < n_points:
        neighbors_df = neighbors_df.union(
            index.nearest(points.join(neighbors_df, "row_id", "left_anti"))
        )
    exclude_self_expr = (
        f"slice(filter(neighbors, entry -> entry.neighbor_id != row_id), 1, {k})"
    )
    return neighbors_df.selectExpr(
        "row_id", f"posexplode({exclude_self_expr}) AS (place, entry)"
    ).selectExpr("row_id", "place + 1 AS rank", "entry.neighbor_id", "entry.distance")


def _search_within_cells(
    points: DataFrame, n_points: int, index: NeighborIndex, step: int
) -> DataFrame:
    """Search several new trees in one shuffle. Cell size doubles each step, so the search eventually becomes exact.

    Each tree is split only down to task-sized regions, and each task then splits its own region into cells.
    """
    rows_per_cell = ROWS_PER_CELL * 2**step
    n_features = index.tree.center.shape[1]
    n_regions = min(
        cell_count(points.sparkSession, n_points),
        max(math.floor(n_points / rows_per_cell), 1),
    )
    rng = np.random.default_rng([SEED, step])
    rotations = (
        np.linalg.qr(rng.normal(size=(n_features, n_features))).Q
        for _ in range(TREES_PER_STEP)
    )
    transforms = [partial(product, weights=rotation) for rotation in rotations]
    trees = [
        fit_cell_tree(points, n_points, n_regions, transform)
        for transform in transforms
    ]
    search = make_tile_search_fn(index.k, ["row_id"])

    def compute_region_ids(features: np.ndarray) -> np.ndarray:
        regions = [
            tree.locate(transform(features))
            for tree, transform in zip(trees, transforms)
        ]
        return np.column_stack(regions) * TREES_PER_STEP + np.arange(TREES_PER_STEP)

    def search_region(queries: pa.Table, references: pa.Table) -> pa.Table:
        if not len(queries) or not len(references):
            return search(queries, references)
        transform = transforms[references["cell"][0].as_py() % TREES_PER_STEP]
        query_features, reference_features = (
            transform(to_numpy(side["features"])) for side in (queries, references)
        )
        cell_tree = CellTree.fit(reference_features, 1.5 * rows_per_cell)
        members = cell_tree.members(reference_features)
        return pa.concat_tables(
            search(queries.take(rows), references.take(members[cell]))
            for cell, rows in cell_tree.members(query_features).items()
        )

    def assign_regions(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cell", explode(matrix_udf(compute_region_ids, "array<long>"))
        )

    references = assign_regions(index.residents)
    return cogroup_in_tiles(
        assign_regions(points.selectExpr("*", "double('inf') AS radius")),
        references,
        count_by_cell(references),
        search_region,
        f"row_id long, neighbors {NEIGHBORS_TYPE}",
    )


def _relative_distance_error(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    sum_exprs = [
        f"sum(aggregate({name}.distance, 0D, (total, x) -> total + x))"
        for name in ("neighbors", "exact")
    ]
    comparison_df = approximate_df.join(broadcast(exact_df), "row_id").where(
        "size(neighbors) = size(exact)"
    )
    return (
        comparison_df.selectExpr(f"try_divide({', '.join(sum_exprs)})").first()[0]
        or 1.0
    ) - 1
