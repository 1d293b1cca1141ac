"""Exact k-nearest-neighbour joins.

Points are DataFrames with `row_id`, `features` and an optional `value` that is returned with each match. A search
takes two shuffles. First each query searches its own cell, where the distance to its k-th neighbour sets a radius.
Then it searches only the other cells whose bounding box intersects this radius.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.frames import aggregate, create_local_df, task_count
from tabassay.functions.joins import salted_join
from tabassay.functions.matrices import sample_rows, matrix_udf, to_list_array, to_numpy
from tabassay.functions.sql import array_of, literal
from tabassay.neighbors.cells import DISTANCE_TOLERANCE, CellTree
from tabassay.neighbors.distances import find_nearest_in_tile
from tabassay.neighbors.tiles import cogroup_in_tiles
from tabassay.session import materialize

LEAST_ROWS_PER_CELL = 1_000
MOST_ROWS_PER_CELL = 100_000
# Maximum number of cells fitted from one driver-side sample. If more are needed, executors subdivide each cell.
MAX_CELLS_PER_DRAW = 4_096
SAMPLES_PER_CELL = 32

NEIGHBORS_TYPE = "array<struct<distance: double, neighbor_id: long, value: double>>"


@dataclass(frozen=True)
class NeighborIndex:
    """A spatial index for finding the `k` nearest reference points.

    `residents` holds the materialized reference points (row_id, features, value, copy_no, cell). For each non-empty
    cell, `population` holds the row count and `boxes` the lower and upper corners of its points' bounding box.
    """

    residents: DataFrame
    tree: CellTree
    population: Mapping[int, int]
    boxes: Mapping[int, tuple[np.ndarray, np.ndarray]]
    k: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        k: int,
        n_points: int | None = None,
        unsplit_axes: Sequence[int] = (),
    ) -> "NeighborIndex":
        n_points = points.count() if n_points is None else n_points

        def mask_unsplit_axes(features: np.ndarray) -> np.ndarray:
            return np.where(
                np.isin(np.arange(features.shape[1]), unsplit_axes), 0, features
            )

        tree = fit_cell_tree(
            points,
            n_points,
            cell_count(points.sparkSession, n_points),
            mask_unsplit_axes,
        )
        references = materialize(
            limit_duplicate_points(points, k).withColumn(
                "cell", matrix_udf(tree.locate, "long")
            )
        )
        return cls(
            references, tree, *_compute_cell_stats(references, tree.center.shape[1]), k
        )

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's row_id and `neighbors`, ordered by distance and then id. An empty index returns no rows.

        If the queries have a `wanted` column, it is part of their key: neighbours must then have a non-missing feature
        at that index, which is returned as their value.
        """
        keys = {
            "row_id": "long",
            **({"wanted": "int"} if "wanted" in queries.columns else {}),
        }
        key_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in keys.items()
        )
        if not self.population:
            return create_local_df(
                queries.sparkSession, [], f"{key_schema}, neighbors {NEIGHBORS_TYPE}"
            )
        is_occupied = np.isin(np.arange(self.tree.n_nodes), list(self.population))
        query_schema = f"{key_schema}, features array<double>, radius double, cell long"

        def search(
            query_df: DataFrame, schema: str, passthrough_columns: list[str]
        ) -> DataFrame:
            search_fn = make_tile_search_fn(self.k, passthrough_columns)
            return cogroup_in_tiles(
                query_df,
                self.residents,
                self.population,
                search_fn,
                f"{schema}, neighbors {NEIGHBORS_TYPE}",
            )

        initial_df = queries.selectExpr(*keys, "features", "double('inf') AS radius")
        initial_df = initial_df.withColumn(
            "cell",
            matrix_udf(partial(_assign_initial_cells, self.tree, is_occupied), "long"),
        )
        if len(self.population) == 1:
            candidates_df = search(initial_df, key_schema, list(keys))
            return merge_top_k_neighbors(candidates_df, list(keys), self.k)

        first_pass_df = materialize(
            search(initial_df, query_schema, initial_df.columns)
        )
        radius_expr = (
            f"coalesce(min(get(neighbors, {self.k - 1}).distance), double('inf'))"
        )
        bounded_df = aggregate(
            first_pass_df, [*keys, "features", "cell"], radius=radius_expr
        ).select(*initial_df.columns)
        replicated_df = bounded_df.mapInArrow(
            partial(_replicate_to_candidate_cells, self.tree, self.boxes), query_schema
        )
        candidates_df = first_pass_df.select(*keys, "neighbors").union(
            search(replicated_df, key_schema, list(keys))
        )
        return merge_top_k_neighbors(candidates_df, list(keys), self.k)

    def among_residents(self) -> DataFrame:
        """Return each reference point's k - 1 nearest neighbours, excluding itself."""
        exclude_self_expr = f"slice(filter(neighbors, found -> found.neighbor_id != row_id), 1, {self.k - 1})"
        return self.nearest(self.residents).selectExpr(
            "row_id", f"{exclude_self_expr} AS neighbors"
        )

    def for_all_copies(self, points: DataFrame, results: DataFrame) -> DataFrame:
        """Expand per-reference `results` to all indexed `points`. Duplicates get the result of their first occurrence."""
        canonical_df = (
            self.residents.where("copy_no = 1")
            .select("row_id", "features")
            .join(results, "row_id")
        )
        canonical_df = materialize(canonical_df)
        duplicates_df = materialize(
            points.select("row_id", "features").join(
                canonical_df.select("row_id"), "row_id", "left_anti"
            )
        )
        lookup_df = canonical_df.join(
            duplicates_df.select("features").distinct(), "features", "left_semi"
        )
        duplicate_results_df = salted_join(
            duplicates_df, materialize(lookup_df.drop("row_id")), ["features"]
        )
        return canonical_df.unionByName(duplicate_results_df).drop("features")


def cell_count(spark: SparkSession, n_points: int) -> int:
    return task_count(spark, n_points, LEAST_ROWS_PER_CELL, MOST_ROWS_PER_CELL)


def fit_cell_tree(
    points: DataFrame,
    n_points: int,
    n_cells: int,
    transform: Callable[[np.ndarray], np.ndarray],
) -> CellTree:
    """Fit a tree that partitions the transformed features into about `n_cells` cells with equal row counts."""
    n_top_cells = min(n_cells, MAX_CELLS_PER_DRAW)
    (driver_sample,) = sample_rows(
        points, n_points, max(SAMPLES_PER_CELL * n_top_cells, 1024), "features"
    )
    top_tree = CellTree.fit(
        transform(driver_sample), 1.2 * len(driver_sample) / n_top_cells
    )
    if n_top_cells == n_cells:
        return top_tree
    fraction = min(1.0, SAMPLES_PER_CELL * n_cells / n_points)

    def fit_subtree(rows: pa.Table) -> pa.Table:
        subtree = CellTree.fit(
            transform(to_numpy(rows.sort_by("row_id")["features"])),
            1.2 * fraction * n_points / n_cells,
        )
        return pa.table(
            {"cell": rows["cell"][:1], "branch": [pickle.dumps(astuple(subtree))]}
        )

    sample_df = points.where(
        f"xxhash64(row_id, 'branch') / pow(2, 64) + 0.5 <= {literal(fraction)}"
    )
    assigned_df = sample_df.select(
        "row_id",
        "features",
        matrix_udf(lambda features: top_tree.locate(transform(features)), "long").alias(
            "cell"
        ),
    )
    subtrees = (
        assigned_df.groupBy("cell")
        .applyInArrow(fit_subtree, "cell long, branch binary")
        .collect()
    )
    return top_tree.grafted(
        {cell: CellTree(*pickle.loads(subtree)) for cell, subtree in subtrees}
    )


def limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest ids in each group of duplicate points. Ties break by id, so no other can be a neighbour.

    Spark applies the limit within each partition before the shuffle, so a heavily duplicated point causes no skew.
    """
    value_expr = "double(value)" if "value" in points.columns else "0D"
    copy_no_expr = "row_number() OVER (PARTITION BY features ORDER BY row_id)"
    ranked_df = points.selectExpr(
        "bigint(row_id) AS row_id",
        "features",
        f"{value_expr} AS value",
        f"{copy_no_expr} AS copy_no",
    )
    return ranked_df.where(f"copy_no <= {k}")


def merge_top_k_neighbors(
    candidates_df: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Merge each query's per-tile neighbour lists and keep the k nearest."""
    return aggregate(
        candidates_df,
        keys,
        neighbors=f"slice(sort_array(flatten(collect_list(neighbors))), 1, {k})",
    )


def make_tile_search_fn(
    k: int, passthrough_columns: list[str]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a `cogroup_in_tiles` function that returns each query's `passthrough_columns` and in-tile `neighbors`."""

    def search(queries: pa.Table, references: pa.Table) -> pa.Table:
        references = references.sort_by("row_id")
        ids, features, values = (
            to_numpy(references[name]) for name in ("row_id", "features", "value")
        )
        required_axes = (
            to_numpy(queries["wanted"]) if "wanted" in queries.column_names else None
        )
        passthrough = queries.select(passthrough_columns).combine_chunks()

        def with_neighbors(rows, query_idx, reference_idx, distances) -> pa.Table:
            neighbor_values = (
                values[reference_idx]
                if required_axes is None
                else features[reference_idx, required_axes[rows[query_idx]]]
            )
            neighbors = pa.StructArray.from_arrays(
                [distances, ids[reference_idx], neighbor_values],
                ["distance", "neighbor_id", "value"],
            )
            neighbor_lists = to_list_array(
                np.bincount(query_idx, minlength=len(rows)), neighbors
            )
            return passthrough.take(rows).append_column("neighbors", neighbor_lists)

        if not (len(queries) and len(references)):
            return with_neighbors(
                np.arange(len(queries)), *np.empty((2, 0), np.int64), np.empty(0)
            )
        batches = find_nearest_in_tile(
            to_numpy(queries["features"]),
            features,
            k,
            to_numpy(queries["radius"]),
            required_axes,
        )
        return pa.concat_tables(with_neighbors(*batch) for batch in batches)

    return search


def replicate_to_cells(
    batch: pa.RecordBatch, assignments: list[tuple[int, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield a copy of the batch's rows for each cell they are assigned to, with `cell` set accordingly."""
    column_index = batch.schema.get_field_index("cell")
    for cell, rows in assignments:
        if len(rows):
            yield batch.take(rows).set_column(
                column_index, "cell", pa.array(np.full(len(rows), cell, dtype=np.int64))
            )


def _assign_initial_cells(
    tree: CellTree, is_occupied: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each query's starting cell. Any non-empty cell is valid, but its own gives the tightest radius."""
    cells = tree.locate(points, guess_missing=True)
    return np.where(is_occupied[cells], cells, np.argmax(is_occupied))


def _compute_cell_stats(references: DataFrame, n_features: int) -> tuple[dict, dict]:
    """Return each non-empty cell's row count and bounding box. A box is unbounded along any axis that has a NaN."""
    min_expr, max_expr = (
        array_of(f"{agg}(features[{i}])" for i in range(n_features))
        for agg in ("min", "max")
    )
    counts, boxes = {}, {}
    for cell, size, *corners in aggregate(
        references, ["cell"], size="count(*)", low=min_expr, high=max_expr
    ).collect():
        # Spark orders NaN above all numbers.
        is_unbounded = np.isnan(corners[1])
        counts[cell] = size
        boxes[cell] = np.where(is_unbounded, -np.inf, corners[0]), np.where(
            is_unbounded, np.inf, corners[1]
        )
    return counts, boxes


def _replicate_to_candidate_cells(
    tree: CellTree, boxes: Mapping, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_candidate_cells(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        initial_cells, points, radii = (
            to_numpy(batch[name]) for name in ("cell", "features", "radius")
        )
        for cell, rows in tree.within_reach(points, radii):
            if cell in boxes:
                sq_dists = np.nansum(
                    (points[rows] - np.clip(points[rows], *boxes[cell])) ** 2, axis=1
                )
                yield cell, rows[
                    (initial_cells[rows] != cell)
                    & (sq_dists <= radii[rows] ** 2 * (1 + DISTANCE_TOLERANCE))
                ]

    for batch in batches:
        yield from replicate_to_cells(batch, find_candidate_cells(batch))
