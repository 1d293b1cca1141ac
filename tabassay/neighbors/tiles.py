"""Cogrouping of each cell's queries and reference points into balanced tasks of bounded size."""

import math
from collections.abc import Callable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast

from tabassay.functions.frames import create_local_df, task_count

# A cell with more reference points or queries than this is split into a grid of tiles.
ROWS_PER_TILE = 150_000
MIN_ROWS_PER_TASK = 1_500


def count_by_cell(rows: DataFrame) -> dict[int, int]:
    """Collect the row count of each cell. The result is bounded by the number of cells in the tree."""
    return dict(rows.groupBy("cell").count().collect())


def apply_in_tiles(
    references: DataFrame,
    reference_counts: Mapping[int, int],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to the reference points of each `cell`, splitting oversized cells into several tiles."""
    partitioner = _TilePartitioner(
        references.sparkSession, dict.fromkeys(reference_counts, 1), reference_counts
    )
    return partitioner.tiled(references, "resident", "visitor").applyInArrow(
        lambda tile: func(tile), schema
    )


def cogroup_in_tiles(
    queries: DataFrame,
    references: DataFrame,
    reference_counts: Mapping[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func(queries, references)` per tile, pairing each query with each reference in its `cell` exactly once.

    Both DataFrames must have `cell` and `row_id`. An oversized side is salted with a hash of the id and the other side
    is replicated to each part, so neither dense regions nor duplicate queries skew a single task.
    """
    query_counts = {
        cell: count
        for cell, count in count_by_cell(queries).items()
        if cell in reference_counts
    }
    partitioner = _TilePartitioner(queries.sparkSession, query_counts, reference_counts)
    cogrouped = partitioner.tiled(queries, "visitor", "resident").cogroup(
        partitioner.tiled(references, "resident", "visitor")
    )
    return cogrouped.applyInArrow(func, schema)


class _TilePartitioner:
    """Numbers the tiles of all cells by descending cell query count and assigns them to partitions round-robin."""

    def __init__(
        self,
        spark: SparkSession,
        query_counts: Mapping[int, int],
        reference_counts: Mapping[int, int],
    ):
        max_queries_per_core = (
            1.5 * sum(query_counts.values()) / spark.sparkContext.defaultParallelism
        )
        queries_per_tile = min(
            ROWS_PER_TILE, max(MIN_ROWS_PER_TASK, max_queries_per_core)
        )
        shapes = [
            (
                cell,
                math.ceil(query_counts[cell] / queries_per_tile),
                math.ceil(reference_counts[cell] / ROWS_PER_TILE),
            )
            for cell in sorted(
                query_counts,
                key=lambda cell: (-query_counts[cell], -reference_counts[cell], cell),
            )
        ]
        tile_offsets = accumulate(
            (query_parts * ref_parts for _, query_parts, ref_parts in shapes), initial=0
        )
        self.table = create_local_df(
            spark,
            [(*shape, offset) for shape, offset in zip(shapes, tile_offsets)],
            "cell long, visitor_parts int, resident_parts int, first_tile int",
        )
        n_rows = sum(
            query_counts[cell] * ref_parts + reference_counts[cell] * query_parts
            for cell, query_parts, ref_parts in shapes
        )
        self.partitions = task_count(spark, n_rows, MIN_ROWS_PER_TASK, ROWS_PER_TILE)

    def tiled(self, side: DataFrame, own: str, other: str) -> GroupedData:
        # Without fillna, Spark's pre-join null filter would evaluate the cell UDF twice, in two Python workers per task.
        salted_df = (
            side.fillna(-1, ["cell"])
            .join(broadcast(self.table), "cell")
            .selectExpr(
                "*",
                f"int(pmod(xxhash64(row_id, 'tile'), {own}_parts)) AS {own}_part",
                f"explode(sequence(0, {other}_parts - 1)) AS {other}_part",
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        tiled_df = salted_df.selectExpr(
            *(f"{name} AS {name}" for name in side.columns),
            "first_tile + visitor_part * resident_parts + resident_part AS tile",
        )
        return tiled_df.repartitionById(self.partitions, "tile").groupBy("tile")
