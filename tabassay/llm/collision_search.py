"""Approximate nearest neighbour search using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Vectors are projected onto random directions, giving one sorted array per projection. A vector collides with a query
when it falls in a window centred on the query's projection. Widening the windows replaces rehashing at a larger
radius (virtual rehashing), and exact distances are computed only for vectors that collide in enough projections.

The corpus is hash-partitioned by id into shards, and the queries into blocks. Each task searches one shard for one
block, so its memory use is bounded regardless of table size or the number of duplicate vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tabassay.functions.matrices import chunk_slices, to_numpy
from tabassay.functions.sql import quoted
from tabassay.session import materialize
from tabassay.settings import SEED

RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Number of queries whose windows are updated together.
QUERIES_PER_BATCH = 128
# Number of vectors per collision-counting batch, sized to fit in the CPU cache.
VECTORS_PER_BATCH = 256
# Initial radius as a fraction of the query's distance from the shard's median, and its lower bound as a fraction of
# the query's magnitude.
FIRST_RADIUS, LEAST_RADIUS = 2.0**-5, 2.0**-30


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for the collision-counting search.

    A window extends `half_width` radii to either side, and the radius grows by a factor of at least `growth` per step.
    `miss_rate` is the probability that a vector exactly one radius away has too few collisions. Closer vectors are
    less likely to be missed.
    """

    projections: int = 192
    half_width: float = 1.4
    growth: float = 1.1
    miss_rate: float = 0.05
    rows_per_shard: int = 8192
    queries_per_block: int = 1024
    seed: int = SEED

    @property
    def least_collisions(self) -> int:
        """The collision threshold: the binomial `miss_rate` quantile of the collision count at one radius."""
        n = self.projections
        p_collision = math.erf(self.half_width / math.sqrt(2))
        cdf = 0.0
        for count in range(n + 1):
            cdf += (
                math.comb(n, count)
                * p_collision**count
                * (1 - p_collision) ** (n - count)
            )
            if cdf > self.miss_rate:
                break
        return max(count, 1)


def find_nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest corpus rows for each query as (query_id, rank, vec_id, score).

    `score` is the exact Euclidean distance in double precision, with ties broken by the smaller id. A query never
    matches its own id, and returns all candidates if there are fewer than `k`. Only vectors of the same dimension are
    compared. Rows are dropped if their id is null or their vector is null, empty, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    corpus, queries = (
        materialize(_select_valid_vectors(df, id_column, vector_column))
        for df in (corpus, queries)
    )
    n_shards = max(1, math.ceil(corpus.count() / settings.rows_per_shard))
    n_blocks = max(1, math.ceil(queries.count() / settings.queries_per_block))

    def partition_and_replicate(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ):
        return df.selectExpr(
            "id",
            "vector",
            "size(vector) AS dimensions",
            f"int(pmod(xxhash64(id), {n_partitions})) AS {partition_column}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_column}",
        ).groupBy("dimensions", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return RESULT_SCHEMA.empty_table()
        index = CollisionIndex(
            to_numpy(shard["id"]), to_numpy(shard["vector"]), settings
        )
        query_ids = to_numpy(block["id"])
        ids, distances = zip(*index.search(query_ids, to_numpy(block["vector"]), k))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbor_ids) for neighbor_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
            schema=RESULT_SCHEMA,
        )

    shard_results = (
        partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks)
        .cogroup(partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class CollisionIndex:
    """Index over one shard, storing the sorted projections and each vector's rank in every projection.

    `verified` counts the exact distances computed.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        settings: SearchSettings = SearchSettings(),
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._threshold = settings.least_collisions
        self._directions = np.random.default_rng(settings.seed).normal(
            size=(settings.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._ranks = np.empty(order.T.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks.T, order, np.arange(len(ids)), axis=1)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and distances of the `k` nearest verified vectors for each query, in order."""
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            yield from self._sweep(query_ids[batch], queries[batch], k)

    def _sweep(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Widen each query's windows until `k` verified vectors lie within its radius, or none is left to verify."""
        centres = queries @ self._directions.T
        median_distances = np.median(
            np.abs(centres - self._sorted[:, len(self._ids) // 2]), axis=1
        )
        radii = np.fmax(
            FIRST_RADIUS * median_distances,
            LEAST_RADIUS * np.abs(queries).max(axis=1) + np.finfo(float).tiny,
        )
        is_pending = query_ids[:, None] != self._ids
        top_k = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        is_active = np.ones(len(queries), bool)
        while is_active.any():
            half_widths = self._settings.half_width * radii[:, None]
            lows = self._places(centres - half_widths, "left")
            highs = self._places(centres + half_widths, "right")
            for q in np.flatnonzero(is_active):
                collisions = self._collisions(lows[q], highs[q])
                candidates = np.flatnonzero(
                    is_pending[q]
                    & ((collisions >= self._threshold) | np.isinf(radii[q]))
                )
                is_pending[q, candidates] = False
                top_k[q] = self._verify(queries[q], candidates, top_k[q], k)
                is_active[q] = (
                    is_pending[q].any()
                    and np.count_nonzero(top_k[q][1] <= radii[q]) < k
                )
                radii[q] *= self._growth(collisions, k)
        return top_k

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion index of each query's value in each sorted projection."""
        indices = [
            np.searchsorted(projection, column, side)
            for projection, column in zip(self._sorted, values.T)
        ]
        return np.column_stack(indices).astype(self._ranks.dtype)

    def _collisions(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls inside the window.

        Ranks below a window wrap around to large values in the unsigned subtraction, so one comparison is enough.
        """
        starts, widths = (
            np.tile(values, (VECTORS_PER_BATCH, 1)) for values in (lows, highs - lows)
        )
        in_window = np.empty(self._ranks.shape, bool)
        for batch in chunk_slices(len(self._ids), VECTORS_PER_BATCH):
            ranks = self._ranks[batch]
            np.less(
                ranks - starts[: len(ranks)], widths[: len(ranks)], out=in_window[batch]
            )
        return np.einsum(
            "ij->i", in_window.view(np.uint8), dtype=np.min_scalar_type(len(lows))
        ).astype(np.int32)

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        ids = np.append(top_k[0], self._ids[candidates])
        distances = np.append(
            top_k[1], np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
        )
        nearest = np.lexsort((ids, distances))[:k]
        return ids[nearest], distances[nearest]

    def _growth(self, collisions: np.ndarray, k: int) -> float:
        """Return the factor by which to grow the radius.

        Collision counts grow at most linearly with the radius, so radii too small to yield `k` candidates are skipped.
        """
        kth = -min(k, len(collisions))
        return max(
            self._settings.growth,
            self._threshold / (np.partition(collisions, kth)[kth] + 1),
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.selectExpr(
            f"bigint({quoted(id_column)}) AS id",
            f"CAST({quoted(vector_column)} AS array<double>) AS vector",
        )
        .where(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
