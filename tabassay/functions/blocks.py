"""Rows packed into NumPy blocks, for iterative algorithms that scan the same table many times.

Each pass maps every block to a small statistic on its executor and merges the statistics with a tree reduction. This
is the only module that uses RDDs: cached blocks stay in NumPy form between passes, and DataFrames have no tree
reduction for matrices. Lost blocks are recomputed from the source DataFrame.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tabassay.functions.matrices import chunk_slices, to_numpy

BLOCK_BYTES = 8 * 2**20
# Maximum number of partial results merged by one reducer, and maximum collected to the driver per pass.
FAN_IN, MOST_COLLECTED = 64, 8


def add(first: Any, second: Any) -> Any:
    """Add numbers or arrays, or identically shaped lists of them element-wise."""
    if isinstance(first, (tuple, list)):
        return [add(left, right) for left, right in zip(first, second)]
    return first + second


class Blocks:
    """A distributed collection of tuples of arrays. Callbacks receive a block's arrays as positional arguments.

    Each block is keyed by its origin, the id of its source partition. Partial results are merged in that order, so
    floating-point rounding does not depend on how blocks are later assigned to tasks.
    """

    def __init__(
        self, rdd: RDD, n_source_partitions: int, nearest_cache: RDD | None = None
    ):
        self._rdd = rdd
        self._nearest_cache = nearest_cache
        self._partitions = rdd.getNumPartitions()
        self._n_origins = n_source_partitions

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Pack a DataFrame of numeric and numeric-array columns into blocks, with one array per column."""
        return cls._numbered(
            df.mapInArrow(_pack_blocks, "block binary").rdd.map(
                lambda row: pickle.loads(row.block)
            )
        )

    def cache(self, compress: bool = True) -> "Blocks":
        self._rdd.persist(
            StorageLevel.MEMORY_AND_DISK
            if compress
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._nearest_cache = self._rdd
        return self

    def release(self) -> None:
        self._rdd.unpersist()

    def map(self, func: Callable[..., tuple]) -> "Blocks":
        return self._derived(self._rdd.mapValues(lambda block: func(*block)))

    def coalesce(self, n_partitions: int) -> "Blocks":
        """Coalesce the blocks into at most `n_partitions` partitions."""
        return self._derived(self._rdd.coalesce(n_partitions))

    def cut(self, max_rows: int) -> "Blocks":
        """Split into blocks of at most `max_rows` rows, for operations that make each row much wider."""
        return self._derived(
            self._rdd.flatMapValues(
                lambda block: (
                    tuple(array[chunk] for array in block)
                    for chunk in chunk_slices(len(block[0]), max_rows)
                )
            )
        )

    def reduce(
        self,
        statistic_fn: Callable[..., Any],
        merge_fn: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Aggregate all rows in one pass, merging results in block order. Return None if there are no rows."""

        def combine(first, second):
            if first is None or second is None:
                return second if first is None else first
            return merge_fn(first, second)

        def reduce_by_source_partition(blocks: Iterable[tuple]) -> Iterator[tuple]:
            for partition_id, group in groupby(blocks, itemgetter(0)):
                yield partition_id, reduce(
                    combine, (statistic_fn(*block) for _, block in group), None
                )

        def merge_in_order(partials: Iterable[tuple]) -> Any:
            return reduce(
                combine,
                (value for _, value in sorted(partials, key=itemgetter(0))),
                None,
            )

        partials, n_partials = (
            self._rdd.mapPartitions(reduce_by_source_partition),
            self._n_origins,
        )
        while n_partials > MOST_COLLECTED:
            n_partials = math.ceil(n_partials / FAN_IN)
            grouped = partials.partitionBy(n_partials, lambda idx: idx // FAN_IN)
            partials = grouped.mapPartitionsWithIndex(
                lambda idx, partition: [(idx, merge_in_order(partition))]
            )
        return merge_in_order(self._collect(partials))

    def sum_by_key(self, statistics_fn: Callable[..., Iterable[tuple]]) -> "Blocks":
        """Sum the (key, statistic) pairs of all blocks by key. The totals stay distributed, one block per key."""
        pairs = self._rdd.values().flatMap(lambda block: statistics_fn(*block))
        return self._numbered(pairs.reduceByKey(add, max(self._partitions, 1)))

    def sum_for_each(
        self,
        items: Sequence,
        statistic_fn: Callable[[Any, list[tuple]], np.ndarray],
        finalize_fn: Callable[[Any, np.ndarray], Any],
        min_groups: int = 1,
    ) -> list:
        """For each item, sum `statistic_fn` across partitions and collect only the result of `finalize_fn`.

        Items are assigned to groups round-robin, with one task per group and partition, to keep all cores busy.
        """
        sc = self._rdd.context
        n_partitions = self._partitions
        n_groups = min(
            len(items), max(min_groups, math.ceil(sc.defaultParallelism / n_partitions))
        )

        def compute_statistics(
            task_id: int, blocks: Iterator[tuple]
        ) -> Iterator[tuple]:
            blocks = [block for _, block in blocks]
            return (
                (i, statistic_fn(items[i], blocks))
                for i in range(task_id // n_partitions, len(items), n_groups)
            )

        replicated = sc.union([self._rdd] * n_groups) if n_groups > 1 else self._rdd
        totals = replicated.mapPartitionsWithIndex(compute_statistics).reduceByKey(
            partial(np.add, dtype=float), n_groups
        )
        results = dict(
            self._collect(
                totals.map(lambda pair: (pair[0], finalize_fn(items[pair[0]], pair[1])))
            )
        )
        return [results[i] for i in range(len(items))]

    @classmethod
    def _numbered(cls, blocks: RDD) -> "Blocks":
        keyed_rdd = blocks.mapPartitionsWithIndex(
            lambda idx, partition: ((idx, block) for block in partition)
        )
        return cls(keyed_rdd, blocks.getNumPartitions())

    def _derived(self, rdd: RDD) -> "Blocks":
        return Blocks(rdd, self._n_origins, self._nearest_cache)

    def _collect(self, totals: RDD) -> list:
        """Collect a pass's results and delete its shuffle files, which otherwise accumulate until garbage collection.

        Spark cleans up every shuffle back to the nearest cached ancestor. Cleanup is skipped if there is none, as it
        would also delete the source DataFrame's shuffle files.
        """
        collected = totals.collect()
        if self._nearest_cache is not None and self._nearest_cache.is_cached:
            totals.cleanShuffleDependencies(blocking=True)
        return collected


def create_block_rng(row_ids: np.ndarray, *seeds: int) -> np.random.Generator:
    """Create a random generator that is seeded per block and deterministic across task retries."""
    return np.random.default_rng([int(row_ids[0]) % 2**64, *seeds])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = tuple(
            to_numpy(column) for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= BLOCK_BYTES:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)
