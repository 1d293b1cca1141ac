"""Compute corpus-wide counts of 64-bit keys and return them to the text blocks that contain those keys.

Counts are pre-aggregated per block, so even a hot key contributes only one entry per block. Each block's sorted keys
are range-partitioned into spans of the key space, and each span is summed across blocks. The totals are shuffled back
in key order, so the keys themselves can be omitted. If there are too many blocks for a single shuffle, groups of blocks
are first merged per span and the algorithm recurses on the groups. This caps the number of parts per group at a fixed
fan-out and keeps its key count close to that of one block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tabassay.llm.storage import checkpoint_to_parquet
from tabassay.llm.words import SortedKeys

BLOCK_COUNTS_SCHEMA = "block long, span long, keys binary, counts binary"
TOTALS_SCHEMA = "block long, span long, totals binary"
FAN_OUT_BITS = 10
# At the last level, a span holds up to this many blocks' worth of keys, giving fewer and larger parts to shuffle.
BLOCKS_PER_SPAN = 4


def compute_global_counts(
    counts_df: DataFrame, n_blocks: int, fan_out_bits: int = FAN_OUT_BITS
) -> DataFrame:
    """Map each block's (block, keys, counts) row to a (block, totals) row with each key's count across all blocks.

    Keys must be distinct within a block and encoded with `compress_sorted_keys`. Counts and totals use `compress_ints`.
    """
    return _compute_span_totals(
        counts_df.withColumn("span", lit(0).cast("long")), n_blocks, 0, fan_out_bits
    ).drop("span")


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, byte-shuffling them first so that small values compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def compress_sorted_keys(keys: np.ndarray) -> bytes:
    return compress_ints(np.diff(keys, prepend=np.uint64(0)))


def decompress_sorted_keys(compressed: pa.Scalar) -> np.ndarray:
    return np.cumsum(decompress_ints(compressed).view(np.uint64))


def _compute_span_totals(
    counts_df: DataFrame, n_blocks: int, span_bits: int, fan_out_bits: int
) -> DataFrame:
    """Compute global totals for rows that each cover one span: the keys whose top `span_bits` bits equal `span`."""
    n_groups = math.ceil(n_blocks / 2**fan_out_bits)
    split_bits = (
        fan_out_bits
        if n_groups > 1
        else max(1, ((n_blocks - 1) // BLOCKS_PER_SPAN).bit_length())
    )
    parts_df = counts_df.mapInArrow(
        lambda batches: _split_by_key_prefix(batches, span_bits + split_bits),
        BLOCK_COUNTS_SCHEMA,
    )
    if n_groups <= 1:
        totals_df = parts_df.groupBy("span").applyInArrow(
            lambda parts: _lookup_totals(parts, None), TOTALS_SCHEMA
        )
    else:
        parts_df = checkpoint_to_parquet(
            parts_df.withColumn("team", pmod(xxhash64("block"), lit(n_groups)))
        )
        merged_df = parts_df.groupBy("team", "span").applyInArrow(
            _merge_counts, BLOCK_COUNTS_SCHEMA
        )
        group_totals_df = checkpoint_to_parquet(
            _compute_span_totals(
                merged_df, n_groups, span_bits + split_bits, fan_out_bits
            )
        )
        totals_df = (
            parts_df.groupBy("team", "span")
            .cogroup(group_totals_df.groupBy("block", "span"))
            .applyInArrow(_lookup_totals, TOTALS_SCHEMA)
        )
    with_parent_span_df = totals_df.withColumn("whole", shiftright("span", split_bits))
    return with_parent_span_df.groupBy("block", "whole").applyInArrow(
        _concat_totals, TOTALS_SCHEMA
    )


def _split_by_key_prefix(
    batches: Iterator[pa.RecordBatch], span_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, compressed_keys, compressed_counts in zip(
            batch["block"], batch["keys"], batch["counts"]
        ):
            keys = decompress_sorted_keys(compressed_keys)
            spans = (keys >> np.uint64(64 - span_bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(spans, prepend=-1))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(starts)),
                    "span": spans[starts],
                    "keys": [
                        compress_sorted_keys(part)
                        for part in np.split(keys, starts[1:])
                    ],
                    "counts": [
                        compress_ints(part)
                        for part in np.split(
                            decompress_ints(compressed_counts), starts[1:]
                        )
                    ],
                }
            )


def _sum_counts_by_key(parts: pa.Table) -> tuple[SortedKeys, np.ndarray, list[int]]:
    """Return the keys of all parts, the summed count per distinct key, and the number of keys in each part."""
    keys = SortedKeys.of(
        np.concatenate([decompress_sorted_keys(part) for part in parts["keys"]])
    )
    counts = [decompress_ints(part) for part in parts["counts"]]
    return keys, keys.sums(np.concatenate(counts)), [len(part) for part in counts]


def _merge_counts(parts: pa.Table) -> pa.Table:
    keys, sums, _ = _sum_counts_by_key(parts)
    merged = {
        "keys": [compress_sorted_keys(keys.distinct)],
        "counts": [compress_ints(sums)],
    }
    return pa.table({"block": parts["team"][:1], "span": parts["span"][:1], **merged})


def _lookup_totals(parts: pa.Table, group_totals: pa.Table | None) -> pa.Table:
    """Return the totals for each part's keys, from `group_totals` if given, otherwise by summing across `parts`."""
    keys, sums, sizes = _sum_counts_by_key(parts)
    totals = keys.spread(
        sums if group_totals is None else decompress_ints(group_totals["totals"][0])
    )
    compressed_totals = [
        compress_ints(part) for part in np.split(totals, np.cumsum(sizes)[:-1])
    ]
    return pa.table(
        {"block": parts["block"], "span": parts["span"], "totals": compressed_totals}
    )


def _concat_totals(span_totals: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [decompress_ints(part) for part in span_totals.sort_by("span")["totals"]]
    )
    return pa.table(
        {
            "block": span_totals["block"][:1],
            "span": span_totals["whole"][:1],
            "totals": [compress_ints(totals)],
        }
    )
