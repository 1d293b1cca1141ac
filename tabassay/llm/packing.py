"""Pack tokenised documents into fixed-length training sequences, with little padding and few document splits.

Each document fills as many full sequences as it can, and its remainder stays in one piece. Each task bin-packs these
pieces by multiway differencing, one bounded group of documents at a time, so tokens are never shuffled. Pieces are
split further only when they pack poorly, for example when all are just over half a sequence long. To mix sources
within sequences, repartition the documents by a hash of their id first.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabassay.llm.batches import (
    segments_to_binary,
    segments_to_lists,
    id_as_long,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    text_or_empty,
)
from tabassay.llm.byte_bpe import TextEncoder
from tabassay.llm.chunk_memo import broadcast_cached_loader
from tabassay.llm.differencing import pack_windows

PIECE_SCHEMA = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
TOKENS_PER_GROUP = 2**23


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    tokens_per_group: int = TOKENS_PER_GROUP,
    least_fill: float = 0.98,
) -> DataFrame:
    """Return one row per packed sequence: a unique `sequence_id`, `n_tokens` before padding, `ids` and `pieces`.

    `ids` holds little-endian uint32 token ids, padded to `capacity` unless `n_tokens` is a power of two. Each piece
    covers `length` tokens from position `start` of document `doc_id` and is placed at `offset` in the sequence.
    `doc_tokens` is the document's length including `end_id`. Every token is in exactly one piece. For any document
    lengths, a group uses at most one more sequence than it would at a fill ratio of `least_fill`.

    A null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are packed like any other.
    The result depends on input partitioning but not on row order within partitions, so task retries are deterministic.
    """
    if not 0 < least_fill <= 1:
        raise ValueError("least_fill must be above 0 and at most 1")
    get_encoder = broadcast_cached_loader(
        documents.sparkSession, TextEncoder, tokenizer_file
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, lengths in get_encoder().encode_groups(
            batches, end_id, tokens_per_group
        ):
            yield _pack_group(doc_ids, token_ids, lengths, capacity, pad_id, least_fill)

    texts = documents.select(id_as_long(), text_or_empty()).sortWithinPartitions(
        "doc_id", "text"
    )
    sequences = texts.mapInArrow(
        pack_partition, f"n_tokens long, ids binary, pieces array<{PIECE_SCHEMA}>"
    )
    return sequences.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def redistribute_excess_windows(
    windows: Sequence[Sequence[int]],
    sizes: Sequence[int],
    capacity: int,
    max_windows: int,
) -> list[list[tuple[int, int, int]]]:
    """Repack items into at most `max_windows` windows and return each window's (item, start, length) parts.

    The remaining windows must have room for all items. The least-loaded windows are removed, and their items move to
    the windows with the most free space. An item is split only when it fills a window, so there is at most one split
    per window.
    """
    loads = [sum(sizes[item] for item in items) for items in windows]
    open_windows = deque(sorted(range(len(windows)), key=loads.__getitem__))
    excess_windows = [
        windows[open_windows.popleft()] for _ in range(len(windows) - max_windows)
    ]
    parts = {
        idx: [(item, 0, sizes[item]) for item in windows[idx]]
        for idx in sorted(open_windows)
    }
    for item in chain.from_iterable(excess_windows):
        start = 0
        while start < sizes[item]:
            idx = open_windows[0]
            length = min(sizes[item] - start, capacity - loads[idx])
            parts[idx].append((item, start, length))
            start, loads[idx] = start + length, loads[idx] + length
            if loads[idx] == capacity:
                open_windows.popleft()
    return list(parts.values())


def _pack_group(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    pad_id: int,
    least_fill: float,
) -> pa.RecordBatch:
    pieces_per_doc = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), pieces_per_doc)
    starts = capacity * segment_indices(np.zeros_like(pieces_per_doc), pieces_per_doc)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)

    partial_pieces = np.flatnonzero(lengths < capacity)
    windows = [
        partial_pieces[items]
        for items in pack_windows(lengths[partial_pieces].tolist(), capacity)
    ]
    windows += list(np.flatnonzero(lengths == capacity)[:, None])
    n_target = math.ceil(len(token_ids) / (least_fill * capacity))
    # Saving a single sequence is not worth splitting documents.
    parts = redistribute_excess_windows(
        windows,
        lengths.tolist(),
        capacity,
        n_target if len(windows) > n_target + 1 else len(windows),
    )
    order, part_starts, lengths = np.array(list(chain.from_iterable(parts)), np.int64).T
    doc_indices = doc_indices[order]
    starts = starts[order] + part_starts
    pieces_per_window = np.fromiter(map(len, parts), np.int64)

    loads = segment_sums(lengths, pieces_per_window)
    padded_lengths = np.where(np.bitwise_count(loads) == 1, loads, capacity)
    offsets = lengths_to_offsets(lengths)[:-1] - np.repeat(
        lengths_to_offsets(loads)[:-1], pieces_per_window
    )
    padded_ids = np.full(padded_lengths.sum(), pad_id, "<u4")
    src_offsets = lengths_to_offsets(doc_lengths)[doc_indices] + starts
    dst_offsets = (
        np.repeat(lengths_to_offsets(padded_lengths)[:-1], pieces_per_window) + offsets
    )
    for src, dst, length in zip(
        src_offsets.tolist(), dst_offsets.tolist(), lengths.tolist()
    ):
        padded_ids[dst : dst + length] = token_ids[src : src + length]

    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "offset": offsets,
        }
    )
    return pa.record_batch(
        {
            "n_tokens": loads,
            "ids": segments_to_binary(padded_ids, padded_lengths),
            "pieces": segments_to_lists(pieces.to_struct_array(), pieces_per_window),
        }
    )
