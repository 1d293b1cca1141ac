"""Helpers for Arrow text batches and ragged NumPy arrays, stored as one flat array plus the length of each segment."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tabassay.functions.sql import quoted

# Processing a batch takes roughly 20 times its text size in memory.
BATCH_BYTES = 2 * 2**20


def id_as_long(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in a `document` struct to avoid column name collisions."""
    return struct(*map(quoted, df.columns)).alias("document")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices start, start + 1, ... of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with at most `max_bytes` in the `text` column. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte length of each. The input must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def segments_to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each segment's raw bytes as one Arrow binary value."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def segments_to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert each segment to one Arrow list value."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return segments_to_lists(values, np.array([len(values)]))


def binary_to_segments(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat values and segment lengths. The inverse of `segments_to_binary`."""
    data, byte_lengths = text_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), byte_lengths // np.dtype(dtype).itemsize
