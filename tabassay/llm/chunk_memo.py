"""Cache token ids so that each distinct word is tokenized once.

Tokens never cross certain boundaries, such as the start of a word. The chunks between those boundaries repeat so
often that, with caching, only about a tenth of the text reaches the tokenizer.
"""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tabassay.llm.batches import segments_to_binary, lengths_to_offsets, segment_indices

# The cache is cleared when it exceeds either limit, which keeps it under 200 MB.
MAX_CHUNKS, MAX_IDS = 2**20, 2**23


class ChunkCache:
    """Memoizes `tokenize`, which maps an array of chunks to their concatenated token ids and per-chunk token counts."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        max_chunks: int = MAX_CHUNKS,
    ):
        self._tokenize = tokenize
        self._max_chunks = max_chunks
        self._forget()

    def encode(
        self, data: np.ndarray, sizes: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text.

        `data` holds the UTF-8 bytes of the texts and `sizes` their byte lengths. `split_mask` marks the bytes that
        start a chunk.
        """
        text_offsets = lengths_to_offsets(sizes)
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = segments_to_binary(data, np.diff(boundaries)).dictionary_encode()
        entries = self._entries_of(chunks.dictionary)
        starts = self._offsets[entries]
        codes = chunks.indices.to_numpy()
        lengths = (self._offsets[entries + 1] - starts)[codes]
        ids = self._ids[segment_indices(starts[codes], lengths)]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        )

    def _entries_of(self, chunks: pa.Array) -> np.ndarray:
        if len(self._entries) > self._max_chunks or len(self._ids) > MAX_IDS:
            self._forget()
        keys = chunks.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, keys, repeat(-1)), np.int64, len(chunks)
        )
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            ids, lengths = self._tokenize(chunks.take(misses).cast(pa.string()))
            entries[misses] = len(self._entries) + np.arange(len(misses))
            self._entries.update(zip(keys[misses], entries[misses].tolist()))
            self._offsets = np.append(
                self._offsets, len(self._ids) + np.cumsum(lengths)
            )
            self._ids = np.append(self._ids, ids.astype(np.uint32))
        return entries

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)


def broadcast_cached_loader[T](
    spark: SparkSession, factory: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a loader that tasks call to get the object built from its bytes.

    The file only needs to exist on the driver. Each Python worker caches the object on the broadcast value, so all
    tasks in that worker share its chunk cache. Losing the cached object costs time but does not affect results.
    """
    with open(path, "rb") as file:
        broadcast = spark.sparkContext.broadcast({"file": file.read()})

    def load() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["file"])
        return cache["built"]

    return load
