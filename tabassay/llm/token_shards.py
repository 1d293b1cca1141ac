"""Store a tokenised corpus as shards that support random access, counting and search without being fully decoded.

A shard is a Zstandard-compressed Parquet file with a single record: the bit `planes` of a wavelet matrix over its
`n_tokens` token ids, and the `doc_ids` and `doc_lengths` of its documents. Files are committed by Spark's own writer,
so any file system that Spark supports will work, and task retries leave no orphaned files.

Documents are range-partitioned by id. Each shard records its partition id (`part`) and its token offset within that
partition (`part_start`), which is enough for readers to compute its position in the global token stream.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabassay.functions.frames import aggregate
from tabassay.llm.batches import (
    to_single_list_array,
    segments_to_binary,
    slice_by_size,
    id_as_long,
    lengths_to_offsets,
    text_or_empty,
)
from tabassay.llm.byte_bpe import TextEncoder
from tabassay.llm.chunk_memo import broadcast_cached_loader
from tabassay.llm.wavelet_matrix import WaveletMatrix

SHARD_SCHEMA = "part int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, planes array<binary>"
SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
TOKENS_PER_SHARD = 2**23
TOKENS_PER_BATCH = 2**20


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> "TokenShards":
    """Tokenise each text, append `end_id`, and write the token ids to the new directory `path`, ordered by `doc_id`.

    Each shard holds whole documents and about `tokens_per_shard` tokens. Null or empty text encodes to just `end_id`.
    No rows are dropped: null ids sort first, and rows with duplicate ids are ordered by text.
    """
    get_encoder = broadcast_cached_loader(
        documents.sparkSession, TextEncoder, tokenizer_file
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for doc_ids, ids, lengths in get_encoder().encode_groups(
            batches, end_id, tokens_per_shard
        ):
            yield pa.record_batch(
                {
                    "part_start": [tokens_written],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_single_list_array(doc_ids),
                    "doc_lengths": to_single_list_array(lengths),
                    "planes": [WaveletMatrix.build(ids).planes],
                }
            )
            tokens_written += len(ids)

    partitioned_df = documents.select(id_as_long(), text_or_empty()).repartitionByRange(
        "doc_id"
    )
    encoded_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_shards, SHARD_SCHEMA.removeprefix("part int, ")
    )
    shards_df = encoded_df.selectExpr("spark_partition_id() AS part", "*")
    shards_df.write.options(**SHARD_WRITE_OPTIONS).parquet(path)
    return TokenShards(documents.sparkSession, path)


class _Shard(NamedTuple):
    """A loaded shard. `start` is its global token offset: the number of tokens in all preceding shards."""

    start: int
    doc_ids: pa.Array
    doc_lengths: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for a directory of shards. Positions are zero-based offsets into the global token stream."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(path)
        # Collects only one row per write task, and column pruning avoids reading the bit planes.
        partition_sizes = dict(
            sorted(aggregate(self._files, ["part"], n_tokens="sum(n_tokens)").collect())
        )
        self._part_starts = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        self.n_tokens = sum(partition_sizes.values())

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, `start`, `n_tokens`, and `ids` as little-endian uint32 bytes."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.matrix.to_array()
            offsets = lengths_to_offsets(shard.doc_lengths)
            for doc_slice in slice_by_size(shard.doc_lengths, TOKENS_PER_BATCH):
                batch_ids = ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ].astype("<u4")
                lengths = shard.doc_lengths[doc_slice]
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + offsets[doc_slice],
                    "n_tokens": lengths,
                    "ids": segments_to_binary(batch_ids, lengths),
                }

        return self._per_shard(
            self._files,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return (position, token_id) for each distinct in-range position, reading only the relevant partitions."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            shard_positions = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions,
                        [shard.start, shard.start + shard.matrix.length],
                    )
                )
            ]
            yield {
                "position": shard_positions,
                "token_id": shard.matrix.access(shard_positions - shard.start),
            }

        bounds = np.searchsorted(
            unique_positions, [*self._part_starts.values(), self.n_tokens]
        )
        partition_ids = [
            partition_id
            for partition_id, n_positions in zip(self._part_starts, np.diff(bounds))
            if n_positions
        ]
        return self._per_shard(
            self._files.where(self._files.part.isin(partition_ids)),
            lookup_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return (token_id, n) with the occurrence count of each token id. An empty corpus yields no rows."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "n": np.fromiter(map(shard.matrix.count, unique_ids), np.int64),
            }

        return aggregate(
            self._per_shard(self._files, count_tokens, "token_id long, n long"),
            ["token_id"],
            n="sum(n)",
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each occurrence of `token_id` with its global `position` and its `offset` within document `doc_id`."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token_id)
            offsets = lengths_to_offsets(shard.doc_lengths)
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            yield {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

        return self._per_shard(
            self._files, find_occurrences, "position long, doc_id long, offset long"
        )

    def _per_shard(
        self,
        shards_df: DataFrame,
        func: Callable[[_Shard], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        part_starts = self._part_starts

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    start = part_starts[row["part"].as_py()] + row["part_start"].as_py()
                    matrix = WaveletMatrix(
                        row["planes"].as_py(), row["n_tokens"].as_py()
                    )
                    shard = _Shard(
                        start,
                        row["doc_ids"].values,
                        row["doc_lengths"].values.to_numpy(),
                        matrix,
                    )
                    yield from map(pa.record_batch, func(shard))

        return shards_df.mapInArrow(process_batches, schema)
