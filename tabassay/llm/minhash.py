"""Shingling, MinHash signatures, and the approximate and exact similarity checks for near-duplicate texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, substring, xxhash64

from tabassay.llm.batches import (
    segments_to_binary,
    slice_by_size,
    segments_to_lists,
    lengths_to_offsets,
    segment_sums,
    binary_to_segments,
    split_text_batches,
)
from tabassay.llm.words import split_words
from tabassay.settings import SEED

# Maximum false negative rate of signature verification for pairs at the threshold.
SIGNATURE_MISS_RATE = 1e-9
# Sized so that a batch stays in the CPU cache while all hash functions are applied to it.
SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection over shingles of `shingle_words` words.

    Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least `threshold`. With the default
    bands, LSH misses one in eight million pairs at similarity 0.8, and one in 10^10 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 5
    seed: int = SEED

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values. A pair with fewer is almost surely below the threshold."""
        n, p, cdf = self.n_hashes, self.threshold, 0.0
        for count in range(n + 1):
            cdf += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if cdf > SIGNATURE_MISS_RATE:
                break
        return count

    def reaches_threshold[T: (Column, np.ndarray)](
        self, intersection_size: T, union_size: T
    ) -> T:
        """Check Jaccard similarity against the threshold, using integer arithmetic so that the bound is inclusive."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return intersection_size * denominator >= union_size * numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes and their count. A too-short text is a single shingle."""
        words = split_words(texts)
        n_partial = np.clip(words.per_text, 1, self.shingle_words) - 1
        is_complete = words.positions() >= np.repeat(n_partial, words.per_text)
        shingles = words.ngrams(self.shingle_words)[is_complete].view(np.int64)
        sizes = words.per_text - n_partial
        offsets = lengths_to_offsets(sizes)
        for segment in np.split(shingles, offsets[1:-1]):
            segment.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], segment_sums(is_first, sizes)

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under every universal hash function (a * x + b) mod 2^32. Empty sets get zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes), dtype="u4"
        )
        non_empty = np.flatnonzero(sizes)
        offsets = lengths_to_offsets(sizes[non_empty])
        minima = np.zeros((self.n_hashes, len(non_empty)), np.uint32)
        for span in slice_by_size(sizes[non_empty], SHINGLES_PER_BATCH):
            values = shingles[offsets[span.start] : offsets[span.stop]].astype(
                np.uint32
            )
            starts = offsets[span] - offsets[span.start]
            hashed = np.empty_like(values)
            for row, multiplier, increment in zip(minima, multipliers | 1, increments):
                np.multiply(values, multiplier, out=hashed)
                hashed += increment
                row[span] = np.minimum.reduceat(hashed, starts)
        signatures = np.zeros((len(sizes), self.n_hashes), np.uint32)
        signatures[non_empty] = minima.T
        return signatures

    def sketch_table(self, texts: DataFrame) -> DataFrame:
        """Replace `text` in (doc_id, text_hash, text) with `n_shingles`, the shingle set's `digest` and `signature`."""

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                shingles, sizes = self.shingle_sets(batch["text"])
                signatures = self.signatures(shingles, sizes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text_hash": batch["text_hash"],
                        "n_shingles": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(segment)
                            for segment in np.split(shingles, np.cumsum(sizes)[:-1])
                        ],
                        "signature": segments_to_binary(
                            signatures.ravel(), np.full(len(sizes), self.n_hashes)
                        ),
                    }
                )

        return texts.mapInArrow(
            compute_sketches,
            "doc_id long, text_hash long, n_shingles long, digest binary, signature binary",
        )

    def set_table(self, texts: DataFrame) -> DataFrame:
        """Map (doc_id, text) to (doc_id, shingles), where `shingles` is the full shingle set."""

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sets = segments_to_lists(*self.shingle_sets(batch["text"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

        return texts.select("doc_id", "text").mapInArrow(
            compute_shingles, "doc_id long, shingles array<long>"
        )

    def buckets(self, signature_col: str) -> Column:
        """Return an array of LSH bucket keys, one hash per band of the signature."""
        band_bytes = 4 * self.rows_per_band
        bands = (
            substring(signature_col, i * band_bytes + 1, band_bytes)
            for i in range(self.bands)
        )
        return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))

    def signatures_agree(self, left_col: str, right_col: str) -> Column:
        min_matches = self.least_agreement

        @arrow_udf("boolean")
        def has_enough_matches(left: pa.Array, right: pa.Array) -> pa.Array:
            matches = (
                binary_to_segments(left, np.uint32)[0]
                == binary_to_segments(right, np.uint32)[0]
            )
            return pa.array(
                matches.reshape(-1, self.n_hashes).sum(axis=1) >= min_matches
            )

        return has_enough_matches(left_col, right_col)

    def sets_match(self, left_col: str, right_col: str) -> Column:
        @arrow_udf("boolean")
        def meets_jaccard_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
            intersection_sizes, total_sizes = np.zeros((2, len(left)), np.int64)
            for i, (a, b) in enumerate(zip(left, right)):
                intersection_sizes[i] = len(
                    np.intersect1d(
                        a.values.to_numpy(), b.values.to_numpy(), assume_unique=True
                    )
                )
                total_sizes[i] = len(a) + len(b)
            return pa.array(
                self.reaches_threshold(
                    intersection_sizes, total_sizes - intersection_sizes
                )
            )

        return meets_jaccard_threshold(left_col, right_col)
