"""Tokenize a batch of texts into lowercase words and word n-grams, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabassay.llm.batches import (
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    text_bytes,
)

# Odd multipliers from the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened word hashes of a batch of texts, in order, and the word count of each text."""

    hashes: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return segment_indices(np.zeros_like(self.per_text), self.per_text)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values, grouped by text."""
        return np.bincount(self.owners(), values, len(self.per_text))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word values by one within each text, using `fill_value` for the first word."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.per_text)[:-1][self.per_text > 0]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram of length `order` ending at each word. N-grams are truncated at the start of a text."""
        keys = self.hashes
        for _ in range(order - 1):
            keys = mix64(self.previous(keys, 0) * GOLDEN_RATIO + self.hashes)
        return keys

    def repeats(self, keys: "SortedKeys") -> np.ndarray:
        """Given one hash per word, count the occurrences of each hash within that word's text."""
        is_first = np.diff(self.owners()[keys.order], prepend=-1) != 0
        is_first[lengths_to_offsets(keys.counts)[:-1]] = True
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
        return keys._replace(counts=counts).spread(counts)


class SortedKeys(NamedTuple):
    """The `distinct` hashes in ascending order, their `counts`, and the stable argsort `order` of the input."""

    distinct: np.ndarray
    counts: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "SortedKeys":
        """Sort and group hashes.

        Packing each index into the low bits and sorting is several times faster than `argsort`. The result is almost
        sorted, and a second sort fixes any keys left out of order.
        """
        index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
        order = (
            np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        sorted_keys = keys[order]
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            correction = np.argsort(sorted_keys, kind="stable")
            order = order[correction]
            sorted_keys = sorted_keys[correction]
        starts = np.flatnonzero(
            np.append(len(keys) > 0, sorted_keys[1:] != sorted_keys[:-1])
        )
        return cls(sorted_keys[starts], np.diff(starts, append=len(keys)), order)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values, one per input hash, grouped by distinct hash."""
        return segment_sums(values[self.order], self.counts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map one value per distinct hash back to the original input positions."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.counts)
        return expanded


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace. `texts` must not contain nulls."""
    data, byte_lengths = text_bytes(pc.ascii_lower(texts))
    text_offsets = lengths_to_offsets(byte_lengths)
    padded = np.append(
        np.insert(data, text_offsets[:-1], ord(" ")), np.full(8, ord(" "), np.uint8)
    )
    is_space = (padded == ord(" ")) | ((padded >= ord("\t")) & (padded <= ord("\r")))
    boundaries = np.flatnonzero(is_space[:-1] != is_space[1:]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    word_counts = np.diff(
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    )
    return Words(_hash_spans(padded, starts, ends - starts), word_counts)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= MIX_FIRST
    keys ^= keys >> np.uint64(27)
    keys *= MIX_SECOND
    keys ^= keys >> np.uint64(31)
    return keys


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, mixing each chunk with the number of bytes remaining.

    `data` must extend at least 7 bytes past the last span.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[pos] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = 8 * segment_indices(np.ones_like(extra_chunks), extra_chunks)
    span_idx = np.repeat(long_spans, extra_chunks)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes
