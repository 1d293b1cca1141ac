"""A succinct bit vector with vectorized rank and select queries."""

import numpy as np

from tabassay.llm.batches import lengths_to_offsets

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
QUERIES_PER_BATCH = 2**15


def pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


class BitVector:
    """Bits serialized by `pack_bits`, indexed by a cumulative popcount per block at 12.5% space overhead."""

    def __init__(self, packed: bytes):
        padding = bytes(BLOCK_BITS // 8 - len(packed) % (BLOCK_BITS // 8))
        self._blocks = np.frombuffer(packed + padding, "<u8").reshape(
            -1, WORDS_PER_BLOCK
        )
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        words = self._blocks.ravel()[positions >> 6]
        return (words >> (positions & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        return np.concatenate([self._rank(batch) for batch in _steps(positions)])

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        return np.concatenate(
            [self._select(bit, block_ranks, batch) for batch in _steps(ranks)]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64)
        ]
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def _select(
        self, bit: bool, block_ranks: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        remaining = ranks - block_ranks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        is_skipped = np.cumsum(counts, axis=1) <= remaining[:, None]
        word_index = is_skipped.sum(axis=1)
        word = words[np.arange(len(ranks)), word_index]
        remaining = remaining - (counts * is_skipped).sum(axis=1)
        bit_offset = np.zeros(len(ranks), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            bit_offset += width * (
                np.bitwise_count(word & LOW_BIT_MASKS[bit_offset + width]) <= remaining
            )
        return block * BLOCK_BITS + word_index * 64 + bit_offset


def _steps(queries: np.ndarray) -> list[np.ndarray]:
    return np.split(queries, range(QUERIES_PER_BATCH, len(queries), QUERIES_PER_BATCH))
