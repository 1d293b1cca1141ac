"""Wavelet matrix that stores a sequence of ids as one bit plane per bit (Claude, Navarro and Ordonez, 2015).

The first plane holds each id's most significant bit. Each subsequent plane holds the next bit, after stably
partitioning the ids by the previous plane's bit, zeros first. Rank maps a position down through the planes and select
maps it back up, so accessing, counting or locating an id takes one step per plane.
"""

from functools import cached_property

import numpy as np

from tabassay.llm.bit_vector import BitVector, pack_bits

# Number of ids reordered per chunk, sized to keep the indices in the CPU cache. Must be a multiple of 8.
STRIDE = 2**15


class WaveletMatrix:
    def __init__(self, planes: list[bytes], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            packed, zeros, ones = [], [], []
            for chunk in np.split(ids, range(STRIDE, len(ids), STRIDE)):
                bits = (chunk & (1 << shift)) != 0
                packed.append(pack_bits(bits))
                zeros.append(chunk.take(np.flatnonzero(~bits)))
                ones.append(chunk.take(np.flatnonzero(bits)))
            planes.append(b"".join(packed))
            np.concatenate(zeros + ones, out=ids)
        return cls(planes, len(ids))

    def to_array(self) -> np.ndarray:
        """Decode all ids by inverting each plane's reordering, from the last plane to the first."""
        source, target = np.zeros(
            (2, self.length), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                np.frombuffer(plane, np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zeros, ones = np.split(source, [self.length - np.count_nonzero(bits)])
            ones |= 1 << shift
            for start in range(0, self.length, STRIDE):
                chunk = target[start : start + STRIDE]
                chunk_bits = bits[start : start + STRIDE]
                zero_indices = np.flatnonzero(~chunk_bits)
                one_indices = np.flatnonzero(chunk_bits)
                chunk[zero_indices], zeros = (
                    zeros[: len(zero_indices)],
                    zeros[len(zero_indices) :],
                )
                chunk[one_indices], ones = (
                    ones[: len(one_indices)],
                    ones[len(one_indices) :],
                )
            source, target = target, source
        return source

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane, n_zeros in self._levels:
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            ids = 2 * ids + bits
            positions = np.where(bits, n_zeros + ranks, positions - ranks)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token_id` in the range [start, end)."""
        return len(
            self._bottom_range(token_id, start, self.length if end is None else end)
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        bottom_range = self._bottom_range(token_id, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, (plane, n_zeros) in enumerate(reversed(self._levels)):
            bit = bool(token_id >> shift & 1)
            positions = plane.select(bit, positions - n_zeros * bit)
        return positions

    def _bottom_range(self, token_id: int, start: int, end: int) -> range:
        """Map the occurrences of `token_id` in [start, end) to their contiguous range after the last reordering."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, (plane, n_zeros) in zip(
            reversed(range(len(self.planes))), self._levels
        ):
            ranks = plane.rank(bounds)
            bounds = n_zeros + ranks if token_id >> shift & 1 else bounds - ranks
        return range(*bounds)

    @cached_property
    def _levels(self) -> list[tuple[BitVector, int]]:
        """One (bit vector with rank directory, zero count) pair per plane."""
        vectors = map(BitVector, self.planes)
        return [
            (vector, self.length - int(vector.rank(np.array([self.length]))[0]))
            for vector in vectors
        ]
