"""Wavelet matrix: an integer sequence stored as bit planes and queried without decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from veiljoin.llm.batches import lengths_to_offsets

_ONE = np.uint64(1)


def _low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
    return (_ONE << num_bits.astype(np.uint64)) - _ONE


def _stable_partition_order(bits: np.ndarray) -> np.ndarray:
    """Return the stable permutation (zeros, then ones) that maps one plane to the next."""
    return np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])


class BitPlane:
    """Bit vector of 64-bit words with rank and select. The last word always has an unused bit."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        as_bytes = self.words.view(np.uint8)
        return np.unpackbits(as_bytes, count=self.size, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & _low_bits_mask(positions & 63)
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_idx] if bit else ~self.words[word_idx]
        local_ranks = ranks - prefix_counts[word_idx]
        offset = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(words & _low_bits_mask(offset + step)) <= local_ranks
            )
        return 64 * word_idx + offset

    def descend(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions of values with the given bit to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bit, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """One plane per bit, most significant first, each stably sorted by the previous plane's bits.

    Access, counting and locating an occurrence each take one rank or select per plane.
    """

    def __init__(self, words: np.ndarray, size: int):
        self.words = words.reshape(-1, size // 64 + 1)
        self.size = size
        self._planes = [BitPlane(plane, size) for plane in self.words]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        words = np.zeros((max_value.bit_length(), len(values) // 64 + 1), "<u8")
        for plane, shift in zip(words, reversed(range(len(words)))):
            bits = values & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            values = values.take(_stable_partition_order(bits))
        return cls(words, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        dtype = np.min_scalar_type((1 << len(self._planes)) - 1)
        decoded = np.zeros(self.size, dtype)
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            values = np.empty_like(decoded)
            values[_stable_partition_order(bits)] = decoded
            decoded = values | bits.astype(dtype) << shift
        return decoded.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def _path(self, value: int) -> list[tuple[BitPlane, bool]]:
        shifts = reversed(range(len(self._planes)))
        return [
            (plane, bool(value >> shift & 1))
            for plane, shift in zip(self._planes, shifts)
        ]

    def _span(self, value: int) -> range:
        """Return the contiguous range that a value's occurrences map to after the last plane."""
        if not 0 <= value < 1 << len(self._planes):
            return range(0)
        bounds = np.array([0, self.size])
        for plane, bit in self._path(value):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

    def count(self, value: int) -> int:
        return len(self._span(value))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        span = self._span(value)
        positions = np.arange(span.start, span.stop)
        for plane, bit in reversed(self._path(value)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions
