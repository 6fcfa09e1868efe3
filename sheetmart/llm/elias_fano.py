"""Compressed integer sequences that support vectorized queries without decompression.

Each structure is backed by a few 64-bit arrays, so it can also be used from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sheetmart.llm.arrays import lengths_to_offsets, find_run_starts

# Positions of the set bits in each byte value, least significant first.
_BITS_OF_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class PackedInts:
    """Bit-packed integer array using the minimum bit width for its value range."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self.parts = [next(parts), next(parts)]
        self._least, self._width = self.parts[0].tolist()
        self._words = self.parts[1].view(np.uint64)

    @classmethod
    def of(cls, values: np.ndarray) -> PackedInts:
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length()
        bit_offsets = np.arange(len(values)) * width
        words = _scatter_bits(
            (values - min_value).astype(np.uint64), bit_offsets, len(values) * width
        )
        return cls(iter([np.array([min_value, width]), words]))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).astype(np.uint64)
        combined = (
            self._words[indices] >> shifts
            | self._words[indices + 1] << 1 << 63 - shifts
        )
        return (combined & np.uint64((1 << self._width) - 1)).astype(
            np.int64
        ) + self._least


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence of ``n`` integers up to ``u``.

    The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector, with
    a zero at the start of each bucket and a one for each value in it. Each value takes about
    ``4 + log2(u / n)`` bits, two of them for the rank index that lets a query jump to the right word.
    """

    def __init__(self, parts: Iterator[np.ndarray]):
        header = next(parts)
        high = next(parts)
        self._ones_before = next(parts)
        self._low = PackedInts(parts)
        self.parts = [header, high, self._ones_before, *self._low.parts]
        self._low_bits, self._n_buckets = header.tolist()
        self._high = high.view(np.uint64)
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values[-1]) if len(values) else 0
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        n_buckets = (max_value >> low_bits) + 1
        set_bits = (values >> low_bits) + np.arange(1, len(values) + 1)
        high = _scatter_bits(
            np.ones(len(values), np.uint64), set_bits, len(values) + n_buckets
        )
        ones_before = lengths_to_offsets(np.bitwise_count(high.view(np.uint64)))
        low = PackedInts.of(values & (1 << low_bits) - 1)
        return cls(
            iter([np.array([low_bits, n_buckets]), high, ones_before, *low.parts])
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._select(positions, ones=True) - positions - 1
        return buckets << self._low_bits | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self._low_bits, self._n_buckets)
        target_lows = targets & (1 << self._low_bits) - 1
        low = self._select(buckets, ones=False) - buckets
        high = self._select(buckets + 1, ones=False) - buckets - 1
        is_exact = np.zeros(len(targets), bool)
        active = np.flatnonzero(low < high)
        first, size, target_lows = (
            low[active],
            (high - low)[active],
            target_lows[active],
        )
        while len(active):
            diff = target_lows - self._low[first + (size >> 1)]
            is_exact[active[diff == 0]] = True
            go_right = diff > 0
            first += go_right * ((size >> 1) + 1)
            size = size - go_right >> 1
            low[active] = first
            pending = np.flatnonzero(size)
            active, first, size, target_lows = (
                arr[pending] for arr in (active, first, size, target_lows)
            )
        return low, is_exact

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit vector positions of the ones or zeros with the given ranks."""
        rank_index = self._ones_before if ones else self._zeros_before
        indices = np.searchsorted(rank_index, ranks, "right") - 1
        words = self._high[indices] if ones else ~self._high[indices]
        remaining = (ranks - rank_index[indices]).astype(np.uint8)
        shifts = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            popcounts = np.bitwise_count(
                words >> shifts & np.uint64((1 << half_width) - 1)
            )
            in_upper_half = popcounts <= remaining
            remaining -= popcounts * in_upper_half
            shifts += np.uint8(half_width) * in_upper_half
        return (
            64 * indices
            + shifts
            + _BITS_OF_BYTE[(words >> shifts).astype(np.uint8), remaining]
        )


def _scatter_bits(
    values: np.ndarray, bit_offsets: np.ndarray, n_bits: int
) -> np.ndarray:
    """Pack values into 64-bit words at ascending bit offsets, with a trailing padding word."""
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).astype(np.uint64)
    starts = find_run_starts(indices)
    words[indices[starts]] = np.bitwise_or.reduceat(values << shifts, starts)
    words[indices[starts] + 1] |= np.bitwise_or.reduceat(
        values >> 1 >> 63 - shifts, starts
    )
    return words.view(np.int64)
