"""NumPy helpers for hashing and for ragged arrays stored as flat values with row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative integers, several times faster than NumPy's.

    Each index is packed into the low bits of its key before sorting. If this truncates the keys
    and produces the wrong order, falls back to NumPy's stable sort.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64) >> truncated_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    if truncated_bits and ((sorted_keys := keys[order])[1:] < sorted_keys[:-1]).any():
        return np.argsort(keys, kind="stable")
    return order


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each 64-bit integer key in a sorted table, or -1 if not found.

    Keys are looked up in sorted order for cache locality.
    """
    indices = np.full(len(keys), -1)
    if len(table):
        order = stable_argsort(keys.view(np.uint64))
        candidates = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
        indices[order] = np.where(table[candidates] == keys[order], candidates, -1)
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``. A heavier item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat values and row offsets. Inverse of ``to_binary``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's non-negative integers as varints (7 bits per byte) in a binary column."""
    sizes = np.ones(len(values), np.uint8)
    multibyte_indices = np.flatnonzero(values > 0x7F)
    high_bits = values[multibyte_indices] >> 7
    sizes[multibyte_indices] = 1 + np.searchsorted(
        1 << np.arange(0, 56, 7), high_bits, "right"
    )
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[multibyte_indices]
    data[byte_offsets[:-1]] = values.astype(np.uint8)
    while len(write_positions):
        data[write_positions] |= 0x80
        data[write_positions + 1] = high_bits.astype(np.uint8)
        multibyte_indices = np.flatnonzero(high_bits > 0x7F)
        write_positions = write_positions[multibyte_indices] + 1
        high_bits = high_bits[multibyte_indices] >> 7
    return to_binary(data, byte_offsets[offsets])


def unpack_numbers(column: pa.Array) -> np.ndarray:
    """Decode the flat values from a column produced by ``encode_varints``."""
    data, _ = from_binary(column, np.uint8)
    is_last_byte = data < 0x80
    values = data[is_last_byte].astype(np.int64)
    continuation_positions = np.flatnonzero(~is_last_byte)
    last_continuations = np.flatnonzero(is_last_byte[continuation_positions + 1])
    read_positions = continuation_positions[last_continuations]
    multibyte_indices = read_positions - last_continuations
    while len(read_positions):
        values[multibyte_indices] = (
            values[multibyte_indices] << 7 | data[read_positions] & 0x7F
        )
        pending = np.flatnonzero(~is_last_byte[read_positions - 1])
        read_positions = read_positions[pending] - 1
        multibyte_indices = multibyte_indices[pending]
    return values


def varint_row_offsets(column: pa.Array) -> np.ndarray:
    """Recover the row offsets from a column produced by ``encode_varints``."""
    data, offsets = from_binary(column, np.uint8)
    return lengths_to_offsets(data < 0x80)[offsets]
