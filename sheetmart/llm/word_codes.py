"""Variable-length word codes that reduce shuffle size in language model jobs.

A bounded set of common words is encoded by rank in one to three bytes. Every other word takes eight
bytes holding 56 bits of its hash. Only a code's last byte is below 128, so codes are
self-delimiting. Read as a little-endian integer, a code is also the word's key in tables and tries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sheetmart.llm.arrays import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
)
from sheetmart.llm.words import split_words

# Text boundary markers. Each value serves as both the marker's hash and its code.
BEGIN, END = 0, 1
MAX_COMMON_WORDS = 2**20
FIRST_RARE_CODE = 2**24
RARE_RANK = MAX_COMMON_WORDS + 2

_CONTINUED = 0x0080808080808080
_PAYLOAD = 0x7F7F7F7F7F7F7F7F
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(8)] + [-1])


@dataclass(frozen=True)
class Codebook:
    """Lookup table from the sorted ``hashes`` of common words to their ``codes``."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, ranked_hashes: np.ndarray) -> Codebook:
        hashes = np.concatenate([[BEGIN, END], ranked_hashes]).astype(np.int64)
        ranks = np.argsort(hashes)
        payload_bits = ranks & 0x7F | (ranks >> 7 & 0x7F) << 8 | ranks >> 14 << 16
        return cls(
            hashes[ranks], payload_bits | (ranks >= 2**7) << 7 | (ranks >= 2**14) << 15
        )

    def codes_of(self, hashes: np.ndarray) -> np.ndarray:
        positions = lookup_sorted(self.hashes, hashes)
        return np.where(
            positions >= 0, self.codes[positions], hashes & _PAYLOAD | _CONTINUED
        )


def codes_to_ranks(codes: np.ndarray) -> np.ndarray:
    """Decode codes to ranks. The two markers rank first, and rare words map to ``RARE_RANK``."""
    clipped = np.minimum(codes, FIRST_RARE_CODE).astype(np.int32)
    ranks = clipped & 0x7F | (clipped >> 8 & 0x7F) << 7 | clipped >> 16 << 14
    return np.minimum(ranks, RARE_RANK, dtype=np.int64)


class TokenStream:
    """A batch of lowercased texts as a flat ``codes`` array, each wrapped in boundary markers."""

    def __init__(self, texts: pa.Array, codebook: Codebook):
        words = split_words(texts, lower=True)
        vocab_codes = np.concatenate(
            [[BEGIN, END], codebook.codes_of(words.vocabulary_hashes())]
        )
        self.lengths = words.counts + 2
        offsets = lengths_to_offsets(self.lengths)
        self._tokens = np.full(offsets[-1], END, np.int32)
        self._tokens[offsets[:-1]] = BEGIN
        self._tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.codes + 2
        self.codes = vocab_codes[self._tokens]

        n_bytes = np.bitwise_count(vocab_codes & _CONTINUED) + 1
        code_bytes = vocab_codes.astype("<i8").view(np.uint8).reshape(-1, 8)
        self._spellings = to_binary(
            code_bytes[np.arange(8) < n_bytes[:, None]], lengths_to_offsets(n_bytes)
        )

    def packets(self, starts: np.ndarray, width: int, bounds: np.ndarray) -> pa.Array:
        """Pack windows of ``width`` codes at ``starts`` into one binary value per ``bounds`` range.

        A window may extend into the next text. At the end of the stream it is padded with ``END``.
        """
        tokens = self._tokens.take(
            (starts[:, None] + np.arange(width)).ravel(), mode="clip"
        )
        data, offsets = from_binary(self._spellings.take(tokens), np.uint8)
        return to_binary(data, offsets[bounds * width])


def unpack_windows(packed_windows: pa.Array, width: int) -> np.ndarray:
    """Decode packed windows into a matrix with one row of codes per window."""
    data, _ = from_binary(packed_windows, np.uint8)
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    padded = np.append(data, np.zeros(8, np.uint8))
    int64_view = np.ndarray(len(data), "<i8", padded, strides=(1,))
    return (int64_view[offsets[:-1]] & _LOW_BYTE_MASKS[np.diff(offsets)]).reshape(
        -1, width
    )
