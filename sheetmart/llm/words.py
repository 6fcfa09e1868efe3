"""Split batches of text into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sheetmart.llm.arrays import row_sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, one integer per vocabulary entry, over the words of each text."""
        return row_sums(np.asarray(word_values)[self.codes], self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each vocabulary entry, stable across machines."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, word_bytes)
        return np.fromiter(hashes, np.uint64, len(word_bytes)).view(np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split non-null texts on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )
