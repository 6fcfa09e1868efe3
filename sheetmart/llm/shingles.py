"""Word shingle sets, MinHash signatures, and exact Jaccard clustering within a bounded batch."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from sheetmart.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
    find_run_starts,
)
from sheetmart.llm.words import split_words

SIGNATURE_LENGTH = 128
SIGNATURE_TYPE = "<u2"


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``, sorted and deduplicated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles to 64 bits.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts, lower=True)
    counts = words.counts
    # Zero-pad each text so that a short one still forms a complete shingle.
    starts = lengths_to_offsets(counts + width)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[concat_ranges(starts[:-1], counts)] = words.vocabulary_hashes().view(
        np.uint64
    )[words.codes]
    window_hashes = np.zeros(len(word_hashes) - width, np.uint64)
    for i in range(width):
        window_hashes = splitmix64_mix(
            window_hashes + word_hashes[i : i + len(window_hashes)]
        )

    lengths = np.maximum(counts - width + 1, np.minimum(counts, 1))
    hashes = window_hashes[concat_ranges(starts[:-1], lengths)]
    offsets = lengths_to_offsets(lengths)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = find_run_starts(element_row_indices(lengths), hashes)
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_minhash_signatures(sets: ShingleSets) -> np.ndarray:
    """Return each set's MinHash signature, with 16 bits per permutation. Empty sets get zeros."""
    is_nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][is_nonempty]
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = splitmix64_mix(np.arange(1, SIGNATURE_LENGTH + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
        for m in multipliers
    ]
    signatures = np.zeros((len(is_nonempty), SIGNATURE_LENGTH), SIGNATURE_TYPE)
    signatures[is_nonempty] = splitmix64_mix(np.stack(min_hashes, axis=1)).astype(
        SIGNATURE_TYPE
    )
    return signatures


def find_component_roots(
    sets: ShingleSets, is_seed: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return, for each set, the index of a representative of its connected component.

    Sets are linked if their Jaccard similarity is at least ``threshold``. Those flagged in
    ``is_seed`` are already known to be connected and remain their own roots. Components grow by
    flood fill, so each set is only compared with unvisited sets and duplicates add little cost.
    """
    _, tokens, frequencies = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[tokens] > 1
    tokens, n_shared = tokens[is_shared], row_sums(is_shared, sets.offsets)
    sizes = sets.sizes
    starts = lengths_to_offsets(n_shared)
    token_mask = np.zeros(len(frequencies), bool)

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlaps >= threshold.numerator * (
            size_sums - overlaps
        )

    def count_overlaps(node: int, candidates: np.ndarray) -> np.ndarray:
        node_tokens = tokens[starts[node] : starts[node + 1]]
        token_mask[node_tokens] = True
        matches = token_mask[
            tokens[concat_ranges(starts[candidates], n_shared[candidates])]
        ]
        token_mask[node_tokens] = False
        return row_sums(matches, lengths_to_offsets(n_shared[candidates]))

    roots = np.arange(len(sizes))
    unvisited = np.flatnonzero(~is_seed & meets_threshold(n_shared, sizes + n_shared))
    frontier = np.flatnonzero(is_seed).tolist()
    while len(unvisited):
        node, unvisited = (
            (frontier.pop(), unvisited) if frontier else (unvisited[0], unvisited[1:])
        )
        size_sums = sizes[node] + sizes[unvisited]
        linked = meets_threshold(
            np.minimum(n_shared[node], n_shared[unvisited]), size_sums
        )
        if linked.any():
            linked[linked.copy()] = meets_threshold(
                count_overlaps(node, unvisited[linked]), size_sums[linked]
            )
            roots[unvisited[linked]] = roots[node]
            frontier += unvisited[linked].tolist()
            unvisited = unvisited[~linked]
    return roots
