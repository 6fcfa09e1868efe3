"""One shard of an n-gram model: a trie whose levels are Elias-Fano sequences in one file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level lists the children of the previous level, grouped by parent. Monotonic pointers
mark where each parent's children start. A child's word id is offset by the last value before its
context's range, so a level's ids are also monotonic and can be found by successor search.
N-gram statistics have low cardinality, so they are dictionary-encoded with one index per node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa

from sheetmart.llm.arrays import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    lookup_sorted,
    row_sums,
    find_run_starts,
    stable_argsort,
)
from sheetmart.llm.elias_fano import EliasFano, PackedInts
from sheetmart.llm.word_codes import END, FIRST_RARE_CODE, RARE_RANK, codes_to_ranks
from sheetmart.sources.task_files import map_file, new_file

# Statistics per n-gram: count, number of children, and residual (count minus the child counts).
N_STATS = 3

_ABSENT = -1


class _Level:
    """A trie level holding the n-grams of one order."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._pointers = EliasFano(parts)
        self._ids = EliasFano(parts)
        self._places = PackedInts(parts)
        distinct_stats = next(parts)
        self._distinct = distinct_stats.reshape(-1, N_STATS)
        self.parts = [
            *self._pointers.parts,
            *self._ids.parts,
            *self._places.parts,
            distinct_stats,
        ]

    @classmethod
    def of(
        cls, n_parents: int, parents: np.ndarray, ids: np.ndarray, stats: np.ndarray
    ) -> _Level:
        """Build a level from nodes that must already be sorted by parent and word id."""
        run_starts = find_run_starts(parents)
        deltas = np.diff(ids, prepend=0)
        deltas[run_starts] = ids[run_starts] + 1
        pointers = EliasFano.of(
            lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        )
        offsets = np.arange(len(ids) + 1) * N_STATS
        encoded = to_binary(stats.ravel(), offsets).dictionary_encode()
        indices = PackedInts.of(encoded.indices.to_numpy())
        distinct_stats, _ = from_binary(encoded.dictionary, np.int64)
        monotonic_ids = EliasFano.of(lengths_to_offsets(deltas))
        return cls(
            iter(
                [*pointers.parts, *monotonic_ids.parts, *indices.parts, distinct_stats]
            )
        )

    def children(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the queries that match a child node, and the matched nodes.

        Each distinct (parent, word id) pair is searched only once.
        """
        order = _argsort_by_parent_and_id(parents, ids)
        parents, ids = parents[order], ids[order]
        pair_starts = find_run_starts(parents, ids)
        context_starts = find_run_starts(parents[pair_starts])
        contexts = parents[pair_starts[context_starts]]
        pairs_per_context = np.diff(context_starts, append=len(pair_starts))
        bases = np.repeat(self._ids[self._pointers[contexts]] + 1, pairs_per_context)
        ends = np.repeat(self._pointers[contexts + 1], pairs_per_context)
        positions, is_equal = self._ids.successor(bases + ids[pair_starts])
        is_match = is_equal & (positions <= ends)
        queries_per_pair = np.diff(pair_starts, append=len(order))
        matched_queries = order[np.repeat(is_match, queries_per_pair)]
        return matched_queries, np.repeat(
            positions[is_match] - 1, queries_per_pair[is_match]
        )

    def first_children(self) -> np.ndarray:
        """Return the word ids of the first parent's children."""
        (end,) = self._pointers[np.array([1])]
        return self._ids[np.arange(1, end + 1)] - 1

    def figures(self, nodes: np.ndarray) -> np.ndarray:
        return self._distinct.take(self._places[nodes], axis=0)


def _argsort_by_parent_and_id(parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return stable_argsort(parents * (ids.max(initial=0) + 1) + ids)


def _count_prefixes(
    windows: np.ndarray, counts: np.ndarray, thresholds: Sequence[float]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the parents, word ids and counts of the nodes at each trie level."""
    rows = np.arange(len(windows))
    parents = np.zeros(len(windows), np.int64)
    for column, threshold in zip(windows.T, thresholds):
        ids = column[rows]
        order = _argsort_by_parent_and_id(parents, ids)
        rows = rows[order]
        parents = parents[order]
        ids = ids[order]
        offsets = np.append(find_run_starts(parents, ids), len(rows))
        totals = row_sums(counts[rows], offsets)
        run_lengths = np.diff(offsets)
        is_frequent = totals > threshold
        run_starts = offsets[:-1][is_frequent]
        yield parents[run_starts], ids[run_starts], totals[is_frequent]
        can_extend = np.repeat(is_frequent, run_lengths) & (ids != END)
        rows = rows[can_extend]
        parents = np.repeat(np.cumsum(is_frequent) - 1, run_lengths)[can_extend]


class NgramTrie:
    """Maps n-grams of word codes to their statistics.

    A common word's id is its rank. The shard's rare words take the following ids, in code order.
    """

    def __init__(self, rare_words: np.ndarray):
        self._rare_words = rare_words
        self._levels: list[_Level] = []

    @classmethod
    def of(
        cls, windows: np.ndarray, counts: np.ndarray, thresholds: Sequence[float]
    ) -> NgramTrie:
        """Build a trie from the prefixes of the counted ``windows``, stopping at an end token.

        An n-gram of ``k + 1`` words is stored only if its count exceeds ``thresholds[k]``.
        """
        trie = cls(np.unique(windows[windows >= FIRST_RARE_CODE]))
        n_parents = 1
        levels = list(_count_prefixes(trie._word_ids(windows), counts, thresholds))
        for (parents, ids, totals), child_level in zip_longest(levels, levels[1:]):
            stats = np.column_stack([totals, np.zeros_like(totals), totals])
            if child_level:
                contexts, _, child_totals = child_level
                stats[:, 1] = np.bincount(contexts, minlength=len(ids))
                stats[:, 2] -= row_sums(child_totals, lengths_to_offsets(stats[:, 1]))
            trie._levels.append(_Level.of(n_parents, parents, ids, stats))
            n_parents = len(ids)
        return trie

    @classmethod
    def open(cls, location: str) -> NgramTrie:
        parts = iter(read_arrays(location))
        (depth,) = next(parts)
        trie = cls(next(parts))
        trie._levels.extend(_Level(parts) for _ in range(depth))
        return trie

    def save(self, location: str) -> None:
        parts = [part for level in self._levels for part in level.parts]
        write_arrays(
            location, [np.array([len(self._levels)]), self._rare_words, *parts]
        )

    def common_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and local statistics of common words that start this shard's n-grams."""
        ids = self._levels[0].first_children()
        nodes = np.flatnonzero(ids < RARE_RANK)
        return ids[nodes], self._levels[0].figures(nodes)

    def look_up(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the indices of windows with a stored prefix, and its statistics."""
        rows = np.arange(len(windows))
        nodes = np.zeros(len(windows), np.int64)
        for level, column in zip(self._levels, self._word_ids(windows).T):
            next_ids = column[rows]
            in_vocab = np.flatnonzero(next_ids != _ABSENT)
            matched_queries, nodes = level.children(nodes[in_vocab], next_ids[in_vocab])
            rows = rows[in_vocab[matched_queries]]
            yield rows, level.figures(nodes)

    def _word_ids(self, windows: np.ndarray) -> np.ndarray:
        codes = windows.ravel()
        ids = codes_to_ranks(codes)
        rare_indices = np.flatnonzero(ids == RARE_RANK)
        positions = lookup_sorted(self._rare_words, codes[rare_indices])
        ids[rare_indices] = np.where(positions < 0, _ABSENT, RARE_RANK + positions)
        return ids.reshape(windows.shape)


def write_arrays(location: str, arrays: Sequence[np.ndarray]) -> None:
    """Write 64-bit integer arrays to an uncompressed Arrow file."""
    batch = pa.record_batch([pa.array(arrays, pa.large_list(pa.int64()))], ["array"])
    with new_file(location) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)


def read_arrays(location: str) -> list[np.ndarray]:
    """Return views of the stored arrays. On a mounted filesystem, only accessed pages are read."""
    column = pa.ipc.open_file(map_file(location)).get_batch(0)["array"]
    return [array.values.to_numpy() for array in column]
