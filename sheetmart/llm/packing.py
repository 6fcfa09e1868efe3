"""Pack tokenized documents into sequences of near-equal length by multiway differencing.

The method is from Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982). Every
piece starts as its own partial partition. The two most imbalanced partitions are repeatedly merged,
pairing the fullest window of one with the emptiest of the other, until one partition remains. If
any window exceeds the capacity, the algorithm restarts with more windows.

Documents are hash-partitioned into groups of equal expected size. This mixes sources, spreads out
duplicate texts, and keeps the result deterministic across input partitionings and task retries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from sheetmart.llm.bpe import ID_TYPE
from sheetmart.llm.tasks import (
    Columns,
    map_partitions,
    shuffle_partitions,
    iter_sorted_groups,
    text_or_empty,
    text_slices,
)
from sheetmart.llm.tokens import FastPathEncoder, shared_encoder

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids",
    "sequence_id",
    "offset",
)
_POOL_TOKENS, _POOL_PIECES = 2**23, 2**17
_GROUP_SHIFT = 32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, max_length: int) -> Iterator[Piece]:
        id_bytes = len(self.ids) // self.length
        for offset in range(0, self.length, max_length):
            ids = self.ids[offset * id_bytes : (offset + max_length) * id_bytes]
            yield Piece(
                self.doc_id,
                self.start + offset,
                len(ids) // id_bytes,
                self.doc_tokens,
                ids,
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_padding: float = 0.03,
    group_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into sequences of up to ``capacity`` tokens.

    Each document is terminated with ``end_id``, so null or empty text yields only that token.
    Documents longer than ``capacity`` are split at multiples of it. Others are split only if the
    sequence count would otherwise exceed the minimum by a fraction above ``max_padding``.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` in that sequence. Sequence ids
    are not contiguous.

    Duplicate rows are packed separately, null ids are preserved, and other columns are ignored.
    Ties in piece length are broken by document id. Empty input returns no rows. Each packing group
    holds about ``group_bytes`` of text; larger groups reduce padding slightly.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity has to be positive, and max_padding must not be negative"
        )
    spark = docs.sparkSession
    encoder = shared_encoder(spark, tokenizer_file)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_groups = ceil(n_bytes / group_bytes)
    partitioned_df = (
        texts.withColumn(
            "group", pmod(xxhash64("doc_id", "text"), lit(n_groups)).cast("int")
        )
        .repartitionById(min(n_groups, shuffle_partitions(spark)), "group")
        .sortWithinPartitions("group", "doc_id", "text")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_id, group_batches in iter_sorted_groups(batches, "group"):
            next_sequence_id = group_id << _GROUP_SHIFT
            for pool in _split_into_pools(
                _pieces(group_batches, encoder(), capacity, end_id)
            ):
                windows = pack_pool(pool, capacity, max_padding)
                yield dict(
                    zip(
                        _PIECE_COLUMNS,
                        zip(*_assign_sequence_positions(windows, next_sequence_id)),
                    )
                )
                next_sequence_id += len(windows)

    fields = (
        f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in _PIECE_COLUMNS
    )
    return map_partitions(partitioned_df, pack_partition, ", ".join(fields))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, padded to ``capacity``, and ``piece_lengths`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = np.array([pad_id], ID_TYPE).tobytes()
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * len(padding), lit(padding)).alias("ids"),
            col("parts.length").alias("piece_lengths"),
        )
    )


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: FastPathEncoder,
    capacity: int,
    end_id: int,
) -> Iterator[Piece]:
    for rows in (
        batch[span] for batch in batches for span in text_slices(batch["text"])
    ):
        ids, offsets = encoder.encode(rows["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        tokenized_docs = np.split(
            terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
        )
        for doc_id, token_ids in zip(rows["doc_id"].to_pylist(), tokenized_docs):
            doc_piece = Piece(
                doc_id, 0, len(token_ids), len(token_ids), token_ids.tobytes()
            )
            yield from doc_piece.cut(capacity)


def _split_into_pools(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    """Yield a group's pieces as one pool, or as several if needed to bound memory use."""
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += piece.length
        if n_tokens >= _POOL_TOKENS or len(pool) >= _POOL_PIECES:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _assign_sequence_positions(
    windows: list[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            yield *piece, sequence_id, offset
            offset += piece.length


def pack_pool(
    pool: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack pieces into windows, splitting them further until ``max_padding`` is satisfied."""
    max_windows = ceil(sum(piece.length for piece in pool) / capacity) * (
        1 + max_padding
    )
    max_length = capacity
    while (
        len(windows := fill_windows([piece.length for piece in pool], capacity))
        > max_windows
    ):
        max_length = ceil(max_length / 2)
        splits = (
            piece.cut(capacity if piece.length == capacity else max_length)
            for piece in pool
        )
        pool = list(chain.from_iterable(splits))
    return [[pool[index] for index in window] for window in windows]


def fill_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths`` (each 1 to ``capacity``) into balanced windows of their indices."""
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    remaining = [
        (length, index) for index, length in enumerate(lengths) if length < capacity
    ]
    if not remaining:
        return full_windows
    n_over_half = sum(2 * length > capacity for length, _ in remaining)
    n_windows = max(
        ceil(sum(length for length, _ in remaining) / capacity), n_over_half
    )
    while True:
        windows = _partition_by_differencing(remaining, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return full_windows + sorted(sorted(indices) for _, indices in windows)
        n_windows += max(ceil(overflow / capacity), n_windows // 1000)


def _partition_by_differencing(
    items: list[tuple[int, int]], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition ``(length, index)`` items into windows of ``(load, indices)``.

    Each partial partition is a heap of its non-empty windows, so a merge only iterates over the
    windows of the smaller partition.
    """
    queue = [(-length, index, length, [(length, [index])]) for length, index in items]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        n_empty = n_windows - len(larger)
        smaller.sort(reverse=True)
        merged = smaller[:n_empty]
        for load, indices in smaller[n_empty:]:
            lightest_load, lightest_indices = heapq.heappop(larger)
            merged.append((load + lightest_load, lightest_indices + indices))
            max_load = max(max_load, load + lightest_load)
        for window in merged:
            heapq.heappush(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return queue[0][-1]
