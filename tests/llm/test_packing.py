"""Tests that sequence packing preserves synthetic documents exactly and adds little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmart.llm import packing
from sheetmart.llm.packing import (
    Piece,
    assemble_sequences,
    fill_windows,
    pack_documents,
    pack_pool,
)
from sheetmart.llm.tokens import tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


def loads(lengths: list[int], capacity: int) -> list[int]:
    return sorted(
        sum(lengths[i] for i in window) for window in fill_windows(lengths, capacity)
    )


def test_differencing_matches_known_partition_and_adds_window_on_overflow():
    assert loads([8, 7, 6, 5, 4], 16) == [14, 16]
    assert loads([8, 7, 6, 5, 4], 15) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_assigns_each_piece_to_one_window_within_capacity(lengths):
    windows = fill_windows(lengths, 20)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    assert all(0 < load <= 20 for load in loads(lengths, 20))


def test_realistic_length_distribution_needs_little_padding():
    rng = random.Random(5)
    lengths = [int(rng.lognormvariate(6.3, 1.2)) % 4096 + 1 for _ in range(2000)]
    assert sum(lengths) > 0.97 * 4096 * len(fill_windows(lengths, 4096))


@pytest.mark.parametrize("length", [700, 1400, 2100, 3000, 4095])
@pytest.mark.parametrize("n_docs", [3, 400])
def test_splits_poorly_fitting_documents_without_losing_tokens(length, n_docs):
    ids = np.arange(length, dtype="<u4").tobytes()
    windows = pack_pool(
        [Piece(n, 0, length, length, ids) for n in range(n_docs)], 4096, 0.03
    )
    assert len(windows) <= 1.03 * np.ceil(n_docs * length / 4096)
    assert max(sum(piece.length for piece in window) for window in windows) <= 4096
    pieces = sorted(piece for window in windows for piece in window)
    assert b"".join(piece.ids for piece in pieces) == ids * n_docs
    assert all(
        piece.ids == ids[4 * piece.start :][: 4 * piece.length] for piece in pieces
    )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_PIECES", 90)
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(rng, 9000)]
    texts += [prose(rng, rng.randrange(40)) for _ in range(200)]
    rows = [*enumerate(texts), *[(7, "repeated row")] * 150, (None, "no id")]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "group ids offset length"
    )

    options = {"capacity": 64, "max_padding": 1, "group_bytes": 20_000}
    pieces = pack_documents(docs, tokenizer_path(), **options)

    tokenized = [
        (n, np.array([*tokenizer.encode(text or "").ids, 2], "<u4")) for n, text in rows
    ]
    assert_same_rows(
        pieces.select("doc_id", "start", "doc_tokens", "ids"),
        [
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for doc_id, ids in tokenized
            for start in range(0, len(ids), 64)
        ],
    )
    sequences = defaultdict(bytes)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.offset):
        assert len(sequences[piece.sequence_id]) == 4 * piece.offset
        assert len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 64
        sequences[piece.sequence_id] += piece.ids
    assert_same_rows(
        assemble_sequences(pieces, 64).select("sequence_id", "ids"),
        [(n, ids.ljust(4 * 64, b"\0")) for n, ids in sequences.items()],
    )
    repartitioned_pieces = pack_documents(
        docs.repartition(3), tokenizer_path(), **options
    )
    assert_same_rows(repartitioned_pieces, pieces)


def test_empty_table_returns_no_pieces(spark):
    assert pack_documents(table(spark, "documents", []), tokenizer_path()).count() == 0
