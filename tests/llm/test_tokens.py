"""Tests for token IDs and counts against the tokenizers library, on synthetic texts."""

from __future__ import annotations

import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from sheetmart.llm.bpe import bytes_to_vocab_string
from sheetmart.llm.tokens import (
    FastPathEncoder,
    count_tokens,
    find_single_token_pretokens,
    tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    encoder = FastPathEncoder(tokenizer, find_single_token_pretokens(tokenizer))

    def assert_matches_reference(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    return assert_matches_reference


def test_encodes_edge_case_texts_and_repeated_characters(assert_same_ids):
    runs = [unit * n for unit in ("a", "ab", "!", "é") for n in range(1, 60)]
    assert_same_ids([*EDGE_CASE_TEXTS[1:], *runs, prose(random.Random(4), 3000)])


def test_encodes_unicode_characters_alone_and_in_context(assert_same_ids):
    chars = list(map(chr, [*range(0x3100), *range(0x4DF0, 0xA000, 37)]))
    assert_same_ids([f"{char} A{char}b 1{char}{char}'s" for char in chars])


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aAsStT'1 .\nİé\u0301", max_size=30), min_size=1
    )
)
def test_encodes_arbitrary_texts(assert_same_ids, texts):
    assert_same_ids(texts)


def test_fast_path_excludes_vocab_entries_unreachable_by_merges():
    config = json.loads(
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    vocab = [*bytes_to_vocab_string(bytes(range(256))), "bc", "ab", "abc"]
    config["added_tokens"] = []
    config["model"]["vocab"] = {token: token_id for token_id, token in enumerate(vocab)}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    pretokens = find_single_token_pretokens(tokenizer)
    assert b"ab" in pretokens and b"abc" not in pretokens
    assert FastPathEncoder(tokenizer, pretokens).count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]
    with pytest.raises(ValueError, match="byte-level BPE"):
        find_single_token_pretokens(Tokenizer(models.WordPiece()))


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = table(spark, "documents", [*rows, (99, "hello, world " * 200_000)])
    token_counts = count_tokens(
        with_conflicting_columns(docs, "n_tokens N_BYTES"), tokenizer_path()
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected.append((99, 2_600_000, 600_000))
    assert_same_rows(token_counts.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert count_tokens(table(spark, "documents", []), tokenizer_path()).count() == 0
