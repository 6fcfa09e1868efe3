"""Tests for the n-gram model against a dict-based reference implementation, on synthetic texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmart.llm import language_model
from sheetmart.llm.arrays import (
    encode_varints,
    varint_row_offsets,
    stable_argsort,
    unpack_numbers,
)
from sheetmart.llm.elias_fano import EliasFano, PackedInts
from sheetmart.llm.language_model import NgramModel, score_documents, train_model
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)

NUMBERS = st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**50)


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=300), st.lists(NUMBERS))
def test_elias_fano_indexing_and_search_match_sorted_array(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + targets, np.int64
    )
    sequence = EliasFano.of(values)
    positions, is_match = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))
    assert np.array_equal(
        PackedInts.of(7 - targets)[np.arange(len(targets))], 7 - targets
    )


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS | st.integers(2**64 - 9, 2**64 - 1)))
def test_stable_argsort_handles_keys_differing_only_in_low_bits(keys):
    keys = np.array(keys, np.uint64)
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS | st.just(2**63 - 1)), min_size=1))
def test_varint_round_trip_preserves_values_and_row_offsets(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = np.cumsum([0, *map(len, rows)])
    packed = encode_varints(values, offsets)
    assert np.array_equal(unpack_numbers(packed), values)
    assert np.array_equal(varint_row_offsets(packed), offsets)
    assert unpack_numbers(packed[-1:]).tolist() == rows[-1]


def test_elias_fano_bits_per_value_stay_near_log_of_mean_gap():
    values = np.random.default_rng(0).integers(0, 200, 100_000).cumsum()
    assert 8 * sum(part.nbytes for part in EliasFano.of(values).parts) < 12 * len(
        values
    )


class ReferenceLanguageModel:
    """N-gram model with interpolated absolute discounting. BOS is a space and EOS is a newline."""

    def __init__(self, texts: list[str | None], discounts: tuple[int, ...]):
        self.discounts = discounts
        self.counts = Counter()
        self.discounted = Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, len(discounts) + 2):
                self.counts.update(
                    tokens[i : i + n] for i in range(len(tokens) - n + 1)
                )
        for gram, count in self.counts.items():
            if len(gram) > 1:
                self.discounted[gram[:-1]] += min(count, discounts[len(gram) - 2])
        unigram_counts = [
            count
            for gram, count in self.counts.items()
            if len(gram) == 1 and gram != (" ",)
        ]
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    @staticmethod
    def tokens(text: str | None) -> tuple[str, ...]:
        return " ", *split_words(lower(text)), "\n"

    def probability(self, gram: tuple[str, ...]) -> float:
        if len(gram) == 1:
            return (self.counts[gram] + 0.1) / self.total
        backoff = self.probability(gram[1:])
        context_count = self.counts[gram[:-1]]
        discounted_count = max(self.counts[gram] - self.discounts[len(gram) - 2], 0)
        return (
            (discounted_count + self.discounted[gram[:-1]] * backoff) / context_count
            if context_count
            else backoff
        )

    def scores(self, text: str | None) -> tuple:
        tokens = self.tokens(text)
        context_len = len(self.discounts)
        grams = [tokens[max(i - context_len, 0) : i + 1] for i in range(1, len(tokens))]
        return (
            len(grams),
            sum(gram[-1:] in self.counts for gram in grams),
            sum(log10(self.probability(gram[-1:])) for gram in grams),
            sum(log10(self.probability(gram)) for gram in grams),
        )


@pytest.mark.parametrize(
    ("discounts", "common_words"), [((1, 1, 2), 9), ((1,), 2**20), ((0.5, 0.75), 9)]
)
def test_scores_edge_case_long_and_duplicate_rows(
    spark, tmp_path, monkeypatch, discounts, common_words
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_BUCKET", 9000)
    rng = random.Random(16)
    texts = [prose(rng, rng.randrange(99), "ab") for _ in range(200)]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *texts,
        *texts[:20] * 3,
        "of the " * 999,
        prose(rng, 40_000),
    ]
    unseen_texts = [prose(rng, 50, "abc") for _ in range(30)]
    rows = [
        *enumerate(train_texts + unseen_texts),
        *[(None, "ab ba")] * 3,
        (3, "a shared id"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", enumerate(train_texts)), "count hash word0"
    )

    train_model(docs, str(tmp_path), discounts, 2**-20, 15_000, common_words)
    model = NgramModel.load(spark, str(tmp_path))
    scored = score_documents(
        with_conflicting_columns(table(spark, "documents", rows), "key score"), model
    )

    reference = ReferenceLanguageModel(train_texts, discounts)
    expected = to_sorted_rows(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )
    actual = to_sorted_rows(scored)
    assert model.n_shards > 1
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    for (_, n_tokens, *_, score), (*_, exact) in zip(actual, expected):
        assert score == pytest.approx(
            exact, abs=(n_tokens + 1) * model.order * model.log_step
        )


def test_aggregates_bucket_counts_one_packet_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_PACKET_BYTES_AT_ONCE", 1)
    session = spark.newSession()
    rng = random.Random(17)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [f"in every text {prose(rng, 20, 'ab')}" for _ in range(40)]
    docs = table(session, "documents", enumerate(texts))

    scored = score_documents(
        docs, train_model(docs, str(tmp_path), (1, 2), log_step=2**-20)
    )

    reference = ReferenceLanguageModel(texts, (1, 2))
    expected = [reference.scores(text)[-1] for text in texts]
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, abs=1e-4
    )


def test_keeps_singleton_ngrams_by_default(spark, tmp_path):
    rng = random.Random(18)
    texts = [prose(rng, 50) for _ in range(20)]
    docs = table(spark, "documents", enumerate(texts))

    scored = score_documents(docs, train_model(docs, str(tmp_path), log_step=2**-20))

    reference = ReferenceLanguageModel(texts, (0.75, 0.75))
    rows = sorted(scored.collect())
    expected = [reference.scores(text)[-1] for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, abs=52 * 3 * 2**-20)
    assert all(10 ** (-row.score / row.n_tokens) < 5 for row in rows)


def test_training_writes_compact_model_without_materializing_ngrams(
    spark, tmp_path, monkeypatch
):
    original_settle = language_model.settle
    row_counts = []

    def settle_spy(df):
        materialized = original_settle(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(language_model, "settle", settle_spy)
    rng = random.Random(19)
    texts = [
        " ".join(f"w{rng.randrange(5000)}" for _ in range(500)) for _ in range(100)
    ]

    train_model(
        table(spark, "documents", enumerate(texts)), str(tmp_path), shard_ngrams=10_000
    )

    n_ngrams = len(ReferenceLanguageModel(texts, (0.75, 0.75)).counts)
    assert sum(row_counts) < n_ngrams / 10
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 6 * n_ngrams


def test_multi_pass_scoring_matches_single_pass(spark, tmp_path, monkeypatch):
    rng = random.Random(20)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 30, "ab") for _ in range(40))]
    docs = table(
        spark, "documents", [*enumerate(texts), *[(None, None), (3, "ab ba")] * 2]
    )
    model = train_model(docs, str(tmp_path))
    monkeypatch.setattr(language_model, "_MIN_PASS_BYTES", 1)
    multi_pass_scores = score_documents(docs, model)
    monkeypatch.setattr(language_model, "_MAX_PASSES", 1)
    assert_same_rows(multi_pass_scores, score_documents(docs, model))


def test_handles_empty_tables_and_rejects_existing_model_directory(spark, tmp_path):
    empty_docs = table(spark, "documents", [])
    model = train_model(empty_docs, str(tmp_path))
    scored = score_documents(table(spark, "documents", [(1, "two words")]), model)
    assert_same_rows(scored, [(1, 3, 0, 0.0, 0.0)])
    assert score_documents(empty_docs, model).count() == 0
    with pytest.raises(FileExistsError):
        train_model(empty_docs, str(tmp_path))
