"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sheetmart.llm import queries, queries_sql
from sheetmart.llm.tokens import tokenizer_path
from sheetmart.sources.tables import table_path
from tests.comparing import assert_same_rows, stored_rows
from tests.llm.corpus import SCHEMAS, split_words


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in stored_rows(sample_dir, "documents")}


def test_url_verdicts_match_sql(spark, sample_dir):
    expected = run_sql(queries_sql.URL_VERDICTS_SQL, sample_dir)
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)


def test_quality_ledger_matches_sql_and_labels(spark, sample_dir):
    ledger = queries.quality_ledger(spark, sample_dir).toArrow()
    expected = run_sql(queries_sql.BASE_QUALITY_MEASUREMENTS_SQL, sample_dir)
    assert_same_rows(ledger.select(expected.column_names), expected)
    labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(sample_dir, "labels")
    }
    for row in ledger.to_pylist():
        failed = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == failed
        assert row["kept"] == (
            not failed and bool(labels.get(row["doc_id"], row["kept"]))
        )


def test_ngram_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, documents
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    train_texts = [
        row["text"] for doc_id, row in documents.items() if assign_fold(doc_id, 10)
    ]
    assert sorted(held_out.doc_id) == [
        n for n in sorted(documents) if not assign_fold(n, 10)
    ]
    assert set(scores.train_tokens) == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    assert (held_out.score > held_out.base_score).mean() > 0.8 and (
        scores.score < 0
    ).all()


def test_main_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in stored_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)


def test_token_counts_and_packed_pieces_match_reference_tokenizer(
    spark, sample_dir, documents
):
    texts = [row["text"] for row in documents.values()]
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    expected_counts, expected_pieces = [], []
    for doc_id, text, encoding in zip(documents, texts, encodings):
        expected_counts.append(
            (doc_id, len(text.encode()), len(encoding), len(encoding) > 2048)
        )
        ids = np.array([*encoding.ids, 2], "<u4")
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected_pieces.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert_same_rows(queries.token_counts(spark, sample_dir), expected_counts)
    packed = queries.packed_pieces(spark, sample_dir).toArrow()
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected_pieces)
    sequence_lengths = packed.to_pandas().groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.97 * 4096


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, documents
):
    items = [row["text"] for row in stored_rows(sample_dir, "benchmark")]
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        [
            (doc_id, any(item in row["text"] for item in items))
            for doc_id, row in documents.items()
        ],
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, documents):
    predictions = queries.language_predictions(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    correct = [
        row for row in held_out if row.lang_pred == documents[row.doc_id]["lang"]
    ]
    assert len(predictions) == len(documents) and len(correct) > 0.98 * len(held_out)
    assert sum(row.rejected for row in correct) < 0.05 * len(correct)
