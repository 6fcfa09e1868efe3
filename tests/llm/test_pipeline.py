"""Tests for the five pipeline stages on a synthetic corpus with rows for each filter to drop."""

from __future__ import annotations

import random

import corpus_pipeline
from sheetmart.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    prose,
    perturb_text,
    table,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(20)
    alphabets = {"aa": "aeilnrst", "bb": "aoukmpst"}
    clean = [
        (n, prose(rng, 200, alphabets[a]), a)
        for n, a in enumerate(list(alphabets) * 15)
    ]
    clean += [
        (30, prose(rng, 30_000, alphabets["aa"]), None),
        (None, clean[0][1][::-1], "aa"),
    ]
    item = prose(rng, 30, alphabets["aa"])
    near_duplicate = perturb_text(rng, clean[3][1], 2)
    to_drop = {
        "quality_rules": [
            (40, None, "aa"),
            (41, "", None),
            (42, "buy now " * 99, "aa"),
        ],
        "language_id": [(43, prose(rng, 200, "αβγδεζηθ"), None)],
        "near_dedup": [clean[1], (44, clean[2][1], "aa"), (45, near_duplicate, "bb")],
        "decontamination": [
            (46, f"{prose(rng, 200, alphabets['aa'])} {item.title()}.", "aa")
        ],
    }
    data_dir = write_corpus(
        tmp_path, documents=sum(to_drop.values(), clean), benchmark=[(1, item)]
    )
    docs = with_conflicting_columns(
        read_documents(spark, data_dir), "document n_words score identity matches"
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        del to_drop[name]
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(
            docs, [(*row, *["clash"] * 5) for row in sum(to_drop.values(), clean)]
        )
    first_pieces = pack(spark, docs, data_dir).filter("start = 0")
    assert_same_rows(first_pieces.select("doc_id"), [row[:1] for row in clean])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "sequence_id" in pieces.columns and pieces.count() == 0


def test_language_filter_keeps_all_rows_when_corpus_is_unlabelled(spark):
    docs = table(spark, "documents", [(1, "some words"), (2, None)])
    assert_same_rows(corpus_pipeline.keep_clear_language(spark, docs, ""), docs)
