"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    crc32,
    length,
    lit,
    size,
)

from sheetmart.execution import create_scratch_dir
from sheetmart.llm.decontamination import find_contamination
from sheetmart.llm.language import identify_languages, learn_dictionaries
from sheetmart.llm.language_model import score_documents, train_model
from sheetmart.llm.near_duplicates import find_near_duplicates
from sheetmart.llm.packing import pack_documents
from sheetmart.llm.quality import BASE_POLICY, MEASUREMENTS, apply_policy, build_ledger
from sheetmart.llm.style_tree import extract_main_text
from sheetmart.llm.tables import read_benchmark, read_documents, read_pages
from sheetmart.llm.tokens import count_tokens, tokenizer_path
from sheetmart.llm.url_rules import ALLOW, BLOCK, apply_url_rules

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKEN_LIMIT = 2048


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules = pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    pages = read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(rules)).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=10)
    model = train_model(docs.filter(~held_out), create_scratch_dir(spark, "ngrams"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page with site boilerplate removed."""
    texts = extract_main_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failed rules, and base and current policy outcomes."""
    ledger = apply_policy(
        build_ledger(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    base_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    extra_cols = [name for name in MEASUREMENTS if name not in base_cols]
    base_failed = (~BASE_POLICY.keeps()).alias("base_failed")
    return ledger.select(
        "doc_id",
        *base_cols,
        base_failed,
        "kept",
        "failed_rules",
        "policy_version",
        *extra_cols,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_path())
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages and summarize the matched items and edits."""
    matches_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_matches"),
        size(array_distinct("matches.item_id")).cast("bigint").alias("n_items"),
        array_min("matches.item_id").alias("first_item"),
        array_min("matches.edits").alias("fewest_edits"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(1, of=3))
    predictions_df = identify_languages(
        docs, learn_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by a deterministic hash of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
