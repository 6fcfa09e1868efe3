"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four filter rows and preserve the input schema, including any extra columns. An empty input
runs through all stages and produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from sheetmart.execution import scratch_scope, create_scratch_dir
from sheetmart.llm.decontamination import find_contamination
from sheetmart.llm.language import identify_languages, learn_dictionaries
from sheetmart.llm.near_duplicates import drop_near_duplicates
from sheetmart.llm.packing import pack_documents
from sheetmart.llm.quality import CURRENT_POLICY, build_ledger
from sheetmart.llm.tables import read_benchmark, read_documents
from sheetmart.llm.tokens import tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return _filter_documents(docs, build_ledger, CURRENT_POLICY.keeps())


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous or that contain no letters.

    Language dictionaries are learned from rows with a ``lang`` label; that column is not modified.
    If no row is labeled, languages cannot be identified and all rows are kept.
    """
    if not (dictionaries := learn_dictionaries(docs)):
        return docs
    return _filter_documents(
        docs, lambda df: identify_languages(df, dictionaries), ~col("rejected")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = read_benchmark(spark, sf_dir)
    return _filter_documents(
        docs, lambda df: find_contamination(df, benchmark), ~col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text yields a single end token.

    Returns one row per document segment, with its position, token ``ids`` and their checksum.
    """
    return pack_documents(docs, tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    only reruns tasks of the current stage. The result is available until the application ends.
    """
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate and filter rows, nesting them in a struct so ``annotate`` can't overwrite columns."""
    nested_df = docs.select(struct("*").alias("document"), "text")
    return annotate(nested_df).filter(condition).select("document.*")
