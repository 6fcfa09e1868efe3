"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  TWO\tthree\nfour",
    "one two three four",
    "É é İstanbul ΟΔΟΣ ß ẞ e\u0301 \u00a0x\u2003y\x85z\x1c",
    "it's 12,345.6 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> don't\0",
    "😀 日本語のテキスト 𠀀𠀁 привет, мир \ufffd",
    "a b a b a b a b",
    "same line\nsame line\n \n \nsame line\r\n# * $ % & | < >",
    "x" * 5000,
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, alphabet: str = "aeioulnrst") -> str:
    """Generate random words from ``alphabet``. Different alphabets simulate different languages."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = prose(rng, 1)
    return " ".join(words)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
