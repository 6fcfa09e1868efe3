"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.execution import coalesce_by_size, materialize
from sheetmart.llm.arrays import slice_by_weight

SLICE_BYTES = 2 * 2**20
_SHUFFLE_FILE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Value = TypeVar("Value")
Columns = Mapping[str, Any]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_FILE_CLEANUP_CONF) == "true":
        return materialize(coalesce_by_size(rows))
    conf.set(_SHUFFLE_FILE_CLEANUP_CONF, "true")
    try:
        return materialize(coalesce_by_size(rows))
    finally:
        conf.set(_SHUFFLE_FILE_CLEANUP_CONF, "false")


def _ship_code_to_executors() -> None:
    """Pickle this package by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result.

    Everything ``factory`` references is broadcast, so the caller must bound its size.
    """
    _ship_code_to_executors()
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of the ``text`` column.

    Only the text is sent to Python, and only once, regardless of how the new columns are used.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(func(texts[span]), arrow_schema)
            for span in text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    _ship_code_to_executors()
    result_struct = arrow_udf(compute, spark_schema)(text_or_empty())
    return docs.drop(*spark_schema.names).select(
        "*", inline_outer(array(result_struct))
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _ship_code_to_executors()
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(cols, arrow_schema) for cols in func(batches)),
        schema,
    )


def map_text_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``max_bytes`` of ``column`` data."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[span]) for span in text_slices(batch[column], max_bytes)
            )

    return map_partitions(rows, process_partition, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each ``key`` value with an iterator of its batches. Keys must be sorted and non-null."""

    def split_by_key() -> Iterator[tuple[Any, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *encoded.run_ends.to_pylist()])
            for value, (start, end) in zip(encoded.values.to_pylist(), bounds):
                yield value, batch[start:end]

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
