"""Helpers for materializing intermediate results, sizing partitions and parallelizing work."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from itertools import chain
from math import ceil
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.sources.filesystem import FileSystem

MAX_BROADCAST_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 32 * 2**20
_SMALL_SPLIT_BYTES = 8 * 2**20
_SPLIT_BYTES = 128 * 2**20
_MAX_TASKS = 1_000_000
# Narrow rows take about 30x more space in a hash table than in Parquet files.
_HELD_BYTES = 4 * 2**20
# Aggregating this multiple of _HELD_BYTES uses about as much memory as shuffle-sorting a full split.
_MAX_IN_MEMORY_SHARES = 8
# Spark reports estimates this high when the size is unknown.
_UNKNOWN_SIZE = 2**55

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application ends.
    """
    scratch_dir = f"{_get_shared_root(spark)}/sheetmart-{purpose}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a fallback scratch root for local mode, without modifying the Spark config."""
    return tempfile.mkdtemp(prefix="sheetmart-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. For jobs that only output stored tables."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            FileSystem(spark, scratch_dir).remove_temporary_folder(scratch_dir)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch directory and reading them back.

    This truncates the lineage and survives executor loss. It also helps when joining aggregates
    back to their detail rows: Spark sees their actual size and broadcasts them only if they are
    small. Otherwise both sides are plain shuffles, which lets Spark split skewed keys.

    ``reader`` is the session to read back with; a stateful stream's session has AQE disabled.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'rows')}/data"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for a stored table) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows`` without running a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def coalesce_by_size(rows: DataFrame) -> DataFrame:
    """Coalesce to a partition count based on the number of cores and the input size.

    A session is configured for its largest shuffle, which would give small inputs too many tasks
    and files. Inputs that are large or of unknown size keep their partitioning.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    num_splits = ceil(
        input_bytes
        / spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, 2 * num_splits)
    return rows.coalesce(num_partitions) if num_partitions < _MAX_TASKS else rows


def estimate_in_memory_tasks(rows: DataFrame) -> int | None:
    """Estimate the task count that keeps per-task memory low when ``rows`` are held in memory.

    Returns None to defer to Spark if the input fits in one task or its size is unknown.
    """
    if (
        rows.isStreaming
        or not _HELD_BYTES < (input_bytes := estimate_input_bytes(rows)) < _UNKNOWN_SIZE
    ):
        return None
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(ceil(input_bytes / _HELD_BYTES), _MAX_TASKS))


def choose_scan_fanout(spark: SparkSession, tasks: int) -> int:
    """Choose a scan's shuffle partition count, given that ``tasks`` would keep task memory low.

    Up to the bypass merge threshold, a scan streams its shuffle output. Above it, it buffers and
    sorts its whole split. Cap the count there unless each reducer would then need even more memory.
    """
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return (
        threshold if threshold < tasks <= threshold * _MAX_IN_MEMORY_SHARES else tasks
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small stored or local table; larger ones use a shuffle join.

    Use this for low-cardinality join keys, where a shuffle would send all rows to a few tasks.
    """
    return (
        broadcast(rows) if _estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES else rows
    )


def spread(rows: DataFrame, growth: float = 1) -> DataFrame:
    """Repartition a scan ahead of expensive per-row processing.

    A small input is distributed across all cores. A large one has enough splits and isn't shuffled,
    unless the next step expands it by a ``growth`` factor that would make tasks run far too long.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    if size_bytes >= _UNKNOWN_SIZE or (
        size_bytes > num_cores * _SMALL_SPLIT_BYTES and growth <= 2
    ):
        return rows
    return rows.repartition(
        max(num_cores, min(ceil(size_bytes * growth / _SPLIT_BYTES), _MAX_TASKS))
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a Python function to each Arrow batch on the executors."""
    # Pickle the package by value so it doesn't need to be installed on executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return rows.mapInArrow(
        lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def flat_map(
    rows: DataFrame,
    column: str,
    func: Callable[[Any], Iterable[tuple]],
    schema: str,
    size_of: Callable[[Any], int] = lambda _: 0,
) -> DataFrame:
    """Replace ``column`` with the rows of ``schema`` that ``func`` yields for each value.

    The other columns are repeated on each output row. Output is emitted in small Arrow batches to
    bound task memory. If rows can be large, pass ``size_of`` to report each row's size in bytes.
    """
    passthrough_schema = rows.drop(column).schema
    generated_schema = StructType.fromDDL(schema)
    names = passthrough_schema.names + generated_schema.names
    types = to_arrow_schema(generated_schema).types

    def iter_chunks(values: pa.Array) -> Iterator[list[tuple]]:
        chunk, chunk_bytes = [], 0
        for row_index, value in enumerate(values):
            for result in func(value.as_py()):
                chunk.append((row_index, *result))
                chunk_bytes += size_of(result)
                if len(chunk) == _ROWS_PER_BATCH or chunk_bytes > _BYTES_PER_BATCH:
                    yield chunk
                    chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk

    def expand_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batch[column]):
            row_indices, *values = zip(*chunk)
            arrays = batch.drop_columns([column]).take(pa.array(row_indices)).columns
            yield pa.RecordBatch.from_arrays(
                [*arrays, *map(pa.array, values, types)], names
            )

    return map_batches(
        rows, expand_batch, StructType([*passthrough_schema, *generated_schema])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
