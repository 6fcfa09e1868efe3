"""Streaming sources for the input tables: watch a folder or replay a stored table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from sheetmart.execution import create_scratch_dir
from sheetmart.sources.tables import SCHEMAS, read_table, table_path

# Duplicates can arrive arbitrarily late, so state is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table``."""
    reader = _create_streaming_session(spark).readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to backfill a streaming job.

    Batches consist of whole files, so a table with too few is first rewritten as smaller files.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        rows_per_file = (
            df.count() // (num_batches * spark.sparkContext.defaultParallelism) + 1
        )
        folder = f"{create_scratch_dir(spark, 'replay')}/{table}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return read_folder_stream(
        spark, folder, table, ceil(len(df.inputFiles()) / num_batches)
    )


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with stateful streaming defaults, overridden by the caller's config."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    session = spark.newSession()
    for key, value in (STATE_SETTINGS | shuffle_conf | spark.conf.getAll).items():
        if session.conf.isModifiable(key) or key in STATE_SETTINGS:
            session.conf.set(key, value)
    return session
