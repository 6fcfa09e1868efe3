"""List folders into a file metadata table like ``workbook_files``, without opening any file.

The table has ``size_bytes`` and ``location`` instead of ``content``. Listing runs in executor
tasks, per site. Spark's built-in listing skips empty files and names that start with ``_`` or
``.``, which would cause a refresh to delete their facts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    when,
    xxhash64,
)

from sheetmart.execution import flat_map, materialize
from sheetmart.operators.files import DOWNLOAD, MANUAL
from sheetmart.sources.filesystem import FileSystem
from sheetmart.sources.task_files import resolve_location

_LISTING_TASKS_PER_CORE = 2


def read_site_folders(
    spark: SparkSession, root: str, failed_sites: Collection[str] = ()
) -> DataFrame:
    """List the files in ``<root>/<site>/download`` and ``<root>/<site>/manual`` for every site.

    Downloads are marked ``fetch_ok`` except for ``failed_sites``. A missing root yields no rows.
    """
    root = _absolute_path(spark, root)
    root_df = spark.range(1, numPartitions=1).select(lit(root).alias("root"))
    num_partitions = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    folders = (
        flat_map(root_df, "root", _list_subfolders, "site string")
        .repartition(num_partitions)
        .withColumn("folder", explode(lit([DOWNLOAD, MANUAL])))
        .withColumn("path", concat_ws("/", lit(root), "site", "folder"))
    )
    return _build_file_table(folders, ~col("site").isin(list(failed_sites)))


def read_folder_pair(
    spark: SparkSession,
    download_dir: str,
    manual_dir: str,
    fetch_ok: bool = True,
    site: str = "main",
) -> DataFrame:
    """List one site's download and manual folders. A missing folder is treated as empty."""
    paths = [
        DOWNLOAD,
        _absolute_path(spark, download_dir),
        MANUAL,
        _absolute_path(spark, manual_dir),
    ]
    folders = spark.range(1, numPartitions=1).select(
        lit(site).alias("site"),
        explode(create_map(*map(lit, paths))).alias("folder", "path"),
    )
    return _build_file_table(folders, lit(fetch_ok))


def _absolute_path(spark: SparkSession, path: str) -> str:
    return FileSystem(spark, path).absolute(path).rstrip("/")


def _build_file_table(folders: DataFrame, fetch_ok: Column) -> DataFrame:
    """Build and materialize the file listing so that all steps of a job see the same files."""
    file_schema = "file_name string, modified_at timestamp_ntz, size_bytes bigint, location string"
    entries = flat_map(folders, "path", _list_files, file_schema).select(
        xxhash64("site", "folder", "file_name").alias("file_id"),
        "site",
        "folder",
        "file_name",
        when(col("folder") == DOWNLOAD, fetch_ok).alias("fetch_ok"),
        "modified_at",
        "size_bytes",
        "location",
    )
    return materialize(entries)


def _list_subfolders(location: str) -> Iterator[tuple[str]]:
    for name, entry in _list_entries(location, recursive=False):
        if entry.type == fs.FileType.Directory:
            yield (name,)


def _list_files(location: str) -> Iterator[tuple]:
    for name, entry in _list_entries(location, recursive=True):
        if entry.is_file:
            yield name, (entry.mtime_ns or 0) // 1000, entry.size, f"{location}/{name}"


def _list_entries(location: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    filesystem, path = resolve_location(location)
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            yield entry.path[len(path) + 1 :], entry
