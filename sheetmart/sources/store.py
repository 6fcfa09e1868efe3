"""Atomic publishing of plain Parquet tables.

Overwriting a Parquet folder deletes the old rows before the new ones are fully written. Instead,
jobs write only to new folders, then publish a small JSON manifest listing every table's folders.
A job that fails before publishing leaves no changes visible to readers, and nothing is deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetmart.execution import run_concurrently
from sheetmart.sources.filesystem import FileSystem
from sheetmart.sources.tables import create_empty_df

# Maps each changed table's name to its complete new list of folders.
Changes = dict[str, list[str]]
# Numeric metadata published with the tables, such as a stream's last batch id.
Markers = Mapping[str, int | None]

PARTITION = "part"

_STAGED_NAME = re.compile(r"([0-9]+)-[0-9a-f]{8}")


class ConcurrentWriteError(RuntimeError):
    """Another writer published first. No changes were applied; reopen the store and retry."""


class TableStore:
    """Versioned tables under ``root``, using the latest snapshot published when it was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        manifests = self._files.names(f"{self.root}/_versions")
        self.version = max(
            (int(n[:-5]) for n in manifests if n.endswith(".json")), default=0
        )
        self._state = {"tables": {}, "marks": {}}
        if self.version:
            self._state = json.loads(
                self._files.read_text(self._version_file(self.version))
            )

    def tables(self) -> list[str]:
        return list(self._state["tables"])

    def folders(self, table: str) -> list[str]:
        return list(self._state["tables"].get(table, []))

    def mark(self, name: str) -> int | None:
        return self._state["marks"].get(name)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.read_folders(self.folders(table), schema)

    def read_folders(
        self, folders: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new folder that is invisible to readers until published."""
        folder = self._new_folder(table)
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Stage several tables concurrently and return the new folder for each."""
        folders = run_concurrently(
            self.spark, lambda table: self.stage(table, tables[table]), tables
        )
        return dict(zip(tables, folders))

    def stage_appends(self, appends: Mapping[str, DataFrame]) -> Changes:
        """Stage rows to append to several tables and return the changes to publish."""
        staged = self.stage_all(appends)
        return {
            table: [*self.folders(table), folder] for table, folder in staged.items()
        }

    def stage_partitions(
        self, table: str, df: DataFrame, partition: Column, sort_by: Sequence[str] = ()
    ) -> list[str]:
        """Stage one folder per ``partition`` value so that each can be replaced independently.

        The values must be valid in folder names. Large partitions are written by multiple tasks.
        """
        rebalanced = df.withColumn(PARTITION, partition).hint("rebalance", PARTITION)
        return self.stage_partitioned(
            table, rebalanced.sortWithinPartitions(PARTITION, *sort_by)
        )

    def stage_partitioned(self, table: str, df: DataFrame) -> list[str]:
        """Stage one folder per ``PARTITION`` value for data already partitioned by that column."""
        parent = self.stage(table, df, [PARTITION])
        return [
            f"{parent}/{name}"
            for name in self._files.names(parent)
            if partition_of(name)
        ]

    def replace_in_place(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite ``<root>/<table>`` with ``df``, for tools that need a fixed path.

        The new folder is fully written before two renames swap it in, and the old one is left
        for cleanup. Raise ``FileExistsError`` if the path exists but this store didn't publish it.
        """
        target_path = f"{self.root}/{table}"
        staging_table = f"_{table}"
        if self._files.exists(target_path) and not self.folders(table):
            raise FileExistsError(target_path)
        staged_path = self.stage(staging_table, df, partition_by)
        backup_path = self._new_folder(staging_table)
        self.publish({table: [target_path], staging_table: []})
        if self._files.exists(target_path):
            self._files.rename(target_path, backup_path)
        self._files.rename(staged_path, target_path)

    def split_folders(
        self, table: str, partitions: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split the table's folders into those that may hold ``partitions`` and the rest."""
        matching, remaining = [], []
        for folder in self.folders(table):
            partition = partition_of(folder)
            (
                matching if partition is None or partition in partitions else remaining
            ).append(folder)
        return matching, remaining

    def publish(self, changes: Changes, markers: Markers | None = None) -> None:
        """Atomically commit a new version that points the changed tables to their new folders."""
        state = {
            "tables": {**self._state["tables"], **changes},
            "marks": {**self._state["marks"], **(markers or {})},
        }
        try:
            self._files.create_text(
                self._version_file(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed since it was opened"
            ) from error
        self.version, self._state = self.version + 1, state

    def leftovers(self) -> list[str]:
        """List orphaned folders from old versions and failed jobs, for a retention job to delete.

        Folders staged since the last publish are excluded because their job may still be running.
        """
        in_use = {
            folder.rpartition("/")[0] if partition_of(folder) else folder
            for folders in self._state["tables"].values()
            for folder in folders
        }
        staged = (
            f"{self.root}/{table}/{name}"
            for table in self._state["tables"]
            for name in self._files.names(f"{self.root}/{table}")
            if (match := _STAGED_NAME.fullmatch(name)) and int(match[1]) <= self.version
        )
        return [folder for folder in staged if folder not in in_use]

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def partition_of(folder: str) -> str | None:
    """Return the partition value from a folder path, or None if it isn't a partition folder."""
    column, _, value = folder.rsplit("/", 1)[-1].partition("=")
    return value if column == PARTITION and value else None


def upsert_count_marker(table: str) -> str:
    """Return the marker name for a table's upsert count. Tables without it read as append-only."""
    return f"{table}_upserts"
