"""Shared streaming utilities: exactly-once publishing, upserts and deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetmart.execution import map_batches, scratch_scope
from sheetmart.sources.store import Changes, Markers, TableStore, upsert_count_marker


def start_job(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Markers], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, markers)`` on each unpublished batch.

    ``process_batch`` must read the batch once and publish ``markers`` together with its changes.
    The markers record the batch ID, so a batch replayed after a restart is detected and skipped.
    The checkpoint is kept in the store, so restarting the job on the same store resumes it.

    ``interval`` is the trigger interval, such as ``"5 minutes"``. If omitted, the job processes
    all available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_published_id = store.mark(name)
        if last_published_id is not None and batch_id < last_published_id:
            raise RuntimeError(f"the checkpoint of {name} is older than its tables")
        if batch_id == last_published_id:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            process_batch(batch_df, {name: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Rewriting the whole table for every batch would slow the stream down as the table grows.
    Instead, each upsert compacts its rows with only the most recent folders: every second upsert
    merges the previous folder, every fourth the previous two, and so on. Both the rewrites per row
    and the folders merged on read are therefore logarithmic in the number of upserts.

    Attributes:
        merge: Reduces rows to one per key. Must be commutative and associative.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, store: TableStore, changes: Changes | None = None) -> DataFrame:
        """Read the published table, or its staged version if ``changes`` is given."""
        folders = changes[self.name] if changes else store.folders(self.name)
        df = store.read_folders(folders, self.schema)
        return self.merge(df) if len(folders) > 1 else df

    def stage_upsert(
        self, store: TableStore, rows: DataFrame
    ) -> tuple[Changes, Markers]:
        upsert_count = (store.mark(upsert_count_marker(self.name)) or 0) + 1
        folders = store.folders(self.name)
        # The table has one folder per set bit in the upsert count.
        retained_count = upsert_count.bit_count() - 1
        recent_df = store.read_folders(folders[retained_count:], self.schema)
        folder = store.stage(
            self.name, self.merge(recent_df.unionByName(rows.select(recent_df.columns)))
        )
        return {self.name: [*folders[:retained_count], folder]}, {
            upsert_count_marker(self.name): upsert_count
        }

    def upsert(self, store: TableStore, rows: DataFrame, markers: Markers) -> None:
        changes, upsert_markers = self.stage_upsert(store, rows)
        store.publish(changes, {**markers, **upsert_markers})


def deduplicate_observations(stream: DataFrame) -> DataFrame:
    """Emit each ``obs_id`` once, in the first batch containing it, however late duplicates arrive.

    Only the IDs are kept in state. All duplicates of an ID go to the same task, so each Arrow
    batch is deduplicated before the shuffle to limit skew.
    """
    return map_batches(stream, _deduplicate_by_id, stream.schema).dropDuplicates(
        ["obs_id"]
    )


def _deduplicate_by_id(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    encoded_ids = rows["obs_id"].dictionary_encode(null_encoding="encode").indices
    return [rows.take(np.unique(encoded_ids, return_index=True)[1])]
