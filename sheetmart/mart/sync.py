"""Incrementally sync an observations table as source files are added, modified and deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from sheetmart.execution import materialize, scratch_scope
from sheetmart.operators.files import triage, with_digests
from sheetmart.settings import DEFAULTS, Settings
from sheetmart.sources import workbooks
from sheetmart.sources.store import TableStore

FILE_REGISTER = "file_register"
SYNCED_OBSERVATIONS = "synced_observations"

_REGISTER_SCHEMA = (
    "file_id bigint, site string, folder string, file_name string, change string, "
    "modified_at timestamp_ntz, size_bytes bigint, digest string, outcome string, error string"
)
_BUCKETS = "sync_buckets"


def sync_workbooks(
    store: TableStore,
    files: DataFrame,
    settings: Settings = DEFAULTS,
    num_buckets: int = 32,
) -> None:
    """Load new and modified workbooks from a file listing, and delete the rows of removed ones.

    ``files`` comes from ``sheetmart.sources.folders``. A workbook with unchanged size and
    modification time isn't opened, and one with an unchanged digest isn't decoded. Other files
    are never opened, so their changes are detected by size only. The file register and the
    observations are published together, and an interrupted sync is safe to retry.

    Observations are bucketed by file into ``num_buckets`` folders. The first sync fixes the bucket
    count. Only buckets affected by a change are rewritten.
    """
    num_buckets = store.mark(_BUCKETS) or num_buckets
    bucket = pmod("file_id", lit(num_buckets)).cast("string")
    with scratch_scope(store.spark):
        entries = materialize(
            _with_changes(triage(files, settings), file_register(store))
        )
        changed_files = entries.filter("change <> 'unchanged'")
        decoded = workbooks.stored(
            workbooks.decode_workbooks(
                changed_files.filter("decision = 'read'"), settings
            )
        )
        incoming_df = workbooks.observations(decoded, settings)

        files_to_sync = changed_files.filter(
            "decision = 'read' OR old.outcome = 'loaded'"
        )
        (affected_buckets,) = files_to_sync.agg(collect_set(bucket)).first()
        affected_folders, folders = store.split_folders(
            SYNCED_OBSERVATIONS, set(affected_buckets)
        )
        if affected_buckets:
            existing_df = store.read_folders(
                affected_folders, workbooks.OBSERVATIONS_SCHEMA
            )
            merged_df = existing_df.join(
                changed_files, "file_id", "left_anti"
            ).unionByName(incoming_df)
            folders += store.stage_partitions(SYNCED_OBSERVATIONS, merged_df, bucket)
        register = _with_outcomes(entries, decoded).select(file_register(store).columns)
        changes = {FILE_REGISTER: [store.stage(FILE_REGISTER, register)]}
        store.publish(changes | {SYNCED_OBSERVATIONS: folders}, {_BUCKETS: num_buckets})


def file_register(store: TableStore) -> DataFrame:
    """Return each file the last sync listed or found removed, with ``change`` and ``outcome``."""
    return store.read(FILE_REGISTER, _REGISTER_SCHEMA)


def synced_observations(store: TableStore) -> DataFrame:
    """Return the unpadded observations from the files present at the last sync."""
    return store.read(SYNCED_OBSERVATIONS, workbooks.OBSERVATIONS_SCHEMA)


def _with_changes(files: DataFrame, register: DataFrame) -> DataFrame:
    """Outer-join the listing and register, adding the ``old`` entry, ``digest`` and ``change``."""
    old_entry = struct("modified_at", "size_bytes", "digest", "outcome", "error").alias(
        "old"
    )
    registered = register.filter("change <> 'removed'").select(
        *workbooks.FILE_COLUMNS, old_entry
    )
    entries = materialize(files.join(registered, workbooks.FILE_COLUMNS, "full"))

    def is_unchanged(col_name: str) -> Column:
        return col(col_name).eqNullSafe(col(f"old.{col_name}"))

    is_selected = col("decision") == "read"
    can_reuse_digest = (
        is_unchanged("size_bytes")
        & is_unchanged("modified_at")
        & isnotnull("old.digest")
    )
    files_to_hash = entries.filter(is_selected & ~can_reuse_digest).select(
        "file_id", "size_bytes", "location"
    )
    change_type = (
        when(isnull("location"), "removed")
        .when(isnull("old"), "added")
        .when(is_unchanged("size_bytes") & is_unchanged("digest"), "unchanged")
        .otherwise("changed")
    )
    return (
        entries.join(
            with_digests(files_to_hash).select("file_id", "digest"), "file_id", "left"
        )
        .withColumn("digest", when(is_selected, coalesce("digest", "old.digest")))
        .withColumn("change", change_type)
    )


def _with_outcomes(entries: DataFrame, decoded: DataFrame) -> DataFrame:
    failures = workbooks.skipped_files(decoded).select("file_id", "error")
    error = when(col("change") == "unchanged", col("old.error")).otherwise(col("error"))
    outcome = (
        when(col("decision") != "read", "ignored")
        .when(isnotnull("error"), "unreadable")
        .when(col("decision") == "read", "loaded")
    )
    with_errors = entries.join(failures, "file_id", "left").withColumn("error", error)
    return with_errors.withColumn("outcome", outcome)
