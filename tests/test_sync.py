"""Test syncing real folders as files are added, changed and removed. The corrupt file is synthetic."""

from __future__ import annotations

import pytest

from sheetmart.mart.sync import (
    SYNCED_OBSERVATIONS,
    file_register,
    sync_workbooks,
    synced_observations,
)
from sheetmart.sources.folders import read_site_folders
from sheetmart.sources.store import TableStore
from tests.comparing import assert_same_rows
from tests.workbooks import row, workbook, write_files


class FailingPublishStore(TableStore):
    def publish(self, changes, marks=None):
        raise OSError("stopped on purpose")


def make_workbook_with_value(value: int) -> bytes:
    return workbook(row("G", "M", "2019-01"), row("OI", "Rate", value))


def test_sync_applies_file_changes_after_failed_publish_and_is_idempotent(
    spark, tmp_path
):
    source_dir = tmp_path / "sites/north/manual"
    store_root = f"{tmp_path}/store"

    def sync(store_cls: type[TableStore] = TableStore) -> TableStore:
        sync_workbooks(
            store := store_cls(spark, store_root),
            read_site_folders(spark, f"{tmp_path}/sites"),
        )
        return store

    initial_files = {
        "_SCM.ods": make_workbook_with_value(1),
        "SMP.ods": make_workbook_with_value(2),
        "STFC.ods": make_workbook_with_value(3),
        ".notes": b"",
    }
    write_files(
        source_dir, initial_files | {"SCM cut.ods": make_workbook_with_value(4)[:50]}
    )
    sync()
    (source_dir / "STFC.ods").unlink()
    write_files(
        source_dir,
        {
            "_SCM.ods": make_workbook_with_value(1),
            "SMP.ods": make_workbook_with_value(5),
            "SCM new.ods": make_workbook_with_value(6),
        },
    )
    with pytest.raises(OSError, match="on purpose"):
        sync(FailingPublishStore)
    store = sync()

    assert_same_rows(
        synced_observations(store).selectExpr("int(valor)"), [(1,), (5,), (6,)]
    )
    assert_same_rows(
        file_register(store).select("file_name", "change", "outcome"),
        [
            ("_SCM.ods", "unchanged", "loaded"),
            ("SMP.ods", "changed", "loaded"),
            ("STFC.ods", "removed", None),
            (".notes", "unchanged", "ignored"),
            ("SCM cut.ods", "unchanged", "unreadable"),
            ("SCM new.ods", "added", "loaded"),
        ],
    )
    assert sync().folders(SYNCED_OBSERVATIONS) == store.folders(SYNCED_OBSERVATIONS)
