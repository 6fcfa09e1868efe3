"""Test that streaming jobs produce consistent tables across stops and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from sheetmart.operators.keys import with_natural_keys
from sheetmart.sources.store import TableStore
from sheetmart.streaming import views
from sheetmart.streaming.batches import KeyedTable
from sheetmart.streaming.sources import STATE_SETTINGS, read_folder_stream
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import make_arrow_table, make_observation


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes observations to the landing directory and returns its stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(*rows):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("staged_observations", rows), landing_dir / file_name
        )
        return read_folder_stream(spark, str(landing_dir), "staged_observations")

    return write_batch


def test_late_data_updates_published_report(spark, tmp_path, deliver):
    store = TableStore(spark, f"{tmp_path}/store")

    def ingest_and_read_february(*rows):
        views.start_live_report(deliver(*rows), store).awaitTermination()
        return to_sorted_rows(
            views.live_report(store).select("mes", "taxa_variacao_media", "oi")
        )[-1][1:]

    assert ingest_and_read_february(
        make_observation(1, "OI", 50), make_observation(2, "OI", 60, "2019-02")
    ) == (20, 0)
    assert ingest_and_read_february(
        make_observation(3, "TIM", 30), make_observation(1, "OI", 50)
    ) == (50, -30)


def test_query_with_trigger_interval_stays_active(spark, tmp_path, deliver):
    store = TableStore(spark, f"{tmp_path}/store")
    stream = deliver(make_observation(1, "OI", 1, day=5))
    query = views.start_current_values(stream, store, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver(make_observation(2, "OI", 2, day=4), make_observation(3, "TIM", 3))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(views.CURRENT_VALUES.read(store).select("obs_id"), [(1,), (3,)])


def test_keyed_table_compacts_folders_without_data_loss(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable(
        "sums", "k int, n bigint", lambda df: df.groupBy("k").sum("n").toDF("k", "n")
    )
    folder_counts = []
    for _ in range(8):
        table.upsert(
            store, spark.sql("SELECT explode(array(1, 1, 2)) AS k, 1L AS n"), {}
        )
        folder_counts.append(len(store.folders("sums")))
        num_upserts = len(folder_counts)
        assert_same_rows(table.read(store), [(1, 2 * num_upserts), (2, num_upserts)])
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1]


def test_stream_settings_do_not_leak_into_caller_session(spark, deliver):
    original_conf = spark.conf.getAll
    stream = deliver()
    assert STATE_SETTINGS.items() <= stream.sparkSession.conf.getAll.items()
    assert spark.conf.getAll == original_conf
