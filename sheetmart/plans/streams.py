"""Streaming jobs run as backfills: each replays a stored table and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmart.operators.keys import with_natural_keys
from sheetmart.plans.trials import clone_mart, create_temp_store
from sheetmart.schema import FACTS, LABELS
from sheetmart.streaming import ingest, mart_load, views
from sheetmart.streaming.sources import replay_table


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks incrementally and return the resulting observation table."""
    files = replay_table(spark, data_dir, "workbook_files")
    store = create_temp_store(spark)
    ingest.start_workbook_ingest(files, store).awaitTermination()
    return ingest.ingested_observations(store)


def stream_new_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download link registry, built incrementally from fetched portal pages."""
    pages = replay_table(spark, data_dir, "catalog_pages")
    store = create_temp_store(spark)
    ingest.start_link_register(pages, store).awaitTermination()
    return ingest.link_register(store)


def stream_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts a streaming load appends to the mart, one per distinct observation."""
    observations = replay_table(spark, data_dir, "staged_observations")
    mart = clone_mart(spark, data_dir)
    mart_load.start_mart_load(observations, mart).awaitTermination()
    appended_facts = with_natural_keys(mart_load.read_streamed_facts(mart), mart.star())
    return appended_facts.select("obs_id", FACTS.id, *LABELS, "valor")


def stream_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per key, accounting for corrections and late-arriving rows."""
    observations = replay_table(spark, data_dir, "staged_observations")
    store = create_temp_store(spark)
    views.start_current_values(observations, store).awaitTermination()
    return views.CURRENT_VALUES.read(store)


def stream_variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variation report, updated with each micro-batch of observations."""
    observations = replay_table(spark, data_dir, "staged_observations")
    store = create_temp_store(spark)
    views.start_live_report(observations, store).awaitTermination()
    return views.live_report(store)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct, null and overdue observations per day and service."""
    observations = replay_table(spark, data_dir, "staged_observations")
    store = create_temp_store(spark)
    views.start_delivery_monitor(observations, store).awaitTermination()
    return views.DAILY_DELIVERIES.read(store)
