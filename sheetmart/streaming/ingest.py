"""Streaming ingestion of raw workbooks and fetched portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from sheetmart.settings import DEFAULTS, Settings
from sheetmart.sources import workbooks
from sheetmart.sources.portal import extract_resources
from sheetmart.sources.store import Markers, TableStore
from sheetmart.streaming.batches import KeyedTable, start_job

OBSERVATIONS = "observations"
QUARANTINED_FILES = "quarantined_files"


def start_workbook_ingest(
    files: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append unpadded observations from incoming workbooks and quarantine skipped files."""

    def process_batch(batch_df: DataFrame, markers: Markers) -> None:
        decoded_df = workbooks.stored(batch_df, reader=store.spark)
        appends = {OBSERVATIONS: workbooks.observations(decoded_df, settings)}
        if not (skipped_df := workbooks.skipped_files(decoded_df)).isEmpty():
            appends[QUARANTINED_FILES] = skipped_df
        store.publish(store.stage_appends(appends), markers)

    decoded_stream = workbooks.decode_workbooks(files, settings)
    return start_job(decoded_stream, store, "workbook_ingest", process_batch, interval)


def ingested_observations(store: TableStore) -> DataFrame:
    return store.read(OBSERVATIONS, workbooks.OBSERVATIONS_SCHEMA)


def quarantined_files(store: TableStore) -> DataFrame:
    return store.read(QUARANTINED_FILES, workbooks.SKIPPED_FILES_SCHEMA)


def _merge_link_records(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("site", "href").agg(
        F.min("earliest").alias("earliest"),
        F.max("last_seen").alias("last_seen"),
        F.sum("page_count").alias("page_count"),
    )


LINK_REGISTRY = KeyedTable(
    "link_register",
    "site string, href string, earliest struct<fetched_at: timestamp_ntz, page_id: bigint, "
    "item_index: int, title: string>, last_seen timestamp_ntz, page_count bigint",
    _merge_link_records,
)


def start_link_register(
    pages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per site and download link. Pages may arrive out of order."""

    def process_batch(resources_df: DataFrame, markers: Markers) -> None:
        links_df = resources_df.groupBy("site", "href", "page_id").agg(
            F.min(struct("fetched_at", "page_id", "item_index", "title")).alias(
                "earliest"
            ),
            F.max("fetched_at").alias("last_seen"),
            lit(1).cast("long").alias("page_count"),
        )
        LINK_REGISTRY.upsert(store, links_df, markers)

    resource_stream = extract_resources(
        pages.select("page_id", "site", "fetched_at", "html")
    )
    return start_job(resource_stream, store, "link_register", process_batch, interval)


def link_register(store: TableStore) -> DataFrame:
    """Return each link with its earliest title, first and last seen timestamps, and page count."""
    return LINK_REGISTRY.read(store).select(
        "site",
        "href",
        "earliest.title",
        col("earliest.fetched_at").alias("first_seen"),
        "last_seen",
        "page_count",
    )
