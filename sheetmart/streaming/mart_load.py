"""Append a stream of observations to the mart, inserting new dimension members as needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from sheetmart.execution import materialize
from sheetmart.mart.loading import assign_fact_ids, stage_members
from sheetmart.mart.slices import FACTS_WITH_ORIGIN
from sheetmart.mart.tables import LAST_FACT_ID, Mart
from sheetmart.operators.keys import resolve_dimension_ids, with_rejection_reason
from sheetmart.operators.members import get_incoming_members
from sheetmart.schema import FACTS
from sheetmart.sources.store import Markers
from sheetmart.sources.tables import SCHEMAS
from sheetmart.streaming.batches import deduplicate_observations, start_job

QUARANTINE = "quarantined_observations"


def start_mart_load(
    observations: DataFrame, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate observations, load the valid ones as facts and quarantine the rest.

    Each batch's dimension members, facts and quarantined rows are validated and then published
    atomically.
    """

    def process_batch(batch_df: DataFrame, markers: Markers) -> None:
        checked_df = with_rejection_reason(
            materialize(batch_df, reader=mart.spark), mart.star(), mart.settings
        )
        valid_df = checked_df.filter(isnull("obstacle"))
        changes, _ = stage_members(mart, get_incoming_members(valid_df, mart.settings))
        last_id = mart.last_fact_id()
        facts_df, fact_count = assign_fact_ids(
            resolve_dimension_ids(valid_df, mart.star(changes)), last_id, "obs_id"
        )
        appends = {FACTS.name: facts_df} if fact_count else {}
        if not (rejected_df := checked_df.filter(isnotnull("obstacle"))).isEmpty():
            appends[QUARANTINE] = rejected_df
        changes |= mart.stage_appends(appends)
        mart.check(changes)
        mart.publish(changes, {**markers, LAST_FACT_ID: last_id + fact_count})

    return start_job(
        deduplicate_observations(observations),
        mart,
        "mart_load",
        process_batch,
        interval,
    )


def read_streamed_facts(mart: Mart) -> DataFrame:
    """Return the facts appended by the stream, each with its source ``obs_id``."""
    return mart.read(FACTS.name, FACTS_WITH_ORIGIN).filter(isnotnull("obs_id"))


def quarantined_observations(mart: Mart) -> DataFrame:
    return mart.read(QUARANTINE, f"{SCHEMAS['staged_observations']}, obstacle string")
