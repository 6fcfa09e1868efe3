"""Ingest batches of keyed facts from external writers, accepting or rejecting each atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, size

from sheetmart.execution import materialize, scratch_scope
from sheetmart.mart.tables import Mart
from sheetmart.operators.constraints import with_fact_violations
from sheetmart.schema import FACTS
from sheetmart.sources.tables import SCHEMAS

BATCH_LOG = "batch_log"
QUARANTINE = "quarantined_facts"

_BATCH_LOG_SCHEMA = (
    "batch_id bigint, offered_rows bigint, bad_rows bigint, accepted boolean"
)


def append_batches(mart: Mart, pending: DataFrame) -> None:
    """Append valid batches to the fact table and quarantine any batch with an invalid row.

    The fact table, quarantine and batch log are published together, and batches already in the log
    are skipped, so reruns are idempotent. Resubmit a corrected batch under a new id.
    """
    unprocessed = pending.join(batch_log(mart), "batch_id", "left_anti")
    with scratch_scope(mart.spark):
        validated = materialize(with_fact_violations(unprocessed, mart.star()))
        if validated.isEmpty():
            return
        invalid_count = count_if(size("faults") > 0)
        batch_results = materialize(
            validated.groupBy("batch_id").agg(
                count("*").alias("offered_rows"),
                invalid_count.alias("bad_rows"),
                (invalid_count == 0).alias("accepted"),
            )
        )
        rejected = batch_results.filter(~col("accepted"))
        appends = {
            FACTS.name: FACTS.conform(
                validated.join(rejected, "batch_id", "left_anti")
            ),
            QUARANTINE: validated.join(rejected, "batch_id", "left_semi"),
            BATCH_LOG: batch_results,
        }
        mart.publish(mart.stage_appends(appends))


def batch_log(mart: Mart) -> DataFrame:
    """Return the validation result of every submitted batch."""
    return mart.read(BATCH_LOG, _BATCH_LOG_SCHEMA)


def quarantined_facts(mart: Mart) -> DataFrame:
    """Return all rows from rejected batches. ``faults`` is empty for valid rows."""
    return mart.read(QUARANTINE, f"{SCHEMAS['pending_facts']}, faults array<string>")
