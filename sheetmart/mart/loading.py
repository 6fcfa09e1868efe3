"""The load stage: insert new dimension members, then overwrite the fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from sheetmart.execution import scratch_scope, union_all
from sheetmart.mart.slices import stage_new_facts
from sheetmart.mart.tables import LAST_FACT_ID, Mart
from sheetmart.operators.keys import resolve_dimension_ids, assign_sequential_ids
from sheetmart.operators.members import (
    MEMBER_KEY,
    find_new_members,
    to_dimension_table,
    get_incoming_members,
    get_stored_members,
    with_attributes,
)
from sheetmart.schema import DIMENSIONS, FACTS, GRAIN, METRICS, VALUE_TYPE
from sheetmart.sources.store import Changes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Load statistics: members added per dimension, facts written and observations dropped."""

    new_members: dict[str, int] = field(default_factory=dict)
    loaded: int = 0
    dropped: int = 0

    def logged(self) -> LoadResult:
        log.info(
            "loaded %d facts; new members: %s", self.loaded, self.new_members or "none"
        )
        if self.dropped:
            log.warning(
                "dropped %d observations with a label that has no member", self.dropped
            )
        return self


def stage_members(mart: Mart, members: DataFrame) -> tuple[Changes, dict[str, int]]:
    """Stage new members without publishing, and return the changes and a count per dimension.

    Surrogate keys continue from each dimension's maximum id, in natural key order. Existing
    members are never rewritten, and dimensions without new members are skipped.
    """
    star = mart.star()
    new_members, count = assign_sequential_ids(
        find_new_members(members, star).orderBy(*MEMBER_KEY), "number"
    )
    if not count:
        return {}, {}
    dim_stats = (
        union_all([new_members, get_stored_members(star)])
        .groupBy("dim_name")
        .agg(
            F.count("number").alias("added"),
            (zeroifnull(F.max("member_id")) - F.min("number") + 1).alias("shift"),
        )
        .filter(col("added") > 0)
        .collect()
    )
    id_offsets = {row.dim_name: row.shift for row in dim_stats}
    enriched = with_attributes(new_members, mart.settings)
    inserts = {
        dim.name: to_dimension_table(
            enriched.withColumn("member_id", col("number") + offset), dim
        )
        for dim in DIMENSIONS
        if (offset := id_offsets.get(dim.name)) is not None
    }
    return mart.stage_appends(inserts), {row.dim_name: row.added for row in dim_stats}


def add_members(mart: Mart, members: DataFrame) -> dict[str, int]:
    """Idempotently insert new members and return the number added per dimension."""
    with scratch_scope(mart.spark):
        changes, new_member_counts = stage_members(mart, members)
    if changes:
        mart.check(changes)
        mart.publish(changes)
    return new_member_counts


def assign_fact_ids(
    df: DataFrame, last_id: int, *lineage_cols: str
) -> tuple[DataFrame, int]:
    """Assign fact ids from ``last_id + 1`` to keyed rows, and return the facts and their count.

    Each file is sorted by metric, so that a report on one metric can skip most of its pages.
    """
    facts = df.select(*GRAIN, col("valor").cast(VALUE_TYPE), *lineage_cols)
    return assign_sequential_ids(
        facts.sortWithinPartitions(METRICS.id), FACTS.id, last_id
    )


def replace_facts(
    mart: Mart,
    folders: list[str],
    fact_count: int,
    before_publish: Callable[[DataFrame], None] | None = None,
) -> None:
    """Validate and publish staged facts with ids 1 to ``fact_count``, replacing existing facts.

    If there are no new facts, the fact table is left unchanged.
    """
    if not fact_count:
        log.warning("nothing is loadable; the stored facts stay")
        return
    changes = {FACTS.name: folders}
    if before_publish:
        before_publish(mart.star(changes)[FACTS])
    mart.check(changes)
    mart.publish(changes, {LAST_FACT_ID: fact_count})


def full_load(
    mart: Mart,
    observations: DataFrame,
    before_publish: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Atomically overwrite the fact table with the observations, restarting ids at 1.

    Observations with a label that can't be resolved to a member are dropped and counted. If none
    remain, the fact table is unchanged. Members are published first, as unused ones are harmless.

    Args:
        observations: The four labels and ``valor``. Duplicates and null values are also loaded.
        before_publish: Hook called with the new facts while readers still see the old ones. It
            can raise to abort the load, which is then safe to retry.
    """
    new_member_counts = add_members(
        mart, get_incoming_members(observations, mart.settings)
    )
    with scratch_scope(mart.spark):
        folders, loaded = stage_new_facts(
            mart, resolve_dimension_ids(observations, mart.star()), 0
        )
        replace_facts(mart, folders, loaded, before_publish)
    return LoadResult(new_member_counts, loaded, observations.count() - loaded).logged()
