"""Incremental loads that update part of the fact table and preserve all other fact ids.

Only slices present in the input are written, regardless of table size. Facts that were appended
or branched from elsewhere are not yet partitioned by slice; the first incremental load migrates
them into slice folders.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sheetmart.execution import materialize, scratch_scope, union_all
from sheetmart.mart.loading import LoadResult, add_members
from sheetmart.mart.slices import (
    FACTS_WITH_ORIGIN,
    slice_name,
    stage_facts,
    stage_new_facts,
)
from sheetmart.mart.tables import LAST_FACT_ID, Mart
from sheetmart.operators.keys import resolve_dimension_ids, loadable
from sheetmart.operators.members import get_incoming_members
from sheetmart.operators.restatements import current_reports
from sheetmart.schema import FACTS, GRAIN
from sheetmart.sources.store import Changes, partition_of

UPDATED_GRAINS = "updated_grains"


def replace_slices(mart: Mart, observations: DataFrame) -> LoadResult:
    """Overwrite every fact slice that has at least one loadable observation."""
    loadable_df = loadable(observations, mart.star(), mart.settings)
    new_member_counts = add_members(
        mart, get_incoming_members(loadable_df, mart.settings)
    )
    last_id = mart.last_fact_id()
    with scratch_scope(mart.spark):
        folders, loaded = stage_new_facts(
            mart, resolve_dimension_ids(loadable_df, mart.star()), last_id
        )
        if loaded:
            incoming_slices = sorted(set(map(partition_of, folders)))
            if unpartitioned_folders := mart.split_folders(FACTS.name, ())[0]:
                unpartitioned_df = mart.read_folders(
                    unpartitioned_folders, FACTS_WITH_ORIGIN
                )
                folders += stage_facts(
                    mart, unpartitioned_df.filter(~slice_name().isin(incoming_slices))
                )
            _publish_slices(
                mart, incoming_slices, {FACTS.name: folders}, last_id + loaded
            )
    return LoadResult(new_member_counts, loaded, observations.count() - loaded).logged()


def merge_restatements(mart: Mart, observations: DataFrame) -> LoadResult:
    """Upsert each site's current report, replacing existing facts with the same grain.

    A grain reported by several sites gets one fact per site. After the merge, ``updated_grains``
    lists the grains whose existing facts were replaced.
    """
    loadable_df = loadable(observations, mart.star(), mart.settings)
    new_member_counts = add_members(
        mart, get_incoming_members(loadable_df, mart.settings)
    )
    last_id = mart.last_fact_id()
    with scratch_scope(mart.spark):
        reports = current_reports(
            resolve_dimension_ids(loadable_df, mart.star()), ["site", *GRAIN]
        )
        incoming_facts = materialize(reports.select(*GRAIN, "valor"))
        folders, loaded = stage_new_facts(mart, incoming_facts, last_id)
        if loaded:
            incoming_slices = set(map(partition_of, folders))
            affected_folders, _ = mart.split_folders(FACTS.name, incoming_slices)
            existing_facts = mart.read_folders(affected_folders, FACTS_WITH_ORIGIN)
            grain_folders = [
                mart.stage(
                    UPDATED_GRAINS, _intersect_grains(existing_facts, incoming_facts)
                )
            ]
            retained_facts = existing_facts.join(
                _read_grains(mart, grain_folders), GRAIN, "left_anti"
            )
            changes = {
                FACTS.name: folders + stage_facts(mart, retained_facts),
                UPDATED_GRAINS: grain_folders,
            }
            _publish_slices(mart, incoming_slices, changes, last_id + loaded)
    return LoadResult(
        new_member_counts, loaded, observations.count() - loadable_df.count()
    ).logged()


def updated_grains(mart: Mart) -> DataFrame:
    """Return the grains (month, group, service, metric) whose facts the last merge replaced."""
    return _read_grains(mart, mart.folders(UPDATED_GRAINS))


def _read_grains(mart: Mart, folders: list[str]) -> DataFrame:
    return mart.read_folders(folders, ", ".join(f"{name} bigint" for name in GRAIN))


def _intersect_grains(*dfs: DataFrame) -> DataFrame:
    """Find common grains by aggregating, which, unlike a join, reduces hot keys pre-shuffle."""
    tagged = union_all(
        df.select(*GRAIN, lit(i).alias("side")) for i, df in enumerate(dfs)
    )
    grains = tagged.groupBy(*GRAIN).agg((F.min("side") < F.max("side")).alias("common"))
    return grains.filter("common").drop("common")


def _publish_slices(
    mart: Mart, slices: Collection[str], staged: Changes, last_id: int
) -> None:
    """Publish the staged folders, replacing any folder that may hold facts from these slices."""
    _, unaffected_folders = mart.split_folders(FACTS.name, slices)
    changes = staged | {FACTS.name: unaffected_folders + staged[FACTS.name]}
    mart.check(changes)
    mart.publish(changes, {LAST_FACT_ID: last_id})
