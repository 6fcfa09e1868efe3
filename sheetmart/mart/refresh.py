"""End-to-end ETL job that refreshes the mart from each site's raw workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetmart.execution import run_concurrently, scratch_scope, union_all
from sheetmart.mart.loading import LoadResult, add_members, replace_facts
from sheetmart.mart.slices import stage_facts
from sheetmart.mart.tables import Mart
from sheetmart.operators.files import in_chosen_folders
from sheetmart.operators.keys import resolve_dimension_ids, assign_sequential_ids
from sheetmart.operators.sheets import TransformResult, transform
from sheetmart.schema import FACTS, GROUPS, METRICS, MONTHS, SERVICES, Star
from sheetmart.sources import workbooks

log = logging.getLogger(__name__)


def refresh(mart: Mart, files: DataFrame) -> LoadResult:
    """Extract, transform and load the workbooks in each site's selected folder.

    ``files`` is a stored file table or a filesystem listing from ``sheetmart.sources.folders``.
    Files that yield no data are skipped; ``workbooks.recorded_skips(mart)`` lists them. If a
    stage produces no rows, the mart's five tables are left unchanged.
    """
    settings = mart.settings
    with scratch_scope(mart.spark):
        decoded = workbooks.extract(in_chosen_folders(files), mart, settings)
        transformed = transform(workbooks.sheet_rows(decoded, settings), settings)
        if not transformed.size:
            log.warning("the workbooks hold no observations; the mart stays as it is")
            return LoadResult()
        new_member_counts = add_members(mart, transformed.members)
        facts, loaded = _build_delivery_facts(transformed, mart.star())
        replace_facts(mart, stage_facts(mart, facts.select(FACTS.columns)), loaded)
    return LoadResult(new_member_counts, loaded, transformed.size - loaded).logged()


def _build_delivery_facts(
    transformed: TransformResult, star: Star
) -> tuple[DataFrame, int]:
    """Return the loadable facts, with ids starting at 1, and their count.

    Padding multiplies the row count by 100 or more, so keys are resolved in wide format and each
    wide row reserves a block of ids. The resulting all-numeric facts are shuffled only to
    partition them by slice.
    """
    row_dimensions = [GROUPS, SERVICES, METRICS]
    wide_df = resolve_dimension_ids(transformed.rows, star, row_dimensions).select(
        "service", "months", "cells", *(dimension.id for dimension in row_dimensions)
    )
    numbered_by_service = run_concurrently(
        wide_df.sparkSession,
        lambda service: assign_sequential_ids(
            wide_df.filter(col("service") == service), "row_no"
        ),
        transformed.widths,
    )
    service_dfs, fact_count = [], 0
    for (df, row_count), width in zip(numbered_by_service, transformed.widths.values()):
        service_dfs.append(
            df.withColumn("first_id", fact_count + (col("row_no") - 1) * width + 1)
        )
        fact_count += row_count * width
    facts = resolve_dimension_ids(
        transformed.padded(union_all(service_dfs)), star, [MONTHS]
    )
    return facts.withColumn(FACTS.id, col("first_id") + col("position")), fact_count
