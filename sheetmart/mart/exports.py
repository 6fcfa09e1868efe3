"""Denormalised exports that can be queried without joining the star schema.

Each function overwrites the previous export at ``<target>/<name>`` and returns the data read back
from that path, which contains only the current export as plain Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from sheetmart.execution import broadcast_if_small, materialize, spread
from sheetmart.operators.keys import get_lookup_table, with_natural_keys
from sheetmart.operators.panel import (
    compute_group_means,
    compute_monthly_means,
    with_month_attributes,
)
from sheetmart.operators.variation import build_wide_report
from sheetmart.schema import FACTS, GROUPS, METRICS, SERVICES, Star
from sheetmart.sources.store import TableStore

FLAT_FACTS = "flat_facts"
WIDE_SHEETS = "wide_sheets"
TOP_GROUPS_REPORT = "top_groups_report"

_SERVICE_AND_YEAR = ["servico_sigla", "ano"]
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32


def export_flat(star: Star, target: TableStore) -> DataFrame:
    """Export all facts with their dimension attributes, partitioned by service and year."""
    services = get_lookup_table(star, SERVICES).toDF(
        SERVICES.id, "servico_sigla", "servico_nome"
    )
    groups = broadcast_if_small(star[GROUPS]).select(
        GROUPS.id, col("nome").alias(GROUPS.label)
    )
    enriched = with_natural_keys(
        spread(star[FACTS]).join(groups, GROUPS.id), star, [METRICS]
    )
    flat = with_month_attributes(enriched.join(services, SERVICES.id), star).select(
        FACTS.id,
        "ano",
        "mes",
        "ano_mes",
        "grupo_economico",
        "servico_sigla",
        "servico_nome",
        "metrica_nome",
        "valor",
    )
    return _overwrite_by_service_and_year(target, FLAT_FACTS, flat)


def export_wide(star: Star, target: TableStore) -> DataFrame:
    """Export monthly means in the publishers' wide format, partitioned by service and year.

    Each partition has one row per group and metric, with months pivoted to ``m01`` through ``m12``.
    """
    series_keys = [SERVICES.id, GROUPS.id, METRICS.id]
    months = {f"m{month:02d}": col("mes") == month for month in range(1, 13)}
    pivoted = (
        compute_monthly_means(star[FACTS], star, series_keys)
        .groupBy(*series_keys, "ano")
        .agg(
            *(
                F.max(when(cond, col("group_mean"))).alias(m)
                for m, cond in months.items()
            )
        )
    )
    wide = with_natural_keys(pivoted, star, [GROUPS, SERVICES, METRICS]).select(
        *_SERVICE_AND_YEAR, "grupo_economico", "metrica_nome", *months
    )
    # Rebalance so the many upstream tasks don't each write a small file to every partition.
    rebalanced = wide.hint("rebalance", *_SERVICE_AND_YEAR)
    return _overwrite_by_service_and_year(target, WIDE_SHEETS, rebalanced)


def export_top_groups_report(
    star: Star, target: TableStore, metric: str, group_count: int = 20
) -> tuple[DataFrame, list[str]]:
    """Export the variation report for the groups with the most facts.

    Returns the report and the group names. Column names combine rank and group name, since group
    names alone can be empty or differ only in case.
    """
    means = materialize(compute_group_means(star, metric))
    fact_counts = means.groupBy(GROUPS.id).agg(F.sum("facts").alias("facts"))
    ranked = with_natural_keys(fact_counts, star, [GROUPS]).orderBy(
        desc("facts"), GROUPS.label
    )
    top_groups = ranked.take(group_count)
    columns = {
        row[GROUPS.id]: f"{n:02d} {row[GROUPS.label]}"
        for n, row in enumerate(top_groups, 1)
    }
    report = build_wide_report(means, GROUPS.id, columns)
    return _replace(target, TOP_GROUPS_REPORT, report), [
        row[GROUPS.label] for row in top_groups
    ]


def _overwrite_by_service_and_year(
    target: TableStore, name: str, df: DataFrame
) -> DataFrame:
    with _concurrent_output_writers(df.sparkSession):
        written = _replace(target, name, df, _SERVICE_AND_YEAR)
    # Empty partition values are read back as null. Service codes are never null, so restore "".
    return written.fillna("", ["servico_sigla"]).select(*df.columns)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid sorting by the partition columns.

    A task that exceeds the writer limit falls back to sorting its remaining rows. An existing
    session setting is left unchanged.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def _replace(
    target: TableStore, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    target.replace_in_place(name, df, partition_by)
    return target.read(name, df.schema)
