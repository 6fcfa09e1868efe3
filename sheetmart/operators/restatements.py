"""Deduplication and versioning of restatements: sites' corrections to previously reported figures.

A figure is one site's value for a month, group, service and metric. Its current report has the
latest ``reported_at``, with ties broken by the highest ``obs_id``, even if its value is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from sheetmart.execution import broadcast_if_small, materialize, union_all
from sheetmart.functions.months import is_overdue
from sheetmart.functions.numbers import exact_mean
from sheetmart.operators.keys import with_dimension_ids, with_natural_keys
from sheetmart.schema import FACTS, GRAIN, LABELS, MONTHS, Star

FIGURE_KEY = ["site", *LABELS]

# Skew threshold: figures with more reports than this can have their history split across tasks.
MAX_REPORTS_PER_TASK = 100_000
_HASH_BUCKETS = 4096


def _report_struct() -> Column:
    """Return a struct that orders reports from oldest to latest."""
    return struct("reported_at", "obs_id", "valor")


def current_reports(
    observations: DataFrame, figure: Sequence[str] = FIGURE_KEY
) -> DataFrame:
    """Return the ``obs_id``, ``reported_at`` and ``valor`` of each figure's latest report."""
    latest_df = observations.groupBy(*figure).agg(
        F.max(_report_struct()).alias("current")
    )
    return latest_df.select(
        *figure, "current.obs_id", "current.reported_at", "current.valor"
    )


def build_value_history(
    observations: DataFrame, max_reports: int = MAX_REPORTS_PER_TASK
) -> DataFrame:
    """Build each figure's SCD Type 2 history, with version numbers and validity intervals.

    A report starts a new version if its value differs from the previous one (null-safe comparison).
    """
    bucket = pmod(xxhash64(*FIGURE_KEY), lit(_HASH_BUCKETS))
    bucket_sizes = dict(observations.groupBy(bucket).count().collect())
    skew_threshold = max(max_reports, 4 * sum(bucket_sizes.values()) // _HASH_BUCKETS)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    is_skewed = bucket.isin(skewed_buckets)
    # Unskewed figures are known to be small, so their aggregation and windows share one shuffle.
    unskewed_history = _build_versions(
        observations.filter(~is_skewed).repartition(*FIGURE_KEY), by_minute=False
    )
    if not skewed_buckets:
        return unskewed_history
    return unskewed_history.unionByName(
        _build_versions(observations.filter(is_skewed), by_minute=True)
    )


def _build_versions(observations: DataFrame, by_minute: bool) -> DataFrame:
    """Build one row per version of each figure.

    With ``by_minute``, windows are partitioned by figure and minute, and per-minute aggregates
    carry state across partition boundaries.
    """
    partition_keys = [*FIGURE_KEY, "minute"] if by_minute else FIGURE_KEY
    report_window = Window.partitionBy(*partition_keys).orderBy("reported_at")
    cross_minute_window = Window.partitionBy(*FIGURE_KEY).orderBy("minute")

    def with_boundary_state(df: DataFrame, **aggs: Column) -> DataFrame:
        if not by_minute:
            return df.withColumns({name: lit(None) for name in aggs})
        agg_cols = (expr.alias(name) for name, expr in aggs.items())
        return df.join(df.groupBy(*partition_keys).agg(*agg_cols), partition_keys)

    reports = (
        observations.groupBy(*FIGURE_KEY, "reported_at")
        .agg(F.max("obs_id").alias("obs_id"), max_by("valor", "obs_id").alias("valor"))
        .withColumn("minute", substring(col("reported_at").cast("string"), 1, 16))
    )
    previous_report = coalesce(lag(_report_struct()).over(report_window), "last_before")
    version_starts = (
        with_boundary_state(
            reports, last_before=lag(F.max(_report_struct())).over(cross_minute_window)
        )
        .withColumn("before", previous_report)
        .filter(isnull("before") | ~col("valor").eqNullSafe(col("before.valor")))
    )
    return with_boundary_state(
        version_starts,
        versions_before=F.sum(count("*")).over(cross_minute_window) - count("*"),
        first_after=lead(F.min("reported_at")).over(cross_minute_window),
    ).select(
        *FIGURE_KEY,
        (zeroifnull("versions_before") + row_number().over(report_window))
        .cast("int")
        .alias("version_no"),
        "valor",
        col("reported_at").alias("valid_from"),
        coalesce(lead("reported_at").over(report_window), "first_after").alias(
            "valid_to"
        ),
    )


def compute_baseline_revisions(observations: DataFrame) -> DataFrame:
    """Compute one metric's monthly baseline as of the deadline and as of the latest reports."""
    on_time_report = when(~is_overdue("reported_at", "ano_mes"), _report_struct())
    figures = observations.groupBy(
        "ano_mes", "grupo_economico", "site", "servico_sigla"
    ).agg(
        F.max(on_time_report)["valor"].alias("first"),
        F.max(_report_struct())["valor"].alias("final"),
    )
    group_means = figures.groupBy("ano_mes", "grupo_economico").agg(
        exact_mean("first").alias("first"), exact_mean("final").alias("final")
    )
    return group_means.groupBy("ano_mes").agg(
        count("first").alias("groups_first"),
        count("final").alias("groups_final"),
        avg("first").alias("baseline_first"),
        avg("final").alias("baseline_final"),
    )


def compute_site_scores(observations: DataFrame) -> DataFrame:
    """Count each site's deliveries and its total, overdue, restated and null figures.

    A figure is restated if it has multiple versions in ``build_value_history``, even if its value
    later reverted.
    """
    reports = observations.groupBy(*FIGURE_KEY, "reported_at").agg(
        count("*").alias("deliveries"), max_by("valor", "obs_id").alias("valor")
    )
    is_partly_null = count("valor").between(1, count("*") - 1)
    figures = reports.groupBy(*FIGURE_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        is_overdue(F.min("reported_at"), "ano_mes").alias("overdue"),
        (is_partly_null | (F.min("valor") < F.max("valor"))).alias("restated"),
        max_by("valor", "reported_at").isNull().alias("null"),
    )
    return figures.groupBy("site").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("figures"),
        *(
            count_if(flag).alias(f"{flag}_figures")
            for flag in ("overdue", "restated", "null")
        ),
        F.max("ano_mes").alias("latest_month"),
    )


def diff_stored_and_staged(star: Star, staged_df: DataFrame) -> DataFrame:
    """Return the label combinations whose stored and staged values differ as multisets.

    Rows are shuffled by surrogate id where available, and only the months present on both sides
    are compared value by value.
    """
    staged_df = with_dimension_ids(staged_df, star).withColumn("is_stored", lit(False))
    stored_df = star[FACTS].withColumn("is_stored", lit(True))
    staged_months = broadcast_if_small(
        materialize(staged_df.select(MONTHS.id).distinct())
    )
    is_stored = col("is_stored")
    aggs = {
        "stored_rows": count_if(is_stored),
        "staged_rows": count_if(~is_stored),
        "stored_sum": F.sum(when(is_stored, col("valor"))),
        "staged_sum": F.sum(when(~is_stored, col("valor"))),
    }

    def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))

    combined_df = union_all(
        [
            stored_df.join(staged_months, MONTHS.id, "semi"),
            staged_df.filter("NOT is_orphan"),
        ]
    )
    mismatched_df = (
        aggregate_totals(combined_df, *GRAIN, "valor")
        .groupBy(*GRAIN)
        .agg(
            bool_or(col("stored_rows") != col("staged_rows")).alias("differs"),
            *(F.sum(name).alias(name) for name in aggs),
        )
        .filter("differs")
    )
    stored_only_df = aggregate_totals(
        stored_df.join(staged_months, MONTHS.id, "anti"), *GRAIN
    )
    orphan_df = aggregate_totals(staged_df.filter("is_orphan"), *LABELS)
    outcome = (
        when(col("stored_rows") == 0, "added")
        .when(col("staged_rows") == 0, "removed")
        .otherwise("changed")
    )
    changes = union_all(
        [with_natural_keys(union_all([mismatched_df, stored_only_df]), star), orphan_df]
    )
    return changes.select(*LABELS, outcome.alias("outcome"), *aggs)
