"""Materialized views maintained incrementally from a stream of observations.

No watermarks are used, so late-arriving rows are always included.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sheetmart.functions.months import is_overdue
from sheetmart.functions.numbers import mean_from_total
from sheetmart.operators.restatements import current_reports
from sheetmart.operators.variation import REPORT_COLUMNS, build_wide_report
from sheetmart.schema import GROUPS, VALUE_TYPE
from sheetmart.settings import DEFAULTS, Settings
from sheetmart.sources.store import Markers, TableStore
from sheetmart.streaming.batches import KeyedTable, deduplicate_observations, start_job


def _sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


CURRENT_VALUES = KeyedTable(
    "current_values",
    "site string, ano_mes string, grupo_economico string, servico_sigla string, "
    f"metrica_nome string, obs_id bigint, reported_at timestamp_ntz, valor {VALUE_TYPE}",
    current_reports,
)
MONTHLY_TOTALS = KeyedTable(
    "monthly_totals",
    "ano_mes string, grupo_economico string, total decimal(38,12), valued bigint",
    lambda df: _sum_by_key(df, "ano_mes", "grupo_economico"),
)
DAILY_DELIVERIES = KeyedTable(
    "daily_deliveries",
    "report_day date, servico_sigla string, deliveries bigint, observations bigint, "
    "null_values bigint, overdue bigint",
    lambda df: _sum_by_key(df, "report_day", "servico_sigla"),
)
LIVE_REPORT = "live_report"


def start_current_values(
    observations: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest reported value per key. Older reports that arrive late are ignored."""
    process_batch = partial(CURRENT_VALUES.upsert, store)
    return start_job(observations, store, "current_values", process_batch, interval)


def start_live_report(
    observations: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the variation report after every batch, counting each observation once.

    The report is derived from a running sum and count per month and group, so late data updates
    earlier months without rescanning past observations.
    """
    filtered_stream = observations.filter(
        (col("metrica_nome") == settings.report_metric)
        & col("servico_sigla").isin(settings.service_codes)
        & (length(GROUPS.label) <= GROUPS.max_key_length)
    ).select("obs_id", "ano_mes", GROUPS.label, "valor")
    group_columns = {group: group.lower() for group in settings.report_groups}

    def process_batch(batch_df: DataFrame, markers: Markers) -> None:
        batch_totals_df = batch_df.groupBy("ano_mes", GROUPS.label).agg(
            F.sum("valor").alias("total"), count("valor").alias("valued")
        )
        changes, upsert_markers = MONTHLY_TOTALS.stage_upsert(store, batch_totals_df)
        totals_df = MONTHLY_TOTALS.read(store, changes)
        means_df = totals_df.withColumn(
            "group_mean", mean_from_total(col("total"), col("valued"))
        )
        changes[LIVE_REPORT] = [
            store.stage(
                LIVE_REPORT, build_wide_report(means_df, GROUPS.label, group_columns)
            )
        ]
        store.publish(changes, {**markers, **upsert_markers})

    return start_job(
        deduplicate_observations(filtered_stream),
        store,
        "live_report",
        process_batch,
        interval,
    )


def live_report(store: TableStore, settings: Settings = DEFAULTS) -> DataFrame:
    month_column, *value_columns = [
        *REPORT_COLUMNS,
        *(group.lower() for group in settings.report_groups),
    ]
    fields = [
        StructField(month_column, StringType()),
        *(StructField(name, DoubleType()) for name in value_columns),
    ]
    return store.read(LIVE_REPORT, StructType(fields)).orderBy(month_column)


def start_delivery_monitor(
    observations: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Count total deliveries and distinct, null and overdue observations per day and service."""
    deliveries = observations.select(
        "obs_id",
        col("reported_at").cast("date").alias("report_day"),
        "servico_sigla",
        isnull("valor").alias("is_null"),
        is_overdue("reported_at", "ano_mes").alias("is_overdue"),
    )
    raw_stream = deliveries.withColumn("is_distinct", lit(False))
    distinct_stream = deduplicate_observations(deliveries).withColumn(
        "is_distinct", lit(True)
    )

    def process_batch(batch_df: DataFrame, markers: Markers) -> None:
        is_distinct = col("is_distinct")
        counts_df = batch_df.groupBy("report_day", "servico_sigla").agg(
            count_if(~is_distinct).alias("deliveries"),
            count_if(is_distinct).alias("observations"),
            count_if(is_distinct & col("is_null")).alias("null_values"),
            count_if(is_distinct & col("is_overdue")).alias("overdue"),
        )
        DAILY_DELIVERIES.upsert(store, counts_df, markers)

    stream = raw_stream.unionByName(distinct_stream)
    return start_job(stream, store, "delivery_monitor", process_batch, interval)
