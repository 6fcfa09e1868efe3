"""Aggregation of facts into the monthly panel, which has one row per series and month.

This is the only step of the reports and models that scans every fact. It pre-aggregates each input
partition and joins labels afterwards, which removes skew: a group with a third of all facts yields
as few rows as any other. A window over one series of the panel is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from sheetmart.execution import estimate_in_memory_tasks, choose_scan_fanout
from sheetmart.functions.months import to_month_index
from sheetmart.functions.numbers import mean_from_total
from sheetmart.operators.keys import get_lookup_table
from sheetmart.schema import FACTS, METRICS, MONTHS, Star


def get_metric_facts(star: Star, metric: str) -> DataFrame:
    """Filter facts by exact metric name. The predicate is pushed down to the Parquet scan."""
    metric_id = star[METRICS].filter(col(METRICS.key) == metric).select(METRICS.id)
    return star[FACTS].filter(col(METRICS.id) == metric_id.scalar())


def with_month_attributes(df: DataFrame, star: Star) -> DataFrame:
    """Replace ``id_tempo`` with ``ano``, ``mes``, ``ano_mes`` and the month index ``month_no``."""
    calendar = get_lookup_table(star, MONTHS).withColumn(
        "month_no", to_month_index("ano_mes")
    )
    return df.join(calendar, MONTHS.id).drop(MONTHS.id)


def compute_means(
    df: DataFrame, keys: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Compute ``facts``, ``valued_facts`` and ``group_mean`` (null if all values are) per key.

    Key cardinality can approach the row count, so large inputs use a partition count that scales
    with their size. ``together`` is the subset of keys to partition by, so that a downstream window
    or aggregation on those keys reuses the same small partitions.
    """
    # Filter null keys up front so downstream joins push no filters of their own into the scan.
    # Spark then computes the means once, however many branches of the plan use them.
    keyed_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aggs = {
        "facts": count("*"),
        "valued_facts": count("valor"),
        "total": F.sum("valor"),
    }
    if num_tasks := estimate_in_memory_tasks(keyed_df):
        together = together or keys
        salted_df = keyed_df.select(
            *keys, "valor", spark_partition_id().alias("_split")
        )
        repartitioned_df = salted_df.repartition(
            choose_scan_fanout(df.sparkSession, num_tasks), *together, "_split"
        )
        partial_sums = _aggregate_sums(repartitioned_df, [*keys, "_split"], aggs)
        keyed_df, aggs = partial_sums.repartition(num_tasks, *together), {
            name: F.sum(name) for name in aggs
        }
    mean = mean_from_total(col("total"), col("valued_facts"))
    return (
        _aggregate_sums(keyed_df, keys, aggs)
        .withColumn("group_mean", mean)
        .drop("total")
    )


def _aggregate_sums(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))


def compute_monthly_means(
    facts: DataFrame, star: Star, series_keys: Sequence[str]
) -> DataFrame:
    """Compute each series' mean for every month in which it has a fact, even a null-valued one."""
    return with_month_attributes(
        compute_means(facts, [*series_keys, MONTHS.id], together=series_keys), star
    )


def compute_group_means(star: Star, metric: str) -> DataFrame:
    """Compute each group's monthly mean of one metric, across services and duplicate facts."""
    return compute_monthly_means(get_metric_facts(star, metric), star, ["id_grupo"])
