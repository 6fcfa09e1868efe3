"""Rolling means, linear trends and gap detection for the time series in a monthly panel.

The input comes from ``sheetmart.operators.panel``, so it has ``month_no`` and ``group_mean``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    regr_slope,
    row_number,
    sequence,
)

from sheetmart.functions.months import to_month_index, from_month_index


def with_rolling_mean(
    means: DataFrame, series_keys: Sequence[str], window_months: int = 12
) -> DataFrame:
    """Add a rolling mean over the trailing calendar months. Missing months shorten the window."""
    trailing_window = (
        Window.partitionBy(*series_keys)
        .orderBy("month_no")
        .rangeBetween(1 - window_months, 0)
    )
    return means.withColumns(
        {
            "valued_months": count("group_mean").over(trailing_window).cast("int"),
            "rolling_mean": avg("group_mean").over(trailing_window),
        }
    )


def fit_linear_trends(means: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares line to each series with at least two non-null months."""
    slope = regr_slope("group_mean", "month_no")
    last_month = F.max("month_no")
    return (
        means.filter(isnotnull("group_mean"))
        .groupBy(*series_keys)
        .agg(
            count("*").cast("int").alias("valued_months"),
            slope.alias("slope"),
            from_month_index(last_month).alias("last_month"),
            (avg("group_mean") + slope * (last_month - avg("month_no"))).alias(
                "fitted_last"
            ),
        )
        .filter(col("valued_months") >= 2)
    )


def find_missing_value_runs(means: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the runs of missing or null months between two non-null months of a series."""
    series_window = Window.partitionBy(*series_keys).orderBy("month_no")
    month_no = col("month_no")
    row_no = col("row_no")
    runs = (
        means.withColumn("row_no", row_number().over(series_window))
        .filter(col("valued_facts") > 0)
        .withColumns(
            {
                "month_count": month_no - lag(month_no).over(series_window) - 1,
                "null_months": row_no - lag(row_no).over(series_window) - 1,
            }
        )
    )
    return runs.filter(col("month_count") > 0).select(
        *series_keys,
        from_month_index(month_no - col("month_count")).alias("first_month"),
        from_month_index(month_no - 1).alias("last_month"),
        "month_count",
        "null_months",
    )


def compute_completeness(
    means: DataFrame, scope_keys: Sequence[str], months: DataFrame
) -> DataFrame:
    """Count active groups with a value, only nulls or no facts, per scope and month in ``months``.

    A group is active from its first to its last month with a fact.
    """
    series_window = Window.partitionBy(*scope_keys, "id_grupo").orderBy("month_no")
    # Each row starts an active interval that lasts until the group's next observed month. Groups
    # with the same interval are aggregated before the interval is exploded into months.
    interval_months = (
        means.withColumn(
            "until", coalesce(lead("month_no").over(series_window) - 1, "month_no")
        )
        .groupBy(*scope_keys, col("month_no").alias("since"), "until")
        .agg(
            count("*").alias("groups"),
            count_if(col("valued_facts") > 0).alias("valued"),
        )
        .withColumn("month_no", explode(sequence("since", "until")))
    )
    calendar = months.select("ano_mes", to_month_index("ano_mes").alias("month_no"))
    is_observed = (col("month_no") == col("since")).cast("long")
    group_count = col("groups")
    non_null_count = col("valued")
    return (
        interval_months.join(calendar, "month_no")
        .groupBy(*scope_keys, "ano_mes")
        .agg(
            F.sum(group_count).alias("active_groups"),
            F.sum(is_observed * non_null_count).alias("valued_groups"),
            F.sum(is_observed * (group_count - non_null_count)).alias("null_groups"),
            F.sum((1 - is_observed) * group_count).alias("absent_groups"),
        )
    )
