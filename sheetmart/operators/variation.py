"""The variation report: the difference between each group's percent change and the baseline's.

The input is a monthly panel with ``ano_mes`` and ``group_mean``. The baseline is the unweighted
mean of the group means, so groups have equal weight regardless of their fact counts. ``scope``
lists the columns, such as the service, that partition every calculation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lag,
    row_number,
    struct,
    when,
    zeroifnull,
)

from sheetmart.execution import union_all
from sheetmart.functions.months import to_month_index
from sheetmart.functions.numbers import mean_of_means, percent_change, round_half_up

# Display headings and column names of the report's leading columns. The group columns follow.
REPORT_HEADINGS = ("Mes", "Taxa de Variação Média")
REPORT_COLUMNS = ("mes", "taxa_variacao_media")

MAX_BROADCAST_BASELINES = 250_000


def _lag_value(
    value_col: str, partition_cols: Sequence[str], months_back: int | None
) -> Column:
    """Return the value from the previous available month, or exactly ``months_back`` months ago."""
    window = Window.partitionBy(*partition_cols)
    if months_back is None:
        return lag(value_col).over(window.orderBy("ano_mes"))
    lag_window = window.orderBy(to_month_index("ano_mes")).rangeBetween(
        -months_back, -months_back
    )
    return F.max(value_col).over(lag_window)


def compute_baselines(
    means: DataFrame, scope: Sequence[str] = (), months_back: int | None = None
) -> DataFrame:
    """Compute each month's baseline, previous baseline and the percent change between them."""
    return (
        means.groupBy(*scope, "ano_mes")
        .agg(
            count("group_mean").alias("valued_groups"),
            mean_of_means("group_mean").alias("baseline"),
        )
        .withColumn("previous_baseline", _lag_value("baseline", scope, months_back))
        .withColumn(
            "baseline_change", percent_change(col("baseline"), col("previous_baseline"))
        )
    )


def _with_group_change(
    means: DataFrame, partition_cols: Sequence[str], months_back: int | None = None
) -> DataFrame:
    lagged = means.withColumn(
        "previous_mean", _lag_value("group_mean", partition_cols, months_back)
    )
    change = percent_change(col("group_mean"), col("previous_mean"))
    return lagged.withColumn("group_change", change)


def compute_change_gaps(
    means: DataFrame,
    group_col: str = "id_grupo",
    scope: Sequence[str] = (),
    months_back: int | None = None,
    max_baselines: float = inf,
) -> DataFrame:
    """Add ``group_change``, ``baseline_change`` and their difference, ``gap``, to the panel.

    Changes skip months in which the series has no facts, but not months with a null mean. An
    undefined change is 0. If ``months_back`` is set, only the month at that offset is compared.
    ``max_baselines`` is an upper bound on scopes times months; if it is small enough, the
    baselines are broadcast to avoid shuffling the panel.
    """
    group_changes = _with_group_change(means, [*scope, group_col], months_back)
    baselines = compute_baselines(means, scope, months_back).select(
        *scope, "ano_mes", "baseline_change"
    )
    # Without a scope there is one row per YYYY-MM, so at most 120,000 rows are broadcast.
    if not scope or max_baselines <= MAX_BROADCAST_BASELINES:
        baselines = broadcast(baselines)
    return group_changes.join(baselines, [*scope, "ano_mes"]).withColumn(
        "gap", col("group_change") - col("baseline_change")
    )


def build_wide_report(
    means: DataFrame, group_col: str, columns: Mapping[object, str]
) -> DataFrame:
    """Pivot to one row per month, sorted: ``mes``, ``taxa_variacao_media`` and a gap per group.

    ``columns`` maps each selected value of ``group_col`` to its output column name. Other groups
    still contribute to the baseline, and their months still get a row. Values are rounded last.
    """
    selected = _with_group_change(
        means.filter(col(group_col).isin(list(columns))), [group_col]
    )
    baseline_change = F.max("baseline_change")
    changes = [
        F.max(when(col(group_col) == value, col("group_change"))) for value in columns
    ]
    return (
        union_all([compute_baselines(means), selected])
        .groupBy("ano_mes")
        .agg(
            round_half_up(baseline_change),
            *(round_half_up(c - baseline_change) for c in changes),
        )
        .orderBy("ano_mes")
        .toDF(*REPORT_COLUMNS, *columns.values())
    )


def decompose_baseline_changes(means: DataFrame) -> DataFrame:
    """Decompose each baseline change into the change in retained groups and a mix effect."""
    non_null_means = means.filter(isnotnull("group_mean"))
    month_window = Window.orderBy("ano_mes")
    group_window = month_window.partitionBy("id_grupo")
    # One row per (month, last seen month), so downstream size is bounded by the number of months.
    cohorts = (
        non_null_means.withColumns(
            {
                "last_seen": lag("ano_mes").over(group_window),
                "move": col("group_mean") - lag("group_mean").over(group_window),
            }
        )
        .groupBy("ano_mes", "last_seen")
        .agg(
            count("*").alias("groups"),
            F.sum("group_mean").alias("total"),
            avg("move").alias("move"),
        )
    )
    monthly_stats = cohorts.groupBy("ano_mes").agg(
        F.sum("groups").alias("groups"),
        (F.sum("total") / F.sum("groups")).alias("baseline"),
        F.max(struct("last_seen", "groups", "move")).alias("latest"),
    )
    lagged = monthly_stats.withColumn(
        "earlier", lag(struct("ano_mes", "groups", "baseline")).over(month_window)
    ).filter(isnotnull("earlier"))

    retained_cohort = when(
        col("latest.last_seen") == col("earlier.ano_mes"), col("latest")
    )
    retained_count = zeroifnull(retained_cohort["groups"])
    baseline_delta = col("baseline") - col("earlier.baseline")
    return lagged.select(
        "ano_mes",
        retained_count.alias("staying"),
        (col("groups") - retained_count).alias("entering"),
        (col("earlier.groups") - retained_count).alias("leaving"),
        baseline_delta.alias("total_move"),
        retained_cohort["move"].alias("staying_move"),
        (baseline_delta - retained_cohort["move"]).alias("mix_move"),
    )


def rank_top_gaps(gaps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top groups above and below the baseline, by rounded gap and then name.

    Each task keeps only its local top N, so no single task receives all of a month's groups.
    """
    rank_window = Window.partitionBy("ano_mes", "direction").orderBy(
        F.abs("gap").desc(), "grupo_economico"
    )
    return (
        gaps.withColumn("gap", round_half_up(col("gap")))
        .filter(col("gap") != 0)
        .withColumn("direction", when(col("gap") > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("ano_mes", "direction", "place", "grupo_economico", "gap")
    )


def find_negative_gap_streaks(gaps: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive calendar months in which a group's rounded gap is negative."""
    negative_gaps = gaps.withColumn("gap", round_half_up(col("gap"))).filter(
        col("gap") < 0
    )
    row_num = row_number().over(Window.partitionBy("id_grupo").orderBy("ano_mes"))
    return (
        negative_gaps.withColumn("streak", to_month_index("ano_mes") - row_num)
        .groupBy("id_grupo", "streak")
        .agg(
            F.min("ano_mes").alias("first_month"),
            F.max("ano_mes").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.min("gap").alias("worst_gap"),
        )
        .filter(col("month_count") >= min_months)
        .drop("streak")
    )
