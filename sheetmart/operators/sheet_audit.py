"""Data quality audits of how the transform stage parses sheets and what data it drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from sheetmart.execution import materialize, union_all
from sheetmart.functions.labels import strip_label
from sheetmart.functions.months import header_month, is_month_header, is_period_shaped
from sheetmart.functions.numbers import exact_mean, parse_brazilian_number, parse_value
from sheetmart.operators import sheets
from sheetmart.operators.sheets import (
    FIRST_VALUE_POSITION,
    GROUP_POSITION,
    METRIC_POSITION,
)
from sheetmart.operators.variation import compute_change_gaps
from sheetmart.settings import DEFAULTS, Settings


def audit_headers(sheet_rows: DataFrame) -> DataFrame:
    """Classify each file's columns by header and count their non-null cells."""
    exploded_df = sheet_rows.withColumn(
        "columns", arrays_zip("header", "header_is_date")
    ).select("*", posexplode("columns").alias("col_index", "column"))
    cell_counts = exploded_df.groupBy(
        "file_name",
        "col_index",
        col("column.header").alias("header_text"),
        col("column.header_is_date").alias("is_date"),
        (array_position("columns", col("column")) <= col("col_index")).alias(
            "is_repeat"
        ),
    ).agg(count(get("cells", "col_index")).alias("filled_cells"))

    header_text = col("header_text")
    is_date = col("is_date")
    role = (
        when(col("col_index") == GROUP_POSITION, "group")
        .when(col("col_index") == METRIC_POSITION, "metric")
        .when(header_text.isNull() | ~is_period_shaped(header_text, is_date), "other")
        .when(col("is_repeat"), "repeat")
        .when(~is_month_header(header_text, is_date), "invalid_month")
        .otherwise("month")
    )
    return cell_counts.select(
        "file_name",
        "col_index",
        "header_text",
        role.alias("column_role"),
        when(role == "month", header_month(header_text)).alias("ano_mes"),
        "filled_cells",
    )


def find_rejected_rows(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows dropped by cleaning, with the ``reason`` and the number of ``lost_cells``."""
    reason = (
        when(~exists("cells", isnotnull), "blank")
        .when(sheets.group_cell().isNull(), "no_group")
        .when(sheets.metric_cell().isNull(), "no_metric")
        .otherwise("repeated_header")
    )
    dropped_cells = F.filter(
        "cells", lambda cell, i: (i >= FIRST_VALUE_POSITION) & cell.isNotNull()
    )
    return sheet_rows.filter(~sheets.is_kept(settings)).select(
        "file_name",
        "row_index",
        "service",
        reason.alias("reason"),
        size(dropped_cells).alias("lost_cells"),
    )


def find_unusable_files(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the files that can't yield values, flagging those whose whole service is skipped."""
    reason = (
        when(size("header") < FIRST_VALUE_POSITION, "too_narrow")
        .when(col("own_months") == 0, "no_months")
        .when(col("rows_kept") == 0, "no_rows")
    )
    file_stats = _summarize_files(sheet_rows, settings).select(
        "file_name",
        "service",
        reason.alias("reason"),
        "rows_read",
        sheets.is_skipped_service().alias("service_skipped"),
    )
    return file_stats.filter(isnotnull("reason"))


def compute_cleaning_funnel(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per file, the rows left after each cleaning step and the resulting observations."""
    parsed_values = zip_with(
        sheets.month_positions(),
        "cells",
        lambda month, cell: when(month.isNotNull(), parse_value(cell)),
    )
    numeric_count = when(
        sheets.is_kept(settings), size(array_compact(parsed_values))
    ).otherwise(0)
    file_stats = _summarize_files(
        sheet_rows.withColumn("numbers", numeric_count),
        settings,
        count_if(sheets.has_labels()).alias("rows_labelled"),
        F.sum("numbers").alias("numeric_cells"),
    )
    valid_row_count = col("rows_kept")
    file_month_count = col("own_months")
    return file_stats.select(
        "file_name",
        "service",
        "rows_read",
        "rows_labelled",
        "rows_kept",
        (valid_row_count * file_month_count).alias("month_cells"),
        "numeric_cells",
        (valid_row_count * (size("month_headers") - file_month_count)).alias(
            "padded_nulls"
        ),
    )


def _summarize_files(
    sheet_rows: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Return each file's row counts, extra aggregates, ``own_months`` and service layout."""
    file_stats = sheet_rows.groupBy(
        "file_name", "service", "header", "header_is_date"
    ).agg(
        count("*").alias("rows_read"),
        count_if(sheets.is_kept(settings)).alias("rows_kept"),
        *extra_aggs,
    )
    file_stats = file_stats.withColumn("own_months", size(sheets.month_headers()))
    return sheets.with_layout(
        file_stats, sheets.get_service_layouts(sheet_rows, settings)
    )


def find_unparsed_cells(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service's raw values that parse to null, with their counts and first file."""
    per_file_counts = (
        sheets.unpivot(sheet_rows, settings)
        .filter(isnotnull("raw_value") & isnull("valor"))
        .groupBy("service", "raw_value", "file_name")
        .count()
    )
    return per_file_counts.groupBy("service", "raw_value").agg(
        F.sum("count").alias("cell_count"),
        count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def find_recoverable_cells(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unparsed observations in Brazilian number format, with the recovered ``valor``."""
    unparsed_df = sheets.unpivot(sheet_rows, settings).filter(
        isnotnull("raw_value") & isnull("valor")
    )
    reparsed_df = unparsed_df.withColumn(
        "valor", parse_brazilian_number(col("raw_value"))
    )
    return reparsed_df.filter(isnotnull("valor"))


def find_untrimmed_labels(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labels changed by trimming, with row counts for the raw and trimmed label."""
    labels = (
        sheet_rows.filter(sheets.is_kept(settings))
        .select(
            sheets.group_cell().alias("group"), sheets.metric_cell().alias("metric")
        )
        .unpivot([], ["group", "metric"], "label_kind", "raw_label")
    )
    raw_label_counts = materialize(
        labels.groupBy("label_kind", "raw_label")
        .agg(count("*").alias("raw_rows"))
        .withColumn("clean_label", strip_label("raw_label"))
    )
    join_keys = ["label_kind", "clean_label"]
    clean_label_counts = raw_label_counts.groupBy(*join_keys).agg(
        F.sum("raw_rows").alias("label_rows")
    )
    return (
        raw_label_counts.filter(col("raw_label") != col("clean_label"))
        .join(clean_label_counts, join_keys)
        .select("label_kind", "raw_label", "clean_label", "raw_rows", "label_rows")
    )


def compute_padding_effect(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the report's gap per month and group, with null padding and, if defined, without.

    Padded nulls don't affect means, only which months count as observed. Padding is therefore
    applied to the monthly panel, once per group and service, rather than to every sheet row.
    """
    metric_rows = sheet_rows.filter(
        strip_label(sheets.metric_cell()) == settings.report_metric
    )
    observed_means = materialize(
        sheets.unpivot(metric_rows, settings)
        .groupBy("ano_mes", "grupo_economico")
        .agg(exact_mean("valor").alias("group_mean"))
    )
    service_months = array_distinct(transform("month_headers", header_month))
    service_groups = sheets.clean_rows(metric_rows, settings).select(
        "service", "grupo_economico"
    )
    layouts = sheets.get_service_layouts(sheet_rows, settings)
    padding_rows = sheets.with_layout(service_groups.distinct(), layouts).select(
        "grupo_economico", explode(service_months).alias("ano_mes")
    )
    panels = (
        union_all([observed_means, padding_rows])
        .groupBy("ano_mes", "grupo_economico")
        .agg(
            F.max("group_mean").alias("group_mean"), lit("gap_padded").alias("variant")
        )
        .unionByName(observed_means.withColumn("variant", lit("gap_unpadded")))
    )
    gaps = compute_change_gaps(panels, "grupo_economico", scope=["variant"])
    grouped_gaps = gaps.groupBy("ano_mes", "grupo_economico")
    return grouped_gaps.pivot("variant", ["gap_padded", "gap_unpadded"]).agg(
        F.max("gap")
    )
