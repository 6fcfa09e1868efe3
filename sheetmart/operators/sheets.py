"""The transform stage: unpivot wide sheet rows into long-format monthly observations.

Each sheet row stores its file's ``service``, ``header`` and ``header_is_date`` alongside its own
``cells``, so files of any layout share one schema. Cell 0 is the group and cell 1 the metric,
regardless of their headers. Sheet rows are never shuffled by file or by service.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_sort,
    col,
    collect_set,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
    zip_with,
)

from sheetmart.execution import broadcast_if_small, materialize, union_all
from sheetmart.functions.labels import strip_label
from sheetmart.functions.months import (
    header_month,
    is_month_header,
    month_of_year,
    year_of,
)
from sheetmart.functions.numbers import parse_value
from sheetmart.operators.members import build_service_members, stack_members
from sheetmart.schema import GROUPS, LABELS, METRICS, MONTHS, SERVICES
from sheetmart.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

GROUP_POSITION = 0
METRIC_POSITION = 1
FIRST_VALUE_POSITION = 2
_OBSERVATIONS_PER_TASK = 20_000_000


def group_cell() -> Column:
    return get("cells", GROUP_POSITION)


def metric_cell() -> Column:
    return get("cells", METRIC_POSITION)


def has_labels() -> Column:
    """Check that a row has both labels. A missing group is never forward-filled."""
    return group_cell().isNotNull() & metric_cell().isNotNull()


def is_kept(settings: Settings = DEFAULTS) -> Column:
    """Check that a row is a data row: it has both labels and is not a repeated header."""
    return has_labels() & ~group_cell().contains(settings.header_marker)


def month_positions() -> Column:
    """Return the header array with null at every position that isn't a month column.

    Duplicate headers keep only their first occurrence. Date and text headers never have the same
    string representation, so comparing the text is enough to deduplicate them.
    """
    months = zip_with(
        "header",
        "header_is_date",
        lambda text, is_date: when(is_month_header(text, is_date), text),
    )

    def keep_first_occurrences(headers: Column) -> Column:
        return F.transform(
            headers,
            lambda text, position: when(
                (position >= FIRST_VALUE_POSITION)
                & (array_position(headers, text) == position + 1),
                text,
            ),
        )

    # The one-element array binds ``months`` to a variable, so that it is computed once per row.
    return F.transform(array(months), keep_first_occurrences)[0]


def month_headers() -> Column:
    """Return the distinct month headers of a row's source file."""
    return array_compact(month_positions())


def clean_rows(sheet_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to data rows and add stripped labels and ``months`` (see ``month_positions``)."""
    return sheet_rows.filter(is_kept(settings)).withColumns(
        {
            "grupo_economico": strip_label(group_cell()),
            "servico_sigla": col("service"),
            "metrica_nome": strip_label(metric_cell()),
            "months": month_positions(),
        }
    )


def unpivot(sheet_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one observation per data row and month column of its file, including empty cells.

    The row's other columns are retained for lineage, along with ``col_index`` and ``raw_value``.
    """
    raw_value = get("cells", "col_index")
    return (
        clean_rows(sheet_rows, settings)
        .select("*", posexplode_outer("months").alias("col_index", "month_header"))
        .filter(isnotnull("month_header"))
        .withColumns(
            {
                "ano_mes": header_month("month_header"),
                "raw_value": raw_value,
                "valor": parse_value(raw_value),
            }
        )
        .drop("header", "header_is_date", "cells", "months", "month_header")
    )


def get_service_layouts(
    sheet_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service's ``kept_rows`` count and distinct ``month_headers`` across its files.

    The header list is bounded by the number of calendar months, regardless of the file count.
    """
    layouts = sheet_rows.groupBy("service", "header", "header_is_date").agg(
        count_if(is_kept(settings)).alias("kept_rows")
    )
    headers = layouts.select(
        "*", posexplode_outer(month_headers()).alias("position", "text")
    )
    is_first_in_layout = zeroifnull("position") == 0
    service_layouts = headers.groupBy("service").agg(
        F.sum(when(is_first_in_layout, col("kept_rows"))).alias("kept_rows"),
        array_sort(collect_set("text")).alias("month_headers"),
    )
    return materialize(service_layouts)


def with_layout(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join rows to the output of ``get_service_layouts`` on ``service``."""
    return rows.join(broadcast_if_small(layouts), "service")


def is_skipped_service() -> Column:
    """Check whether a row from ``get_service_layouts`` produces no observations."""
    return (col("kept_rows") == 0) | (F.size("month_headers") == 0)


@dataclass(frozen=True)
class TransformResult:
    """Transform output passed to the load stage. There is nothing to load without observations.

    Attributes:
        rows: The cleaned data rows, in wide format.
        layouts: The ``get_service_layouts`` rows of the services that have observations.
        members: Members of the four dimensions, without surrogate keys: ``dim_name``,
            ``natural_key`` and the number of ``observations`` that reference the member.
        widths: The number of observations per data row, for each service in ``layouts``.
        size: The total number of observations.
        skipped_services: Services that have files, but no data rows or no month headers.
    """

    rows: DataFrame
    layouts: DataFrame
    members: DataFrame
    widths: dict[str, int]
    size: int
    skipped_services: list[str]

    @property
    def observations(self) -> DataFrame:
        """The facts by natural key: ``ano``, ``mes``, the four labels and ``valor``."""
        return self.padded(self.rows).select(
            year_of("ano_mes").alias("ano"),
            month_of_year("ano_mes").alias("mes"),
            *LABELS,
            "valor",
        )

    def padded(self, rows: DataFrame) -> DataFrame:
        """Explode each data row into one row per month header of its service.

        Adds the header's ``position`` in ``month_headers``, ``ano_mes`` and ``valor``. Operations
        that need only the labels are much cheaper before this step than after it.
        """
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(max(parallelism, self.size // _OBSERVATIONS_PER_TASK))
        cell = get(
            "cells", array_position("months", col("month_header")).cast("int") - 1
        )
        return (
            with_layout(rows, self.layouts)
            .select("*", posexplode("month_headers").alias("position", "month_header"))
            .withColumns({"ano_mes": header_month("month_header"), "cell": cell})
            .withColumn("valor", parse_value(col("cell")))
        )


def transform(sheet_rows: DataFrame, settings: Settings = DEFAULTS) -> TransformResult:
    """Clean the rows, align each service's files by header and unpivot them.

    Alignment pads with nulls: every data row gets an observation for each month header of its
    service, with a null value if its own file lacks the header. Use ``unpivot`` to avoid padding.
    """
    layouts = get_service_layouts(sheet_rows, settings)
    stats = layouts.select("service", "kept_rows", F.size("month_headers")).collect()
    widths = {
        service: width
        for service, row_count, width in sorted(stats)
        if row_count and width
    }
    size = sum(row_count * width for _, row_count, width in stats)
    skipped = sorted(service for service, _, _ in stats if service not in widths)
    if skipped:
        log.warning("skipping services without data rows or month headers: %s", skipped)

    rows = clean_rows(sheet_rows, settings)
    valid_layouts = layouts.filter(~is_skipped_service())
    members = _extract_members(rows, valid_layouts, settings).filter(lit(size > 0))
    return TransformResult(rows, valid_layouts, members, widths, size, skipped)


def _extract_members(
    rows: DataFrame, layouts: DataFrame, settings: Settings
) -> DataFrame:
    """Extract dimension members and their padded observation counts without unpivoting."""
    label_members = with_layout(rows, layouts).select(
        stack_members({dim: col(dim.label) for dim in (GROUPS, SERVICES, METRICS)}),
        F.size("month_headers").alias("observations"),
    )
    month_members = layouts.withColumn("month_header", explode("month_headers")).select(
        stack_members({MONTHS: header_month("month_header")}),
        col("kept_rows").alias("observations"),
    )
    return (
        union_all(
            [
                label_members,
                month_members,
                build_service_members(rows.sparkSession, settings),
            ]
        )
        .groupBy("dim_name", "natural_key")
        .agg(zeroifnull(F.sum("observations")).alias("observations"))
    )


def from_wide_table(df: DataFrame, service: str) -> DataFrame:
    """Convert a wide DataFrame to sheet rows, using its column names as the header."""
    positional = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return positional.select(
        lit(service).alias("service"),
        lit(df.columns).alias("header"),
        lit([False] * len(df.columns)).alias("header_is_date"),
        array(*(col(name).cast("string") for name in positional.columns)).alias(
            "cells"
        ),
    )
