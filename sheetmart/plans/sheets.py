"""Queries that transform decoded sheets and audit the retained and dropped data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmart.execution import spread
from sheetmart.operators import sheet_audit, sheets
from sheetmart.operators.members import MEMBER_KEY, with_attributes
from sheetmart.schema import LABELS
from sheetmart.sources.tables import read_table

_LINEAGE_COLUMNS = [
    "file_name",
    "row_index",
    "col_index",
    *LABELS,
    "raw_value",
    "valor",
]


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def transform_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed monthly observations, padded with nulls across the files of each service."""
    return sheets.transform(_read_sheet_rows(spark, data_dir)).observations


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the members of all four dimensions from the sheets, with observation counts."""
    members = with_attributes(
        sheets.transform(_read_sheet_rows(spark, data_dir)).members
    )
    return members.select(*MEMBER_KEY, "ano", "mes", "service_name", "observations")


def unpivot_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpadded observations with their source file, row, column and raw text."""
    return sheets.unpivot(spread(_read_sheet_rows(spark, data_dir))).select(
        *_LINEAGE_COLUMNS
    )


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's columns are classified, to detect months that would be dropped."""
    return sheet_audit.audit_headers(_read_sheet_rows(spark, data_dir))


def rejected_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped during cleaning, with the rejection reason."""
    return sheet_audit.find_rejected_rows(_read_sheet_rows(spark, data_dir))


def unusable_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that cannot yield values, and whether their service is skipped entirely."""
    return sheet_audit.find_unusable_files(_read_sheet_rows(spark, data_dir))


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw cell values that parse to null, such as numbers with a decimal comma."""
    return sheet_audit.find_unparsed_cells(spread(_read_sheet_rows(spark, data_dir)))


def recoverable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover numeric values from unparsed cells with a decimal comma or percent sign."""
    recovered = sheet_audit.find_recoverable_cells(
        spread(_read_sheet_rows(spark, data_dir))
    )
    return recovered.select(*_LINEAGE_COLUMNS)


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw labels that need whitespace trimming, and the dimension member each maps to."""
    return sheet_audit.find_untrimmed_labels(_read_sheet_rows(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts at each step from raw rows to observations, including padded nulls."""
    return sheet_audit.compute_cleaning_funnel(_read_sheet_rows(spark, data_dir))


def padding_effect_on_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's report gap with and without null padding, directly from the sheets."""
    return sheet_audit.compute_padding_effect(_read_sheet_rows(spark, data_dir))
