"""Temporary marts and stores that let queries load and export without modifying the input."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sheetmart.execution import create_scratch_dir
from sheetmart.mart.tables import Mart
from sheetmart.operators.variation import REPORT_COLUMNS
from sheetmart.settings import Settings
from sheetmart.sources.store import TableStore


def create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_scratch_dir(spark, "store"))


def create_empty_mart(spark: SparkSession) -> Mart:
    return Mart(spark, create_scratch_dir(spark, "mart"))


def clone_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Create a shallow clone of the stored mart. The cost is independent of the data size."""
    mart = create_empty_mart(spark)
    mart.branch_from(data_dir)
    return mart


@contextmanager
def in_catalog(mart: Mart) -> Iterator[Mart]:
    """Yield the mart in a temporary catalog database that is dropped on exit.

    DataFrames created inside the block have already resolved their files and remain readable.
    """
    database = f"sheetmart_trial_{uuid.uuid4().hex[:12]}"
    try:
        yield Mart(mart.spark, mart.root, mart.settings, database)
    finally:
        mart.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def read_normalized_report(mart: Mart) -> DataFrame:
    """Read the mart's report view with normalized column names."""
    return normalize_report_columns(mart.catalog.report(), mart.settings)


def normalize_report_columns(report: DataFrame, settings: Settings) -> DataFrame:
    return report.toDF(
        *REPORT_COLUMNS, *(group.lower() for group in settings.report_groups)
    )
