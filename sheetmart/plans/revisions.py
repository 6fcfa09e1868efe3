"""Queries that track how corrections and late-arriving data change reported values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetmart.operators import restatements
from sheetmart.operators.keys import loadable
from sheetmart.settings import DEFAULTS
from sheetmart.sources.tables import read_star, read_table


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that a full load of the staged observations would add, change or remove."""
    star = read_star(spark, data_dir)
    staged = loadable(read_table(spark, data_dir, "staged_observations"), star)
    return restatements.diff_stored_and_staged(star, staged)


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reported value with its validity interval (SCD Type 2)."""
    return restatements.build_value_history(
        read_table(spark, data_dir, "staged_observations")
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's baseline as of its earliest publication date with its final value."""
    observations = read_table(spark, data_dir, "staged_observations")
    metric_observations = observations.filter(
        col("metrica_nome") == DEFAULTS.report_metric
    )
    return restatements.compute_baseline_revisions(metric_observations)


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's data on timeliness, stability and completeness to prioritize follow-up."""
    return restatements.compute_site_scores(
        read_table(spark, data_dir, "staged_observations")
    )
