"""Mapping between natural keys and surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, length, when

from sheetmart.execution import broadcast_if_small, materialize
from sheetmart.schema import (
    DIMENSIONS,
    GROUPS,
    LABELS,
    METRICS,
    SERVICES,
    Dimension,
    Star,
)
from sheetmart.settings import DEFAULTS, Settings


def get_lookup_table(star: Star, dimension: Dimension) -> DataFrame:
    """Return a dimension as a lookup table for joins with facts or observations.

    Only the group dimension grows with the data. Spark broadcasts it while its files are small;
    beyond that it uses a shuffle join, and adaptive query execution splits skewed partitions.
    """
    return (
        star[dimension] if dimension is GROUPS else broadcast_if_small(star[dimension])
    )


def with_dimension_ids(
    observations: DataFrame, star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add each dimension's surrogate id (null for unmatched labels) and an ``is_orphan`` flag."""
    for dimension in dimensions:
        observations = observations.join(
            _get_key_map(star, dimension), dimension.label, "left"
        )
    is_orphan = expr(" OR ".join(f"{dimension.id} IS NULL" for dimension in dimensions))
    return observations.withColumn("is_orphan", is_orphan)


def resolve_dimension_ids(
    observations: DataFrame, star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add each dimension's surrogate id and drop observations with an unmatched label."""
    return (
        with_dimension_ids(observations, star, dimensions)
        .filter("NOT is_orphan")
        .drop("is_orphan")
    )


def with_natural_keys(
    df: DataFrame, star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add each dimension's natural key, using the column names of the observation schema."""
    for dimension in dimensions:
        df = df.join(_get_key_map(star, dimension), dimension.id)
    return df


def _get_key_map(star: Star, dimension: Dimension) -> DataFrame:
    members = get_lookup_table(star, dimension)
    return members.selectExpr(dimension.id, f"{dimension.key} AS {dimension.label}")


def with_rejection_reason(
    observations: DataFrame, star: Star, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``obstacle``: the observation's rejection reason, or null if it can be loaded.

    New months, groups and metrics are inserted on load if their keys are within the length limit.
    Services must already be stored or configured.
    """
    stored_services = get_lookup_table(star, SERVICES).select(
        col(SERVICES.key).alias("stored_service")
    )
    service = col(SERVICES.label)
    is_known_service = service.isin(settings.service_codes) | isnotnull(
        "stored_service"
    )
    rejection_reason = (
        when(expr(" OR ".join(f"{label} IS NULL" for label in LABELS)), "missing_label")
        .when(length(GROUPS.label) > GROUPS.max_key_length, "group_too_long")
        .when(length(METRICS.label) > METRICS.max_key_length, "metric_too_long")
        .when(~is_known_service, "unknown_service")
    )
    joined_df = observations.join(
        stored_services, service == col("stored_service"), "left"
    )
    return joined_df.withColumn("obstacle", rejection_reason).drop("stored_service")


def loadable(
    observations: DataFrame, star: Star, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observations that pass load validation."""
    return (
        with_rejection_reason(observations, star, settings)
        .filter("obstacle IS NULL")
        .drop("obstacle")
    )


def assign_sequential_ids(
    df: DataFrame, id_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Assign sequential ids starting at ``after + 1``. Return the DataFrame and its row count.

    The input is materialized once, and each id is the row's index in its file plus that file's
    cumulative offset. This needs no shuffle, so duplicate rows can't cause skew, and ids are
    deterministic across task retries. Sorted input is numbered in sort order.
    """
    indexed_df = materialize(df).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _position"
    )
    # Safe to collect: one count per file is smaller than Spark's own file listing.
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    *first_ids, next_id = accumulate(row_counts.values(), initial=after + 1)
    offsets = pa.table(
        [pa.array(row_counts, "string"), pa.array(first_ids, "int64")],
        ["_file", "_first"],
    )
    offsets_df = broadcast_if_small(df.sparkSession.createDataFrame(offsets))
    numbered_df = indexed_df.join(offsets_df, "_file").withColumn(
        id_col, expr("_first + _position")
    )
    return numbered_df.select(id_col, *df.columns), next_id - after - 1
