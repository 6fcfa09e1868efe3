"""Members of all four dimensions in long format, keyed by ``dim_name`` and ``natural_key``.

This format lets all dimensions share a single scan, join and shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    stack,
    when,
)

from sheetmart.execution import materialize, union_all
from sheetmart.functions.months import month_of_year, year_of
from sheetmart.schema import (
    DIMENSIONS,
    FACTS,
    GROUPS,
    METRICS,
    MONTHS,
    SERVICES,
    Dimension,
    Star,
)
from sheetmart.settings import DEFAULTS, Settings

MEMBER_KEY = ["dim_name", "natural_key"]


def stack_members(
    dimension_cols: Mapping[Dimension, Column], name: str = "natural_key"
) -> Column:
    """Unpivot the given columns into one row of ``dim_name`` and ``name`` per dimension."""
    stack_args = (
        column
        for dim, value in dimension_cols.items()
        for column in (lit(dim.name), value)
    )
    return stack(lit(len(dimension_cols)), *stack_args).alias("dim_name", name)


def build_service_members(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a member for each configured service, whether or not it has data."""
    return spark.range(1, numPartitions=1).select(
        lit(SERVICES.name).alias("dim_name"),
        explode(lit(settings.service_codes)).alias("natural_key"),
    )


def get_incoming_members(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct observed months, groups and metrics, plus the configured services."""
    label_cols = {
        dimension: col(dimension.label) for dimension in (MONTHS, GROUPS, METRICS)
    }
    observed_members = observations.select(stack_members(label_cols)).distinct()
    return observed_members.unionByName(
        build_service_members(observations.sparkSession, settings)
    )


def get_stored_members(star: Star) -> DataFrame:
    """Return all stored members with ``member_id``, and ``ano``, ``mes`` or ``service_name``."""
    attributes = {MONTHS: ["ano", "mes"], SERVICES: ["nome AS service_name"]}
    return union_all(
        star[dimension].selectExpr(
            f"'{dimension.name}' AS dim_name",
            f"{dimension.key} AS natural_key",
            f"{dimension.id} AS member_id",
            *attributes.get(dimension, []),
        )
        for dimension in DIMENSIONS
    )


def find_new_members(members: DataFrame, star: Star) -> DataFrame:
    """Return the members not yet stored, excluding keys over their dimension's length limit."""
    max_key_length = _lookup(
        "dim_name", {dim.name: dim.max_key_length for dim in DIMENSIONS}
    )
    valid_members = members.select(*MEMBER_KEY).filter(
        length("natural_key") <= max_key_length
    )
    return valid_members.join(get_stored_members(star), MEMBER_KEY, "left_anti")


def with_attributes(members: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``ano`` and ``mes`` to months and the configured ``service_name`` to services."""
    month = when(col("dim_name") == MONTHS.name, col("natural_key"))
    service_name = _lookup("natural_key", dict(settings.services))
    return members.withColumns(
        {
            "ano": year_of(month),
            "mes": month_of_year(month),
            "service_name": when(col("dim_name") == SERVICES.name, service_name),
        }
    )


def to_dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one dimension table from members with ids and attributes.

    This is the inverse of ``get_stored_members``.
    """
    source_cols = {
        "nome": "service_name",
        dimension.key: "natural_key",
        dimension.id: "member_id",
    }
    return members.filter(col("dim_name") == dimension.name).select(
        *(col(source_cols.get(name, name)).alias(name) for name in dimension.columns)
    )


def find_unused_members(star: Star) -> DataFrame:
    """Return the stored members that no fact references."""
    id_cols = {dimension: col(dimension.id) for dimension in DIMENSIONS}
    # Materialize, or Spark pushes the join into the union and scans the facts once per dimension.
    referenced_ids = materialize(
        star[FACTS].select(stack_members(id_cols, "member_id")).distinct()
    )
    return get_stored_members(star).join(
        referenced_ids, ["dim_name", "member_id"], "left_anti"
    )


def _lookup(key: str, mapping: Mapping[str, object]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[col(key)]
