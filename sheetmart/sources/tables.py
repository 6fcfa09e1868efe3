"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sheetmart.schema import FACTS, GROUPS, TABLES, VALUE_TYPE, Star

# The regional market has its own groups and facts, and shares the mart's other dimensions.
_REGIONAL_NAMES = {GROUPS: "regional_groups", FACTS: "regional_volumes"}

SCHEMAS = {
    "workbook_files": (
        "file_id bigint, site string, folder string, file_name string, fetch_ok boolean, "
        "modified_at timestamp_ntz, content binary"
    ),
    "sheet_rows": (
        "file_name string, service string, row_index int, header array<string>, "
        "header_is_date array<boolean>, cells array<string>"
    ),
    "catalog_pages": (
        "page_id bigint, site string, url string, fetched_at timestamp_ntz, html string"
    ),
    "download_targets": "site string, service string, target_years array<string>",
    "staged_observations": (
        "obs_id bigint, site string, reported_at timestamp_ntz, ano_mes string, "
        f"grupo_economico string, servico_sigla string, metrica_nome string, valor {VALUE_TYPE}"
    ),
    "pending_facts": (
        "row_id bigint, batch_id bigint, id_fato bigint, id_tempo bigint, id_grupo bigint, "
        f"id_servico bigint, id_metrica bigint, valor {VALUE_TYPE}"
    ),
    "pending_members": (
        "row_id bigint, dim_name string, id_tempo bigint, id_grupo bigint, id_servico bigint, "
        "id_metrica bigint, ano int, mes int, ano_mes string, sigla string, nome string"
    ),
    **{table.name: table.ddl for table in TABLES},
    **{name: table.ddl for table, name in _REGIONAL_NAMES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(lambda table: read_table(spark, data_dir, table.name))


def read_regional_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(
        lambda table: read_table(
            spark, data_dir, _REGIONAL_NAMES.get(table, table.name)
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
