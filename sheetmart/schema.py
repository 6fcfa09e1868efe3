"""The star schema: four dimensions and one fact table.

Table definitions, catalog comments and constraint checks all come from these declarations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

VALUE_TYPE = "decimal(28,12)"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    comment: str
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A mart table definition. The first field is the surrogate key."""

    name: str
    comment: str
    fields: tuple[Field, ...]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({field.name} AS {field.type})" for field in self.fields)
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table. Its natural key column is ``key`` here and ``label`` in observations."""

    key: str
    label: str

    @property
    def max_key_length(self) -> int:
        return next(field.max_length for field in self.fields if field.name == self.key)


MONTHS = Dimension(
    "dim_tempo",
    "The months for which something was delivered; not a full calendar.",
    (
        Field(
            "id_tempo",
            "bigint",
            "Surrogate id of the month. It says nothing about time order.",
        ),
        Field("ano", "int", "Calendar year."),
        Field("mes", "int", "Month of the year, from 1 to 12."),
        Field("ano_mes", "string", "Natural key: the month as YYYY-MM.", max_length=7),
    ),
    key="ano_mes",
    label="ano_mes",
)
GROUPS = Dimension(
    "dim_grupo_economico",
    "The company groups that report indicators.",
    (
        Field("id_grupo", "bigint", "Surrogate id of the group."),
        Field(
            "nome",
            "string",
            "Natural key: the name, spelled as delivered.",
            max_length=255,
        ),
    ),
    key="nome",
    label="grupo_economico",
)
SERVICES = Dimension(
    "dim_servico",
    "The services for which indicators are reported.",
    (
        Field("id_servico", "bigint", "Surrogate id of the service."),
        Field(
            "sigla",
            "string",
            "Natural key: the code used in file names.",
            max_length=10,
        ),
        Field(
            "nome", "string", "Display name, as it was first loaded.", max_length=255
        ),
    ),
    key="sigla",
    label="servico_sigla",
)
METRICS = Dimension(
    "dim_metrica",
    "The indicators that are measured: rates, counts, durations and balances.",
    (
        Field("id_metrica", "bigint", "Surrogate id of the metric."),
        Field(
            "nome",
            "string",
            "Natural key: the name, spelled as delivered.",
            max_length=500,
        ),
    ),
    key="nome",
    label="metrica_nome",
)
FACTS = Table(
    "fato_indicador",
    "One row per delivered value. Several sites can report the same month, group, service "
    "and metric.",
    (
        Field(
            "id_fato",
            "bigint",
            "Surrogate id of the fact. A full load restarts it at 1.",
        ),
        Field("id_tempo", "bigint", "The month measured, in dim_tempo."),
        Field("id_grupo", "bigint", "The group measured, in dim_grupo_economico."),
        Field("id_servico", "bigint", "The service measured, in dim_servico."),
        Field("id_metrica", "bigint", "What was measured, in dim_metrica."),
        Field(
            "valor",
            VALUE_TYPE,
            "The value; null if the cell held no number.",
            required=False,
        ),
    ),
)

DIMENSIONS = (MONTHS, GROUPS, SERVICES, METRICS)
TABLES = (*DIMENSIONS, FACTS)
REPORT_VIEW = "variation_report"

# Grain columns: surrogate keys in facts, natural keys in observations.
GRAIN = [dimension.id for dimension in DIMENSIONS]
LABELS = [dimension.label for dimension in DIMENSIONS]


class Star:
    """The five tables as DataFrames, opened lazily on first access, e.g. ``star[FACTS]``."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = cache(read)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)
