"""Job configuration for the publishers' source files and the variation report."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Job settings. The defaults match the publishers' labels and sheet layout.

    Attributes:
        services: Service codes with their display names. A file name containing several codes
            is assigned to the first match in this order.
        header_row: Zero-based index of the header row. The rows above it are a preamble.
        header_marker: Text in the group column that identifies a repeated header row.
        title_prefix: Prefix of portal download titles: ``<title_prefix> - <service> - <year>``.
        wanted_years: The years to download from every portal, per service code.
        report_metric: The metric used in the variation report.
        report_groups: The groups pivoted into columns in the variation report.
    """

    services: tuple[tuple[str, str], ...] = (
        ("SCM", "Banda Larga Fixa"),
        ("SMP", "Serviço Móvel Pessoal"),
        ("STFC", "Serviço Telefônico Fixo Comutado"),
    )
    header_row: int = 8
    header_marker: str = "GRUPO ECONÔMICO"
    title_prefix: str = "Índice de Desempenho no Atendimento"
    wanted_years: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("SCM", ("2019",)),
        ("SMP", ("2019",)),
        ("STFC", ("2019",)),
    )
    report_metric: str = "Taxa de reclamações respondidas em até 5 dias úteis"
    report_groups: tuple[str, ...] = (
        "ALGAR",
        "CLARO",
        "EMBRATEL",
        "NET",
        "NEXTEL",
        "OI",
        "SERCOMTEL",
        "SKY",
        "TIM",
        "VIVO",
    )

    def __post_init__(self) -> None:
        if not self.services or len(set(self.service_codes)) < len(self.services):
            raise ValueError("services must name at least one code, and each code once")
        if not self.report_groups or len(set(self.report_groups)) < len(
            self.report_groups
        ):
            raise ValueError(
                "report_groups must name at least one group, and each group once"
            )
        if self.header_row < 0:
            raise ValueError("header_row counts from 0")

    @property
    def service_codes(self) -> list[str]:
        return [code for code, _ in self.services]


DEFAULTS = Settings()
