"""Builders for test input tables. All data is synthetic, including the corrupt files and pages."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheetmart.schema import Star
from sheetmart.settings import DEFAULTS
from sheetmart.sources.tables import SCHEMAS, table_path
from tests import workbooks as ods

REPORT_METRIC = DEFAULTS.report_metric
TITLE_PREFIX = DEFAULTS.title_prefix

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,12)": pa.decimal128(28, 12),
    "array<string>": pa.list_(pa.string()),
    "array<boolean>": pa.list_(pa.bool_()),
}

Tables = Mapping[str, Sequence[tuple]]


def number(value: object) -> Decimal | None:
    """Convert a value to a decimal with the mart's scale, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("1e-12"))


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_star_tables(facts: Sequence[tuple]) -> dict[str, list[tuple]]:
    """Build the five star schema tables from (month, group, service, metric, value) tuples."""
    months, groups, services, metrics = dimension_ids = [
        {
            label: n
            for n, label in enumerate(
                dict.fromkeys(fact[index] for fact in facts), start=1
            )
        }
        for index in range(4)
    ]
    return {
        "dim_tempo": [
            (n, int(month[:4]), int(month[5:]), month) for month, n in months.items()
        ],
        "dim_grupo_economico": [(n, name) for name, n in groups.items()],
        "dim_servico": [
            (n, code, f"Old name of {code}") for code, n in services.items()
        ],
        "dim_metrica": [(n, name) for name, n in metrics.items()],
        "fato_indicador": [
            (
                n,
                *(ids[label] for ids, label in zip(dimension_ids, fact)),
                number(fact[4]),
            )
            for n, fact in enumerate(facts, start=1)
        ],
    }


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_star(spark: SparkSession, facts: Sequence[tuple]) -> Star:
    tables = make_star_tables(facts)
    return Star(lambda table: make_df(spark, table.name, tables[table.name]))


def make_observation(
    obs_id: int,
    group: str,
    value: object,
    month: str = "2019-01",
    service: str = "SCM",
    site: str = "north",
    day: int = 1,
) -> tuple:
    """Build a staged observation of the report metric, reported on ``day`` of February 2019."""
    return (
        obs_id,
        site,
        datetime(2019, 2, day),
        month,
        group,
        service,
        REPORT_METRIC,
        number(value),
    )


def month_label(offset: int) -> str:
    """Return the YYYY-MM label for ``offset`` months after January 2015."""
    return f"{2015 + offset // 12}-{offset % 12 + 1:02d}"


def make_resource_html(title: str, href: str) -> str:
    """Build the portal HTML for one downloadable resource."""
    link = f'<a class="btn btn-primary" href="{href}">Acessar o recurso</a>'
    return f'<li class="resource-item"><h3 class="heading">{title}</h3>{link}</li>'


_MONTHS = [
    f"{year}-{month:02d}"
    for year in (2018, 2019)
    for month in range(1, 13)
    if month != 5
]
_GROUPS = [
    "CLARO",
    "Claro",
    "CLARO ",
    "OI",
    "",
    "T I M",
    "TIM",
    "𝒳" * 255,
    'd\'Á `${x}` \\."q"',
]
_SERVICES = ["SCM", "SMP", "RDX", "", "01"]
_METRICS = [REPORT_METRIC, REPORT_METRIC.lower(), "Saldo", "m" * 500]
_VALUES = [
    None,
    None,
    0,
    0,
    1,
    -1,
    2,
    "0.5",
    "0.005",
    80,
    "80.125",
    "-0.015",
    "1e-12",
    900,
]
_CELLS = [
    "85,5",
    "85%",
    "-",
    "inf",
    "1d",
    "1e30",
    "+5",
    ".5",
    "7.",
    "1e2",
    " 3 ",
    "4\u00a0",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate all input tables from small pools of edge-case values so that keys often collide."""
    rng = random.Random(seed)
    star = _generate_star(rng)
    return {
        **star,
        **_generate_pending_tables(rng, star),
        **_generate_portal_tables(rng),
        "staged_observations": _generate_observations(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "workbook_files": _generate_workbook_files(rng),
    }


def _generate_star(rng: random.Random) -> dict[str, list[tuple]]:
    pools = (
        _MONTHS,
        _GROUPS,
        _SERVICES + ["SCM"] * 5,
        _METRICS + [REPORT_METRIC] * 3,
        _VALUES,
    )
    facts = [tuple(map(rng.choice, pools)) for _ in range(900)]
    facts = [(*fact[:4], None if fact[0] == "2018-09" else fact[4]) for fact in facts]
    star = make_star_tables(facts + facts[:40])
    star["dim_tempo"].append((99, 2017, 12, "2017-12"))
    star["dim_grupo_economico"].append((-70, "NO FACTS"))
    return star


def _generate_observations(rng: random.Random) -> list[tuple]:
    pools = (
        ["north", "south"],
        [datetime(2020, 1, 31, 23, 59, 59), datetime(2020, 2, 1), datetime(2020, 4, 1)],
        ["2019-11", "2019-12", "2020-01"],
        ["CLARO", "OI", "", "NEW", "𝒴" * 255, "x" * 256],
        ["SCM", "SCM", "STFC", "RDX", "scm"],
        [REPORT_METRIC, REPORT_METRIC, REPORT_METRIC, "New metric", "m" * 501],
    )
    rows = [
        (obs_id, *map(rng.choice, pools), number(rng.choice(_VALUES)))
        for obs_id in range(500)
    ]
    rows.append(
        (
            500,
            "east",
            datetime(2020, 6, 1),
            "2020-05",
            "UNKNOWN",
            "XYZ",
            "Unknown",
            None,
        )
    )
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _generate_pending_tables(
    rng: random.Random, star: Tables
) -> dict[str, list[tuple]]:
    def generate_member_id() -> int | None:
        return rng.choice([None, 0, 2**40] + [1, 2, 3] * 25)

    next_fact_id = len(star["fato_indicador"]) + 1
    facts = [
        (
            row_id,
            row_id // 3,
            rng.choice([None, 5, -1, 2**62] + [next_fact_id + row_id] * 30),
            *(generate_member_id() for _ in range(4)),
            number(rng.choice(_VALUES)),
        )
        for row_id in range(150)
    ]
    ids = [None, 1, 500, 501, -70]
    pools = (
        [name for name in star if name.startswith("dim_")],
        *[ids] * 4,
        [None, 2020],
        [None, 1],
        [None, "2019-01", "2020-01", "2020-011", ""],
        [None, "SCM", "scm", "é" * 10, "é" * 11],
        [None, "", "CLARO", "claro", "𝒳" * 255, "𝒳" * 256, "m" * 501],
    )
    members = [(row_id, *map(rng.choice, pools)) for row_id in range(60)]
    return {"pending_facts": facts, "pending_members": members}


def _generate_grid(rng: random.Random) -> tuple[list, list[list]]:
    """Generate a header row, which may contain dates, and its data rows."""
    headings = [
        "2019-01",
        "2019/01",
        "2019-02",
        "2020-12",
        "2019-13",
        "2019-3",
        " 2019-04",
        None,
    ]
    headings += [
        "Total",
        "2019-03-15",
        date(2019, 3, 15),
        date(2019, 1, 1),
        "2019-05\n",
    ]
    labels = ["Grupo", rng.choice(["Item", "Item", "2019-01"])]
    header = (labels + rng.choices(headings, k=6))[: rng.choice([1, 2, 8, 8, 8, 8])]
    groups = ["CLARO", " CLARO\u00a0", "OI", "\tOI\u3000", " ", None]
    groups += ["x GRUPO ECONÔMICO", "g" * 256]
    metrics = [REPORT_METRIC, REPORT_METRIC, f" {REPORT_METRIC}", "12", None]
    values = _CELLS + ["0", "80", "90.5", "0.0000000000005"] * 3
    rows = [
        [rng.choice(groups), rng.choice(metrics), *rng.choices(values, k=8)][:width]
        for width in rng.choices([0, 1, 2, 5, 8, 8, 8, 10], k=rng.choice([1, 9, 9]))
    ]
    return header, rows


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    sheet_rows = [
        (
            "no months.ods",
            "STFC",
            9,
            ["G", "M", "Total"],
            [False] * 3,
            ["OI", REPORT_METRIC, "1"],
        )
    ]
    for file_index in range(24):
        header, rows = _generate_grid(rng)
        header_texts = [None if heading is None else str(heading) for heading in header]
        date_flags = [isinstance(heading, date) for heading in header]
        file = (f"{rng.choice('aZé')}{file_index}.ods", rng.choice(["SCM", "SMP"]))
        sheet_rows += [
            (*file, index, header_texts, date_flags, cells)
            for index, cells in enumerate(rows, 9)
        ]
    return sheet_rows


def _generate_workbook_files(rng: random.Random) -> list[tuple]:
    contents = [
        b"",
        b"<html>",
        ods.archive("<a>"),
        ods.workbook(ods.row("G", "M", "2021-07")),
    ]
    for _ in range(10):
        header, rows = _generate_grid(rng)
        xml_rows = [
            ods.row(*cells, repeats=rng.choice([1, 1, 2])) for cells in [header, *rows]
        ]
        contents.append(
            ods.workbook(*xml_rows, preamble=rng.choice([7, 8, 8, 8, 8, 9]))
        )
    file_names = [
        "SCM.ods",
        "smp_scm.ods",
        "Stfc 100%.ods",
        "SMP (1).ods",
        "SMP.ODS",
        ".~SCM.ods",
    ]
    file_names += ["old/SCM.ods", "other.ods"]
    folders = [
        ("north", "download", [True, None]),
        ("north", "manual", [None]),
        ("south", "download", [False, None]),
        ("south", "manual", [True, None]),
        ("east", "download", [False]),
        ("west", "manual", [None]),
    ]
    file_records = [
        (
            site,
            folder,
            file_name,
            rng.choice(fetch_statuses),
            datetime(2021, 1, rng.randint(1, 2)),
        )
        for site, folder, fetch_statuses in folders
        for file_name in file_names
    ]
    return [(n, *record, rng.choice(contents)) for n, record in enumerate(file_records)]


def _generate_portal_tables(rng: random.Random) -> dict[str, list[tuple]]:
    titles = [
        f"{TITLE_PREFIX} - SCM - 2019",
        f"Old: {TITLE_PREFIX} - SCM - 20190 (rev)",
        f"{TITLE_PREFIX} - SMP - 2018 and {TITLE_PREFIX} - SMP - 2019, {TITLE_PREFIX} - SMP - 2019",
        f"{TITLE_PREFIX.lower()} - STFC - 2019",
        f"{TITLE_PREFIX} - A - B - 19",
    ]

    def generate_page_html() -> str | None:
        items = [
            make_resource_html(rng.choice(titles), f"/{rng.randrange(4)}?a=1&amp;b")
            for _ in range(4)
        ]
        return rng.choice([None, "<p>Down", *[f"<ul>{''.join(items)}</ul>"] * 4])

    fetch_times = [
        datetime(2021, 1, 1) + timedelta(days=rng.randrange(3)) for _ in range(14)
    ]
    sites = ["north", "south", "nowhere"]
    service_codes = ["SCM", "SMP", "STFC", "A - B"]
    years = [[], ["2019"], ["2019", "2019", "2018", "2020"], ["20", "19", "", "20190"]]
    return {
        "catalog_pages": [
            (
                page_id,
                rng.choice(sites[:2]),
                "/portal",
                fetched_at,
                generate_page_html(),
            )
            for page_id, fetched_at in enumerate(fetch_times)
        ],
        "download_targets": [("idle", "SCM", [])]
        + [(site, code, rng.choice(years)) for site in sites for code in service_codes],
    }
