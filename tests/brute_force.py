"""Naive reference parsers for workbooks and portal pages that share no code with the library."""

from __future__ import annotations

import html
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pandas._libs.parsers import STR_NA_VALUES

from tests.comparing import stored_rows
from tests.datasets import TITLE_PREFIX

Grid = dict[tuple[int, int], tuple[str, bool]]


def parse_service_code(file_name: str) -> str | None:
    if "/" in file_name or not file_name.endswith(".ods") or file_name.startswith(".~"):
        return None
    return next(
        (code for code in ("SCM", "SMP", "STFC") if code in file_name.upper()), None
    )


@cache
def grid_of(content: bytes) -> Grid | None:
    """Return the first sheet's non-empty cells by (row, column), or None for an unreadable file."""
    try:
        document = minidom.parseString(
            zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
        )
        sheet = document.getElementsByTagName("table:table")[0]
    except (zipfile.BadZipFile, KeyError, ExpatError, IndexError):
        return None
    grid, top = {}, 0
    for row in sheet.getElementsByTagName("table:table-row"):
        height, left = int(row.getAttribute("table:number-rows-repeated") or 1), 0
        for cell in row.childNodes:
            width = int(cell.getAttribute("table:number-columns-repeated") or 1)
            value_type = cell.tagName == "table:table-cell" and cell.getAttribute(
                "office:value-type"
            )
            date = cell.getAttribute("office:date-value")[:10]
            text = value_type and (
                cell.getAttribute("office:value") or date or _extract_text(cell)
            )
            if text and text not in STR_NA_VALUES:
                for y in range(top, top + height):
                    grid |= {
                        (y, x): (text, bool(date)) for x in range(left, left + width)
                    }
            left += width
        top += height
    return grid


def _extract_text(node: minidom.Node) -> str:
    if node.nodeName == "#text":
        return node.data
    if node.nodeName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return (
        ""
        if node.nodeName == "office:annotation"
        else "".join(map(_extract_text, node.childNodes))
    )


def read_selected_files(data_dir: str) -> list[dict]:
    """Return the file records with a valid workbook name, adding ``service`` and ``grid``."""
    return [
        {**file, "service": service, "grid": grid_of(file["content"])}
        for file in stored_rows(data_dir, "workbook_files")
        if (service := parse_service_code(file["file_name"]))
    ]


def readable_files(data_dir: str) -> list[dict]:
    return [file for file in read_selected_files(data_dir) if file["grid"] is not None]


def month_columns(grid: Grid) -> dict[str, int]:
    """Map each month header to its column index."""
    first_column_by_header = {}
    for (row, column), header in sorted(grid.items()):
        if row == 8:
            first_column_by_header.setdefault(header, column)
    return {
        text: column
        for (text, is_date), column in first_column_by_header.items()
        if column >= 2 and (is_date or re.fullmatch(r"\d{4}[-/](0[1-9]|1[012])", text))
    }


def data_rows(grid: Grid) -> list[tuple[int, str, str]]:
    """Return (row index, group, metric) for each data row."""
    return [
        (row, text.strip(), grid[row, 1][0].strip())
        for (row, column), (text, _) in grid.items()
        if row > 8
        and column == 0
        and (row, 1) in grid
        and "GRUPO ECONÔMICO" not in text
    ]


def parse_month(header: str) -> str:
    return header[:7].replace("/", "-")


def to_number(text: str) -> Decimal | None:
    if not re.fullmatch(
        r"\s*[-+]?(\d+\.?\d*|\.\d+)(e[-+]?\d+)?\s*", text, re.ASCII | re.I
    ):
        return None
    if abs(float(text)) > 1e17:
        return None
    unrounded = Decimal(text) if float(text) else Decimal(0)
    value = unrounded.quantize(Decimal("1e-12"), ROUND_HALF_UP, Context(prec=40))
    return value if abs(value) < 10**16 else None


def value_at(grid: Grid, row: int, column: int | None) -> Decimal | None:
    return to_number(grid.get((row, column), ("", False))[0])


def compute_expected_facts(data_dir: str) -> list[tuple]:
    """Return (month, group, service, metric, value) for each fact expected from the workbooks."""
    file_records = stored_rows(data_dir, "workbook_files")
    fetched_sites = {
        row["site"]
        for row in file_records
        if row["folder"] == "download" and row["fetch_ok"]
    }
    files = [
        file
        for file in readable_files(data_dir)
        if file["folder"] == ("download" if file["site"] in fetched_sites else "manual")
    ]
    headers = {
        (file["service"], text)
        for file in files
        for text in month_columns(file["grid"])
    }
    return [
        (
            parse_month(text),
            group,
            service,
            metric,
            value_at(file["grid"], row, file_columns.get(text)),
        )
        for file in files
        for file_columns in [month_columns(file["grid"])]
        for row, group, metric in data_rows(file["grid"])
        for service, text in headers
        if service == file["service"] and len(group) <= 255 and len(metric) <= 500
    ]


def parse_resources(data_dir: str) -> list[dict]:
    """Parse resources from catalog pages. Assumes all tags are closed and items are not nested."""
    resources = []
    for page in stored_rows(data_dir, "catalog_pages"):
        markup = re.sub(r"(?s)<!--.*?-->", "", page["html"] or "")
        items = [
            body
            for tag, body in _find_elements(markup, "li")
            if "resource-item" in _get_classes(tag)
        ]
        for index, item in enumerate(items):
            titles = [
                body
                for tag, body in _find_elements(item, "h3")
                if "heading" in _get_classes(tag)
            ]
            links = [
                _get_attribute(tag, "href")
                for tag, body in _find_elements(item, "a")
                if "btn-primary" in " ".join(_get_classes(tag))
                and "Acessar o recurso" in _plain(body)
            ]
            if titles and links:
                resources.append(
                    page
                    | {"index": index, "title": _plain(titles[0]), "href": links[0]}
                )
    return resources


def _find_elements(markup: str, tag_name: str) -> list[tuple[str, str]]:
    """Return the start tag and inner HTML of each ``tag_name`` element, in document order."""
    open_tags, elements = [], []
    for tag in re.finditer(rf"(?i)<(/?){tag_name}\b[^>]*>", markup):
        if tag[1]:
            start = open_tags.pop()
            elements.append(
                (start.start(), start[0], markup[start.end() : tag.start()])
            )
        else:
            open_tags.append(tag)
    return [(tag, body) for _, tag, body in sorted(elements)]


def _get_attribute(tag: str, name: str) -> str:
    match = re.search(rf"""(?i)\s{name}=(["'])(.*?)\1""", tag)
    return html.unescape(match[2]) if match else ""


def _get_classes(tag: str) -> list[str]:
    return _get_attribute(tag, "class").split()


def _plain(markup: str) -> str:
    return " ".join(html.unescape(re.sub("<[^>]*>", "", markup)).split())


def find_target_matches(data_dir: str) -> dict[tuple[str, str, str], list[tuple]]:
    """Map each (site, service, year) target to its matching resources, in page order."""
    resources = parse_resources(data_dir)
    return {
        (target["site"], target["service"], year): sorted(
            (
                resource["page_id"],
                resource["index"],
                resource["title"],
                resource["href"],
            )
            for resource in resources
            if resource["site"] == target["site"]
            and f"{TITLE_PREFIX} - {target['service']} - {year}" in resource["title"]
        )
        for target in stored_rows(data_dir, "download_targets")
        for year in target["target_years"]
    }
