"""Build small OpenDocument spreadsheets."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

_NAMESPACES = " ".join(
    f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
    for name in ("office", "table", "text")
)


class XmlCell(str):
    """A cell that is already serialized as XML."""


COVERED_CELL = XmlCell(
    '<table:covered-table-cell office:value-type="float" office:value="1"/>'
)


def make_xml_cell(attributes: str, body: str = "") -> XmlCell:
    return XmlCell(f"<table:table-cell {attributes}>{body}</table:table-cell>")


def cell(value: object) -> str:
    if isinstance(value, XmlCell):
        return value
    if value is None:
        return "<table:table-cell/>"
    if isinstance(value, date):
        return make_xml_cell(
            f'office:value-type="date" office:date-value="{value.isoformat()}"'
        )
    if isinstance(value, str):
        return make_xml_cell(
            'office:value-type="string"', f"<text:p>{escape(value)}</text:p>"
        )
    display_text = f"<text:p>{value:.0f}</text:p>"
    return make_xml_cell(
        f'office:value-type="float" office:value="{value}"', display_text
    )


def row(*values: object, repeats: int = 1) -> str:
    """Build a row with many trailing empty cells, as spreadsheet applications do."""
    cells = "".join(map(cell, values)) + make_xml_cell(
        'table:number-columns-repeated="16000"'
    )
    return f'<table:table-row table:number-rows-repeated="{repeats}">{cells}</table:table-row>'


def sheet(*rows: str, preamble: int = 8) -> str:
    preamble_rows = row("Preamble") + row(repeats=preamble - 1) if preamble else ""
    return f"<table:table>{preamble_rows}{''.join(rows)}{row(repeats=1_000_000)}</table:table>"


def document(*sheets: str) -> str:
    body = f"<office:body><office:spreadsheet>{''.join(sheets)}</office:spreadsheet></office:body>"
    return f"<office:document-content {_NAMESPACES}>{body}</office:document-content>"


def archive(content: str, member: str = "content.xml") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.writestr(zipfile.ZipInfo(member), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(*rows: str, preamble: int = 8) -> bytes:
    """Build a single-sheet workbook, using the first of `rows` as the header."""
    return archive(document(sheet(*rows, preamble=preamble)))


def write_files(root: Path, contents: Mapping[str, bytes]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
