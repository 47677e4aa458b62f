"""Helpers for building small XLSX workbooks in tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The attributes and content of a cell element, written as they are: ``Raw('t="b"><v>1</v>')``."""


def _format_cell_address(row: int, column: int) -> str:
    prefix = "" if column < 26 else chr(64 + column // 26)
    return f"{prefix}{chr(65 + column % 26)}{row + 1}"


def _build_sheet_xml(rows: list[list], shared_strings: list[str]) -> str:
    row_elements = []
    for row_no, row in enumerate(rows):
        cells = []
        for col_no, value in enumerate(row):
            if isinstance(value, RawCell):
                cells.append(
                    f'<c r="{_format_cell_address(row_no, col_no)}" {value}</c>'
                )
            elif isinstance(value, str):
                shared_strings.append(value)
                cells.append(
                    f'<c r="{_format_cell_address(row_no, col_no)}" t="s"><v>{len(shared_strings) - 1}</v></c>'
                )
            elif value is not None:
                cells.append(
                    f'<c r="{_format_cell_address(row_no, col_no)}"><v>{value!r}</v></c>'
                )
        if cells:
            row_elements.append(f'<row r="{row_no + 1}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _build_relationships_xml(targets: dict[str, tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def make_workbook(sheets: dict[str, list[list] | str]) -> bytes:
    """Build an XLSX workbook from sheets given as lists of rows or raw XML. Cells set to None are omitted."""
    shared_strings = []
    parts = {}
    targets = {"strings": ("sharedStrings", "sharedStrings.xml")}
    sheets_xml = ""
    for i, (name, rows) in enumerate(sheets.items()):
        parts[f"xl/worksheets/s{9 - i}.xml"] = (
            rows if isinstance(rows, str) else _build_sheet_xml(rows, shared_strings)
        )
        targets[f"id{i}"] = ("worksheet", f"{'/xl/' * (i % 2)}worksheets/s{9 - i}.xml")
        sheets_xml += f'<sheet name="{name}" sheetId="{i + 1}" r:id="id{i}"/>'
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(targets),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_score_sheet(headers: list, *rows: list) -> list[list]:
    """Build score sheet rows: headers starting at column index 2, two caption rows, then the data rows."""
    return [[None, None, *headers], ["caption"], ["caption", "CAPTION_Total", 1], *rows]
