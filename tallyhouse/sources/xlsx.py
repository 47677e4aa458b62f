"""Parse the cells of a single ``.xlsx`` or ``.xlsm`` file (ECMA-376). Runs on executors, once per workbook."""

from __future__ import annotations

import functools
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.parsers import expat

Cell = tuple[int, int, str]

# Exceptions that can be raised when decoding a corrupt archive, XML part or cell.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a complete, well-formed workbook."""


def read_sheet(content: bytes, sheet: str) -> tuple[list[str], list[Cell]]:
    """Return all sheet names and a zero-indexed ``(row, column, text)`` tuple for each populated cell in ``sheet``."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_part = dict(_read_relationships(archive, "").values())[
                "officeDocument"
            ]
            relationships = _read_relationships(archive, workbook_part)
            sheet_entries = ElementTree.fromstring(archive.read(workbook_part)).findall(
                "{*}sheets/{*}sheet"
            )
            if not sheet_entries:
                raise ValueError("the package lists no sheets")
            shared_strings = [
                _extract_rich_text(item)
                for rel_type, part in relationships.values()
                if rel_type == "sharedStrings"
                for item in _iter_elements(archive, part, "si")
            ]
            cells = None
            for entry in sheet_entries:
                rel_id = {
                    name.rpartition("}")[2]: value for name, value in entry.items()
                }["id"]
                if entry.attrib["name"] == sheet and cells is None:
                    cells = list(
                        _iter_cells(
                            _iter_elements(archive, relationships[rel_id][1], "row"),
                            shared_strings,
                        )
                    )
                else:
                    expat.ParserCreate().ParseFile(
                        archive.open(relationships[rel_id][1])
                    )
            return [entry.attrib["name"] for entry in sheet_entries], cells or []
    except _CORRUPT_WORKBOOK_ERRORS as exc:
        raise UnreadableWorkbookError(f"{type(exc).__name__}: {exc}") from exc


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from ID to ``(type, target part)``."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Yield the part's elements matching ``local_name``, clearing each after use to limit memory usage."""
    suffix = "}" + local_name
    for _, element in ElementTree.iterparse(archive.open(part)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _iter_cells(
    rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[Cell]:
    row_no = -1
    get_column_index = functools.cache(_parse_column_index)
    for row in rows:
        cell_tag, value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("c", "v", "is")
        )
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            col_no = (
                get_column_index(address.rstrip("0123456789"))
                if address
                else col_no + 1
            )
            if (
                cell_type == "inlineStr"
                and (inline := cell.find(inline_tag)) is not None
            ):
                yield row_no, col_no, _extract_rich_text(inline)
            elif value or (value == "" and cell_type == "str"):
                yield row_no, col_no, _format_cell_value(
                    cell_type, value, shared_strings
                )


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number - 1


def _format_cell_value(cell_type: str, value: str, shared_strings: list[str]) -> str:
    if cell_type == "n":
        float_repr = repr(float(value))
        fixed_point = f"{Decimal(float_repr):f}" if "e" in float_repr else float_repr
        return (
            fixed_point
            if "." in fixed_point or not fixed_point[-1].isdigit()
            else f"{fixed_point}.0"
        )
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value.strip() in ("1", "true") else "FALSE"
    return _unescape(value)


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text of a string item and its rich text runs, excluding phonetic hints."""
    namespace = item.tag.rpartition("}")[0] + "}"
    return _unescape(
        "".join(
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        )
    )


def _unescape(text: str) -> str:
    """Decode escaped UTF-16 code units such as ``_x000D_``. Unpaired surrogates become U+FFFD."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
