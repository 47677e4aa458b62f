"""Brute-force Python reference implementations of jobs not expressible in SQL, independent of the library."""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.support import table_rows

NUMERIC_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def _extract_text(element, tag: str) -> str:
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def read_workbook(content: bytes) -> dict[str, dict[tuple[int, int], str]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None
    strings_xml = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_extract_text(item, "t") for item in strings_xml.getElementsByTagName("si")]
        if strings_xml
        else []
    )
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        grid = sheets[sheet.getAttribute("name")] = {}
        for cell in parts[targets[sheet.getAttribute("r:id")]].getElementsByTagName(
            "c"
        ):
            letters, digits = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            position = (
                int(digits) - 1,
                sum(
                    (ord(c) - 64) * 26**power
                    for power, c in enumerate(reversed(letters))
                )
                - 1,
            )
            cell_type = cell.getAttribute("t")
            value = _extract_text(cell, "v")
            if cell_type == "inlineStr":
                grid[position] = _extract_text(cell, "t")
            elif cell_type == "s":
                grid[position] = shared_strings[int(value)]
            elif cell_type == "b":
                grid[position] = ["FALSE", "TRUE"][int(value)]
            elif cell_type:
                grid[position] = value
            elif value:
                grid[position] = np.format_float_positional(float(value), trim="0")
    return sheets


def workbook_audit(data_dir: str) -> list[tuple]:
    files = table_rows(data_dir, "workbooks")
    audit = []
    for path, _, content in files:
        sheets = read_workbook(content)
        status = (
            "unreadable"
            if sheets is None
            else "ok" if "score" in sheets else "no_sheet"
        )
        canonical_path = min(
            other_path
            for other_path, _, other_content in files
            if other_content == content
        )
        audit.append(
            (
                path,
                status,
                sheets and list(sheets),
                None if canonical_path == path else canonical_path,
            )
        )
    return audit


def workbook_cells(data_dir: str) -> list[tuple]:
    cells = []
    for path, _, content in table_rows(data_dir, "workbooks"):
        grid = (read_workbook(content) or {}).get("score", {})
        stop_col = min(
            (
                col
                for (row, col), text in grid.items()
                if row == 0 and col > 1 and text == "_"
            ),
            default=1e9,
        )
        for (row, col), text in sorted(grid.items()):
            if row >= 3 and col < stop_col:
                cells.append(
                    (
                        path,
                        row,
                        col,
                        {0: "bottler_cn", 1: "bottler_en"}.get(col, grid.get((0, col))),
                        text,
                    )
                )
    return cells


def _iter_valid_score_cells(data_dir: str):
    cells = workbook_cells(data_dir)
    labels = {(path, row): text for path, row, col, _, text in cells if col == 1}
    for path, row, col, header, text in cells:
        header_match = re.fullmatch(r"([^_]*)_([A-Za-z]{3})([0-9]{2})", header or "")
        if (
            col > 1
            and header_match
            and labels.get((path, row))
            and NUMERIC_PATTERN.fullmatch(text)
        ):
            try:
                month = datetime.strptime(header_match[2], "%b").month
            except ValueError:
                continue
            bottler, channel = [*labels[path, row].split("_", 1), None][:2]
            year = int(header_match[3]) + (2000 if int(header_match[3]) <= 36 else 1900)
            yield path, row, col, bottler, channel, header_match[1], year, month, float(
                text
            )


def workbook_rejects(data_dir: str) -> list[tuple]:
    cells = workbook_cells(data_dir)
    valid_cell_keys = {cell[:3] for cell in _iter_valid_score_cells(data_dir)}
    labelled_rows = {
        (path, row) for path, row, col, _, text in cells if col == 1 and text
    }
    months = {
        f"{datetime(2000, month, 1):%b}{year:02}".lower()
        for month in range(1, 13)
        for year in range(100)
    }
    rejects = []
    for path, row, col, header, text in cells:
        if col > 1 and text and (path, row, col) not in valid_cell_keys:
            failures = {
                "no_label": (path, row) not in labelled_rows,
                "no_header": not header,
                "bad_header": (header or "").partition("_")[2].lower() not in months,
                "not_number": True,
            }
            rejects.append(
                (
                    path,
                    row,
                    col,
                    text,
                    next(reason for reason, failed in failures.items() if failed),
                )
            )
    return rejects


def workbook_facts(data_dir: str) -> list[tuple]:
    groups = {
        name: group
        for _, group, names in sorted(table_rows(data_dir, "bottler_groups"))
        for name in names or []
    }
    scores = {
        (path, row, *dimensions): score
        for path, row, _, *dimensions, score in _iter_valid_score_cells(data_dir)
    }
    facts = []
    for (*series_key, year, month), score in scores.items():
        previous_month = (year, month - 1) if month > 1 else (year - 1, 12)
        deltas = [
            score - scores.get((*series_key, *period), 0)
            for period in (previous_month, (year - 1, 12))
        ]
        facts.append(
            (
                *series_key[:2],
                f"{year}-{month:02}",
                groups.get(series_key[2]),
                *series_key[2:],
                score,
                *deltas,
            )
        )
    return facts


def latest_workbook_scores(data_dir: str) -> list[tuple]:
    landed_at_by_path = {
        path: landed_at for path, landed_at, _ in table_rows(data_dir, "workbooks")
    }
    cells = sorted(
        _iter_valid_score_cells(data_dir),
        key=lambda cell: (landed_at_by_path[cell[0]], *cell[:3]),
    )
    latest = {
        (*series_key, f"{year}-{month:02}"): (score, path)
        for path, _, _, *series_key, year, month, score in cells
    }
    return [(*key, *value) for key, value in latest.items()]


def _to_compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _build_json_tree(entries: list[tuple[list[str], tuple]]) -> str:
    if not entries[0][0]:
        names = ("score", "score_pp", "score_lp")
        items = (
            ",".join(f'"{name}":{value}' for name, value in zip(names, metrics))
            for _, metrics in sorted(entries)
        )
        return '{"items":[' + ",".join("{" + item + "}" for item in items) + "]}"
    keys = sorted({labels[0] for labels, _ in entries})
    subtrees = (
        _build_json_tree(
            [(labels[1:], metrics) for labels, metrics in entries if labels[0] == key]
        )
        for key in keys
    )
    return (
        "{"
        + ",".join(
            f"{_to_compact_json(key)}:{tree}" for key, tree in zip(keys, subtrees)
        )
        + "}"
    )


def build_expected_store(data_dir: str) -> list[tuple]:
    reports = defaultdict(list)
    for _, _, month, group, bottler, channel, kpi, *values in workbook_facts(data_dir):
        metrics = tuple(
            Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            for value in values
        )
        selector = _to_compact_json(
            [["date", month], ["bottler_group", group], ["bottler", bottler]]
        )
        if channel == kpi == "Total":
            reports["overall", selector].append(([], metrics))
        for dimension, value, other_value in (
            ("channel", channel, kpi),
            ("kpi", kpi, channel),
        ):
            if other_value == "Total":
                label = f"{dimension}={'null' if value is None else value}"
                reports[dimension, selector].append(([label], metrics[:1]))
                reports[f"{dimension}_bottler", selector].append(
                    ([label, f"bottler={bottler}"], metrics[:1])
                )
    store = {tuple(key): data for *key, data in table_rows(data_dir, "report_store")}
    for (report, selector), entries in reports.items():
        if len(selector) <= 512 and len(_build_json_tree(entries)) <= 10_000:
            store["score", report, selector] = _build_json_tree(entries)
    return [(*key, data) for key, data in store.items()]


def flat_report_values(data_dir: str) -> list[tuple]:
    values = []
    for *key, data in table_rows(data_dir, "report_store"):
        try:
            tree = json.loads(data)
            json.dumps(tree, allow_nan=False)
        except (TypeError, ValueError):
            continue
        frontier = {(): tree}
        while frontier := {
            node_path: node
            for node_path, node in frontier.items()
            if type(node) is dict
        }:
            for path, node in frontier.items():
                items = node.get("items") if type(node.get("items")) is list else []
                values += [
                    (*key, path, index + 1, name, float(value))
                    for index, item in enumerate(items)
                    if type(item) is dict
                    for name, value in item.items()
                    if type(value) in (int, float)
                ]
            frontier = {
                (*path, name): child
                for path, node in frontier.items()
                for name, child in node.items()
            }
    return values


def apply_author_requests(
    authors: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], list[str]]:
    """Apply ``(request_id, verb, author_id, name)`` requests and return their outcomes and the final author names."""
    names, outcomes = dict(authors), []
    for request_id, verb, author_id, name in sorted(set(requests)):
        author_key = ("new", request_id) if verb == "create" else author_id
        if verb != "create" and author_key not in names:
            status = "not_found"
        elif verb == "delete":
            status = "deleted"
            del names[author_key]
        elif not name:
            status = "nullable"
        elif any(
            existing_name == name and existing_key != author_key
            for existing_key, existing_name in names.items()
        ):
            status = "unique"
        else:
            status, names[author_key] = f"{verb}d", name
        outcomes.append((request_id, verb, status))
    return outcomes, list(names.values())


def author_log_outcomes(data_dir: str) -> list[tuple]:
    requests = [
        (request_id, verb, author_id, name)
        for request_id, _, resource, verb, author_id, _, name in table_rows(
            data_dir, "edit_requests"
        )
        if resource == "author" and verb in ("create", "update", "delete")
    ]
    return apply_author_requests(table_rows(data_dir, "authors"), requests)[0]


def apply_book_requests(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Replay the edit log and return each book request's outcome and the final book rows."""
    author_ids = {author_id for author_id, _ in table_rows(data_dir, "authors")}
    books = {book[0]: book for book in table_rows(data_dir, "books")}
    initial_max_id = last_id = max(books, default=0)
    outcomes = []
    for request_id, _, resource, verb, author_id, book_id, title in sorted(
        set(table_rows(data_dir, "edit_requests"))
    ):
        if (resource, verb) == ("author", "delete") and author_id in author_ids:
            author_ids.remove(author_id)
            books = {key: book for key, book in books.items() if book[1] != author_id}
        if resource != "book" or verb not in ("create", "update", "delete"):
            continue
        if verb == "create" and author_id not in author_ids:
            status = "no_author"
        elif verb != "create" and (book_id not in books or book_id > initial_max_id):
            status = "not_found"
        elif verb == "delete":
            status = "deleted"
            del books[book_id]
        elif not title:
            status = "nullable"
        elif verb == "update":
            status, books[book_id] = "updated", (*books[book_id][:3], title)
        else:
            last_id += 1
            status, books[last_id] = "created", (last_id, author_id, None, title)
        outcomes.append((request_id, verb, status))
    return outcomes, list(books.values())


def book_log_outcomes(data_dir: str) -> list[tuple]:
    return apply_book_requests(data_dir)[0]
