from __future__ import annotations

import random

import pytest

from tallyhouse.operators.sheets import SheetLayout, Sheets
from tallyhouse.sources.workbooks import decode_workbooks, read_workbook_files
from tallyhouse.sources.xlsx import UnreadableWorkbookError, read_sheet
from tests.awkward import SHEETS
from tests.support import to_multiset, write_files
from tests.workbook_files import SPREADSHEET_NS, RawCell, make_workbook


@pytest.mark.parametrize(
    "cell, text",
    [
        (80, "80.0"),
        (RawCell("><v>80.099999999999994</v>"), "80.1"),
        (1e22, "10000000000000000000000.0"),
        (-1.5e-7, "-0.00000015"),
        (" padded ", " padded "),
        ("", ""),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        ("_x4E2D__xD83D__xDE00__xD83D_", "中😀\ufffd"),
        (
            RawCell(
                't="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "ab",
        ),
        (RawCell('t="str"><f>""</f><v/>'), ""),
        (RawCell('t="e"><v>#N/A</v>'), "#N/A"),
        (RawCell('t="b"><v>0</v>'), "FALSE"),
        (RawCell("><f>A1</f>"), None),
        (RawCell('s="3">'), None),
    ],
)
def test_cells_are_read_as_text(cell, text):
    _, cells = read_sheet(make_workbook({"s": [[], [None] * 27 + [cell]]}), "s")
    assert cells == ([] if text is None else [(1, 27, text)])


def test_missing_cell_address_is_inferred_from_previous_cell():
    rows_xml = '<x:row><x:c><x:v>1</x:v></x:c></x:row><x:row r="3"><x:c r="C3"/><x:c><x:v>2</x:v></x:c></x:row>'
    sheet_xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{rows_xml}</x:sheetData></x:worksheet>'
    assert read_sheet(make_workbook({"a": [], "s": sheet_xml}), "s") == (
        ["a", "s"],
        [(0, 0, "1.0"), (2, 3, "2.0")],
    )


def test_large_sheet_is_read_without_truncation():
    rows = [
        [float(row_no * 10 + col_no) for col_no in range(10)]
        for row_no in range(10_000)
    ]
    _, cells = read_sheet(make_workbook({"s": rows}), "s")
    assert cells == [(*divmod(i, 10), f"{i}.0") for i in range(100_000)]


def test_corrupt_workbook_raises_or_reads_unchanged():
    # The workbook is corrupted on purpose, one byte at a time, with a random bit mask.
    content = make_workbook({"notes": [["x"]], "score": SHEETS[0]})
    rng = random.Random(0)
    expected = read_sheet(content, "score")
    for offset in range(len(content)):
        corrupted = bytearray(content)
        corrupted[offset] ^= rng.randrange(1, 256)
        try:
            assert read_sheet(bytes(corrupted), "score") == expected
        except UnreadableWorkbookError:
            pass


def test_sheet_name_skip_rows_and_stop_mark_are_configurable(spark, tmp_path):
    content = make_workbook(
        {"kpi": [[None, None, "_", "END", "x"], ["a", "b", 1, 2, 3]]}
    )
    cells = decode_workbooks(
        read_workbook_files(spark, write_files(tmp_path, {"a.xlsm": content})), "kpi"
    ).cells
    named_cells = Sheets(
        cells, "path", SheetLayout(skip_rows=1, stop_mark="END")
    ).named_cells()
    assert to_multiset(named_cells.select("header", "cell")) == to_multiset(
        [("bottler_cn", "a"), ("bottler_en", "b"), ("_", "1.0")]
    )
