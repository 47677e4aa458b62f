"""A small edge-case dataset. All data, including the malformed records, is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.dataset import ORDER_FIELDS
from tests.workbook_files import RawCell, make_score_sheet, make_workbook

# Falls in a daylight saving gap, so this local time does not exist in the test session's time zone.
BASE_TIMESTAMP = datetime(2016, 3, 13, 2, 30, 0, 999_999)


def make_order_line(**overrides: str | None) -> tuple:
    defaults = dict.fromkeys(ORDER_FIELDS) | {
        "pay_date": "2016-01-05",
        "user_id": "u",
        "order_id": "1",
        "barcode": "B1",
    }
    defaults |= {"quantity": "1", "price": "10"} | {
        name: "0" for name in ORDER_FIELDS if name.endswith("amount")
    }
    line = defaults | overrides
    return line.pop("prt_path", f"p_date={line['pay_date'] or ''}"), *line.values()


def _order_lines() -> list[tuple]:
    numeric_inputs = [" 1", "1.5E2", "+2 ", ".5", "5.", "-0"]
    numeric_inputs += [
        "N/A",
        "NaN",
        "Infinity",
        "1d",
        "\t1",
        " ",
        "",
        None,
        "１",
        "1,5",
    ]
    return [
        *(
            make_order_line(order_id=str(i), quantity=text, copon_discount_amount=text)
            for i, text in enumerate(numeric_inputs)
        ),
        make_order_line(),
        make_order_line(),
        make_order_line(price="1.005", warehouse_id="01"),
        make_order_line(price="1.005", quantity="-1", warehouse_id="1", barcode="B2"),
        make_order_line(
            pay_date="2015-12-31", barcode="4006381333931", system_discount_amount=None
        ),
        make_order_line(
            pay_date="2016-02-01", barcode="4006381333932", copon_discount_amount="5"
        ),
        make_order_line(pay_date="2016-02-30", barcode=" 400638133393", order_id=""),
        make_order_line(pay_date="2016-02-24", barcode="", order_id=None, show_id=""),
        make_order_line(pay_date="2016/01/05", barcode=None, order_id="é"),
        make_order_line(
            pay_date=" 01 ",
            barcode="B3",
            order_id="\U0001f600",
            coupon_id='"a",\\b NULL ',
        ),
        make_order_line(
            pay_date="a=b%20#?*", barcode="B9", order_id="～", coupon_id="line\rbreak"
        ),
        make_order_line(pay_date="garbled " * 40),
        make_order_line(
            show_id="9", preview_show_id="9", replay_show_id="09", price="1.005"
        ),
        make_order_line(show_id="9", user_id="", quantity="\t1"),
        make_order_line(replay_show_id="13", user_id=None, price=None),
        make_order_line(pay_date=None),
        make_order_line(pay_date=""),
        make_order_line(prt_path="2016-02-24"),
        make_order_line(prt_path=""),
    ]


def _staged_files() -> list[tuple]:
    dau = "id,day,,users"
    stock = "snapshot_date,warehouse_id,barcode,stock"
    product = "barcode,product_name,brand,category"
    event = "event_id,event_name,starts_on,ends_on,"
    show = "show_id,show_name,begin_time,end_time"
    order = ",".join(ORDER_FIELDS)
    files = [
        (
            "dau",
            1,
            "a/_first.csv",
            f"{dau}\r\n1,2016-09-01,a,10\r\n\r\n2,2016-09-02,b,20,surplus\r\n \r\n3\r\n",
        ),
        (
            "dau",
            1,
            "a/.b/c:d.csv",
            f"{dau}\n{dau}\n4,01,x\ry,1\n5,1,,\n5,1,,\n8,日 %41+,,",
        ),
        ("dau", 2, "a/2.csv", f"{dau}\n6,2016-09-02,c,25\n7,,d,30"),
        ("dau", 10, "a/10.csv", f"{dau}\n9,2016-09-02,late,1\n"),
        ("dau", 11, "a/11.csv", f"{dau}\n9,2016-09-01,refused,1\n"),
        ("dau", 11, "a/11 empty.csv", ""),
        ("events", 1, "e/1.csv", ""),
        (
            "events",
            2,
            "e/2.csv",
            f"{event}\n1,New Year,2016-01-01,2016-01-02,x\n1,New Year,2016-01-01,2016-01-02,x\n",
        ),
        ("events", 3, "e/3.csv", '\n2,"Sale, big",2016-02-01\n\n'),
        ("events", 3, "e/3 empty.csv", ""),
        ("events", 4, "e/4.csv", f"{event}\n3\n"),
        ("events", 4, "e/4/deep/er.csv", f"{event.upper()}\n4\n"),
        (
            "inventory",
            1,
            "i/1.csv",
            f"{stock}\n2016-03-01,01,B1,5\n2016-03-01,1,B1,+6\n2016-02-30,,B1,12.0\n,1,,\n",
        ),
        (
            "inventory",
            1,
            "i/1b.csv",
            f"{stock}\n2016-02-28,01,B1,2147483648\n2016-3-1,a/b,B2, 1\n2016-03-03,1,B1,1\n",
        ),
        (
            "inventory",
            2,
            "i/2.csv",
            f"{stock}\n2016-03-01,01,B1,-7\n2016-01-01,1,B1,8\n0000-01-01,1,,9\n",
        ),
        ("inventory", 2, "i/2b.csv", f"{stock}\n2016-03-01,01,B3,1\n"),
        (
            "inventory",
            2,
            "i/2c.csv",
            f"{stock}\n{'garbled ' * 40},__HIVE_DEFAULT_PARTITION__,B3,1\n",
        ),
        ("inventory", 3, "i/3.csv", f"{stock} \n2016-03-01,01,B4,1\n"),
        (
            "orders",
            1,
            "o/1.csv",
            f"{order}\n2016-02-24,u,9,B1,2,3.5,1,,,,,,0.00,1,0,0\n,u,9,B1,x,,1\n",
        ),
        ("orders", 2, "o/2.csv", f"{order}\n2016/01/05,u,9,,1e1,1,1,,,,,,,0\n"),
        ("orders", 3, "o/3.csv", order),
        (
            "product_category",
            1,
            "p/a b.csv",
            f"{product}\nB1,,,\nB7,from space,x,y\n10,ten\n9,nine\n,no barcode\n",
        ),
        (
            "product_category",
            1,
            "p/a!b.csv",
            f"{product}\nB7,first,x,y\nB7,from bang,x,y\nB3,c,,toys\n",
        ),
        (
            "product_category",
            2,
            "p/2.csv",
            f"{product}\n0,zero\n9,nine again\nB4,d,,\n",
        ),
        ("product_category", 3, "p/3.csv", f"{product}\nB8,only when streamed\n"),
        ("product_category", 3, "p/3b.csv", "barcode,category\nB8,never\n"),
        (
            "shows",
            1,
            "s/1.csv",
            f'{show}\n9,"a, ""b""",1,2\n10,c"d,"",\n,"open,1,2\n11,"x"y,1,2\n"12",,,,"extra\n',
        ),
        ("shows", 2, "s/2.csv", f"{show}\n9,again\n9,again\n13,one\n13,two\n"),
        ("shows", 3, "s/3.csv", f"{show}\n13,three\n9,last\n1,new\n,blank\n"),
        ("other", 1, "top.csv", "x\n1,2\n"),
        ("dau", 2, "a/2 late.csv", dau),
    ]
    return [
        (path, feed, load_id, BASE_TIMESTAMP + timedelta(days=i), body)
        for i, (feed, load_id, path, body) in enumerate(files)
    ]


SHEETS = [
    make_score_sheet(
        [
            "Total_Dec15",
            "Total_Jan16",
            "Total_Mar16",
            "Price_Mar16",
            "_",
            "Total_Apr16",
            "_",
        ],
        ["甲", "SH_Total", 70, 75, 80, 60, 1, 2],
        ["乙", "SH_Retail", None, 50, 55, 40],
        ["丙", "QQ_Total", 10, 12.005],
    ),
    make_score_sheet(
        ["Total_DEC99", "Total_jan00", "Total_Jan00", None, "Total", "A_B_Jan16"]
        + ["_Jan36", "X_Jan37", "", "Total_Jan00"],
        [None, "SH_Modern_Trade", " 1.5 ", 2, 3, 4, 5, 6, 7, 8, 9, "n/a"],
        ["no label", None, 1, "", "x"],
        ["", "", 1],
        [None, "LONE", "1e2", "NaN", None, None, None, None, None, None, None, 0],
        [None, "_", -0.001],
        [None, "SH_Total", 1, 2],
        [None, "SH_Total", 1, 2],
        [],
        [None, 'Q"Q\\_null', 5],
    ),
    [[], [], [], ["no header", "SH_Total", 1]],
]


def _workbooks() -> list[tuple]:
    edge_case_sheet = make_score_sheet(
        [
            "Total_Jan16",
            "Total_Feb16",
            "Total_Mar16",
            "Total_Apr16",
            "Total_May16",
            2016,
        ],
        [
            None,
            RawCell('t="inlineStr"><is><r><t>SH_</t></r><r><t>Total</t></r></is>'),
            RawCell("><f>1+1</f><v>2</v>"),
        ],
        [
            None,
            "SH_Total",
            RawCell('t="e"><v>#N/A</v>'),
            RawCell('t="b"><v>1</v>'),
            RawCell('t="str"><v>4.5</v>'),
            1e22,
            1e-7,
        ],
        [None, "W" * 600 + "_Total", 1],
        [None, "SH_" + "w" * 10_000, None, 3],
    )
    valid_workbook = make_workbook({"notes": [["x"]], "score": SHEETS[0]})
    files = {
        "n/b.xlsx": valid_workbook,
        "n/a copy.xlsm": valid_workbook,
        "s/_c.xlsx": make_workbook({"score": SHEETS[1]}),
        "s/d.xlsx": make_workbook({"score": SHEETS[2]}),
        "e.xlsx": make_workbook({"score": edge_case_sheet}),
        "wrong case.xlsx": make_workbook({"Score": SHEETS[0]}),
        "cut short.xlsx": valid_workbook[:300],
        "bad sheet.xlsx": make_workbook({"score": SHEETS[0], "other": "<worksheet>"}),
        "empty.xlsx": b"",
    }
    return [
        (path, BASE_TIMESTAMP + timedelta(hours=i % 3), content)
        for i, (path, content) in enumerate(files.items())
    ]


def _kpi_scores() -> list[tuple]:
    scores = [
        (1, "SH", "Total", "Total", "2014-12-01", "1"),
        (1, "SH", "Total", "Total", "2015-11-01", "0"),
        (1, "SH", "Total", "Total", "2015-12-01", "70"),
        (1, "SH", "Total", "Total", "2015-12-01", "9"),
        (1, "SH", "Total", "Total", "2016-01-01", "75.5"),
        (1, "SH", "Total", "Total", "2016-01-01", "75.5"),
        (1, "SH", "Total", "Total", "2016-02-01", None),
        (1, "SH", "Total", "Total", "2016-03-31", "-80"),
        (2, "SH", "Total", "Total", "2016-01-15", "75.5"),
        (3, "SH", "Total", "Total", "2016-01-01", "9999999.99"),
        (3, "SH", "Total", "Total", "2016-02-01", "-9999999.99"),
        (1, "SH", None, "Total", "2015-12-01", "2"),
        (1, "SH", None, "Total", "2016-01-01", "3"),
        (1, "SH", "null", "Total", "2016-01-01", "1"),
        (1, "SH", 'a"\\\t', "Total", "2016-01-01", "4"),
        (1, "SH", "a#", "Total", "2016-01-01", "5"),
        (1, "SH", "a#", "Price", "2016-01-01", "1"),
        (1, "SH", "\U0001f600]", "Price", "2016-01-01", "6"),
        (1, "SH", "～", "Price", "2016-01-01", "7"),
        (1, "SH", "total", "陈列", "2016-01-01", "8"),
        (1, "W" * 600, "Total", "Total", "2016-01-01", "1"),
        (1, "BJ", "Total", "k" * 9_990, "2016-01-01", "1"),
        (1, "BJ", "c" * 9_990, "Total", "2016-01-01", "1"),
        *(
            (1, bottler, "Total", "Total", "2016-01-01", "5")
            for bottler in ("sh", "SH ", "QQ", "")
        ),
        *[(4, "HOT", "Total", "Total", "2016-01-01", "1")] * 800,
    ]
    return [
        (
            sheet_id,
            BASE_TIMESTAMP - timedelta(days=sheet_id // 2),
            *series_key,
            date.fromisoformat(month),
            score and Decimal(score),
        )
        for sheet_id, *series_key, month, score in scores
    ]


def _report_store() -> list[tuple]:
    selector_template = '[["date","2016-01"],["bottler_group",%s],["bottler",%s]]'
    current_selector = selector_template % ('"North"', '"SH"')
    entries = [
        (
            current_selector,
            '{"items":[{"score":1,"score":2,"text":"3","flag":true,"none":null},4,{"big":1e2}]}',
        ),
        (
            current_selector + " ",
            '{"a":{"items":[{"x":1}]},"a":{"b\\u00e9":{"items":{"items":[{"x":-0.5}]}}}}',
        ),
        (
            current_selector.replace(",", ", "),
            '{"a":[{"items":[{"x":1}]}],"b":"{\\"items\\":[{\\"x\\":1}]}"}',
        ),
        (current_selector[:-1], '{"items":[{"x":NaN}]}'),
        (current_selector + "]", "{'items':[{'x':1}]}"),
        (current_selector.replace('"', "'"), '[{"items":[{"x":1}]}]'),
        (current_selector.replace("bottler_group", "team"), None),
        (selector_template % ('"BIG"', '"SH"'), ""),
        (selector_template % ("null", '"S\\u0048"'), "{}"),
        (
            selector_template % ('"null"', "null"),
            '{"":' * 900 + '{"items":[{"deep":1}]}' + "}" * 900,
        ),
        (selector_template % ("null", '"QQ"'), '{"items":[{"x":1}]} trailing '),
        (selector_template % ("1", '"SH"'), "试" * 10_000),
        ('[["date","2016-01"],["bottler","SH"]]', "it's"),
    ]
    keys = [
        ("score", "overall"),
        ("score", "kpi"),
        ("score", "channel"),
        ("Score", "overall"),
        ("score ", "overall"),
    ]
    rows_without_current = [("score", "without current", *row) for row in entries[1:]]
    return [(*key, *row) for key in keys for row in entries] + rows_without_current


def _graph_lines() -> list[tuple]:
    edges = "a-x-1>a-x-2 a-x-2>a-x-3 a-x-1>a-x-3 a-x-3>b-y-1 b-y-1>b-y-2 shop-e-d-v2>shop-m-c loose>shop-m-c self>self"
    edges += " self>after c1>c2 c2>c3 c3>c1 c3>bridge bridge>d1 d1>d2 d2>d1 before>c2 f2>t f1>t a-x-1>a-x-2"
    lines = [f"link,{edge.replace('>', ',')}" for edge in edges.split()]
    lines += [
        f"node,{job},failure,idle" for job in ("a-x-1", "f1", "f2", "c2", "alone")
    ]
    lines += [
        "node,a-x-1,success",
        "node,shop-e-d-v2,Failure",
        "node,shop-e-",
        "node,shop-",
        "node,é-x-y",
        "node,-x",
    ]
    lines += ["link,shop-q", "link,shop-q,", "link,,x", "link,p-1,q,extra"]
    lines += ["node,", " node,z", "NODE,z", "node", "", None]
    return list(enumerate(lines))


def _edit_requests() -> list[tuple]:
    requests = [
        ("author", "create", None, None, "Ann"),
        ("author", "create", None, None, "ann"),
        ("author", "create", 1, None, "ann"),
        ("author", "create", None, None, ""),
        ("author", "create", None, None, None),
        ("author", "update", 1, None, "Ann"),
        ("author", "update", 1, None, "Bo"),
        ("author", "delete", 2, 10, None),
        ("author", "update", 1, None, "Bo"),
        ("author", "update", 3, None, "Ann"),
        ("author", "update", 2, None, ""),
        ("author", "delete", 2, None, None),
        ("author", "delete", 99, None, None),
        ("author", "delete", None, None, None),
        ("author", "merge", 1, None, "x"),
        ("book", "create", 1, None, "New"),
        ("book", "create", 99, None, ""),
        ("book", "create", None, None, "Ownerless"),
        ("book", "update", None, 10, "Second"),
        ("book", "update", None, 10, "Third"),
        ("book", "update", None, 10, ""),
        ("book", "update", None, 11, "Too late"),
        ("book", "update", None, 77, "Unknown"),
        ("book", "update", None, None, None),
        ("book", "delete", 1, 11, None),
        ("book", "delete", None, None, None),
    ]
    rows = [
        (i * 7, BASE_TIMESTAMP - timedelta(minutes=i), *request)
        for i, request in enumerate(requests)
    ]
    return rows + rows[::3]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "order_lines": _order_lines(),
        "staged_files": _staged_files(),
        "product_dim": [
            (9, "", "B1", "a", "x", "toys"),
            (9, None, "B1", "a", "x", "toys"),
            (9, "", "B1", None, "x", None),
            (10, "", "B1", "a", "x", "Food"),
            (2, "", "B2", "b", "", "Total"),
            (3, "", "B3", "c", None, "toys"),
            (4, "", "B4", "d", "", None),
            (5, "", None, "none", None, "misc"),
            (6, "", "", "empty", None, "misc"),
        ],
        "workbooks": _workbooks(),
        "sheet_cells": [
            (sheet_id, row_no, col_no, None if value is None else str(value))
            for sheet_id, rows in enumerate(SHEETS)
            for row_no, row in enumerate(rows)
            for col_no, value in enumerate(row)
        ],
        "kpi_scores": _kpi_scores(),
        "bottler_groups": [
            (1, "BIG", ["SH", "BJ", "SH", None]),
            (7, "North", ["SH", "XX"]),
            (8, "A", []),
            (9, "B", None),
        ],
        "report_store": _report_store(),
        "graph_lines": _graph_lines(),
        "authors": [
            (1, "Ann"),
            (2, "Bo"),
            (3, "Cy"),
            *((i, f"{'Zz'[i % 2]}{i}") for i in range(100, 230)),
        ],
        "books": [
            (10, 1, None, "T"),
            (11, 1, 5, "T"),
            (12, 1, 5, "U"),
            (13, 1, -1, "V"),
            (14, 2, 0, "W"),
            (15, 99, 0, "X"),
        ],
        "edit_requests": _edit_requests(),
    }
