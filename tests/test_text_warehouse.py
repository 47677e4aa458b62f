"""Tests for text-format warehouse tables. The control characters in the test files are synthetic."""

from __future__ import annotations

import uuid

import pytest

from tallyhouse.operators.derive import DeriveSpec, unpack_numbers
from tallyhouse.plans.derive import FeatureTable
from tallyhouse.plans.loads import PartitionLoad
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.text_warehouse import TextRefresh
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    list_data_files,
    stopping_before_note,
    write_files,
)

SALES = PartitionLoad(
    "ods.sales",
    {"d": 0},
    columns=["day", "code", "n"],
    file_format="text",
    lenient=True,
)
ITEMS = MergeLoad(
    "ods.items",
    [0],
    "latest",
    columns=["code", "kind"],
    file_format="text",
    lenient=True,
)
SPEC = DeriveSpec.parse(["'day", "'_code", "#dw_id", "'kind", "~n"])
LONG_DAY = "x" * 300
FILES = {
    "ods.db/sales/d=1/part-0": "d=1\x011\x01A\x012\n",
    "ods.db/sales/d=2/part-0": "d=2\x012\x01A\x019\n",
    "ods.db/items/part-0": "\x017\x01A\x01toys\n",
    "in/sales/load_1/a": f"day,code,n\n1,A\x01,5\n2,B,2.0,surplus\x01\n3,A,1\r1\n{LONG_DAY},\0C,x",
    "in/sales/load_2/a": "day,code,n\n1,A,6",
    "in/sales/load_2/b": "other\n1,A,7",
    "in/items/load_1/a": "code,kind\nB,food\nB,bro\rken\nA,games",
}
EXPECTED_FEATURES = [
    ("1", 7, "games", 2.0, ["n"]),
    ("2", 8, "food", 2.0, []),
    (LONG_DAY, None, None, None, []),
]


@pytest.fixture
def features(spark, tmp_path) -> FeatureTable:
    return FeatureTable(
        Warehouse(spark, write_files(tmp_path, FILES), f"t{uuid.uuid4().hex}_"),
        "ml.t",
        SPEC,
        ["d"],
    )


def test_refresh_updates_text_tables_in_place_and_quarantines_unwritable_records(
    features, tmp_path
):
    load_report = TextRefresh(SALES, ITEMS).run(str(tmp_path / "in"), features)
    warehouse = features.warehouse
    assert to_multiset(
        load_report.filter("status = 'refused'").select("feed", "load_no")
    ) == to_multiset([("sales", 2)])
    assert to_multiset(unpack_numbers(features.read().drop("d"))) == to_multiset(
        EXPECTED_FEATURES
    )
    assert to_multiset(warehouse.read(SALES.table).select("day")) == to_multiset(
        [("1",), ("2",), (LONG_DAY,)]
    )
    assert to_multiset(warehouse.read(ITEMS.table).drop("prt_path")) == to_multiset(
        [(7, "A", "games"), (8, "B", "food")]
    )
    for load, lines in ((SALES, ["1,A\x01,5", "3,A,1\r1"]), (ITEMS, ["B,bro\rken"])):
        assert to_multiset(
            warehouse.read(load.set_aside_table).select("load_no", "line")
        ) == to_multiset((1, line) for line in lines)
    for unchanged_path in ("ods.db/sales/d=1/part-0", "ods.db/items/part-0"):
        assert (tmp_path / unchanged_path).read_text() == FILES[unchanged_path]
    assert [
        path.read_text() for path in list_data_files(tmp_path / "ods.db/sales/d=2")
    ] == ["d=2\x012\x01B\x012.0\n"]


@pytest.mark.parametrize(
    "note, n_items",
    [("items/v000001/_version.json", 1), ("_deliveries/load_1", 2)],
    ids=["merge", "ledger"],
)
def test_interrupted_refresh_leaves_table_readable_and_can_be_retried(
    features, tmp_path, note, n_items
):
    with stopping_before_note(note), pytest.raises(Stopped):
        TextRefresh(SALES, ITEMS).run(str(tmp_path / "in"), features)
    assert len(features.warehouse.read(ITEMS.table).collect()) == n_items
    TextRefresh(SALES, ITEMS).run(str(tmp_path / "in"), features)
    assert to_multiset(unpack_numbers(features.read().drop("d"))) == to_multiset(
        EXPECTED_FEATURES
    )
    assert features.warehouse.read(SALES.set_aside_table).count() == 2


def test_only_int32_literals_are_published_as_integers(spark, warehouse):
    expected_json = {
        "2": "2",
        " +02 ": "2",
        "-2147483648": "-2147483648",
        "2147483648": "2.147483648E9",
        "2.0": "2.0",
    }
    expected_json |= {
        "2.": "2.0",
        "1e2": "100.0",
        "1e300": "1.0E300",
        "1e999": "null",
        "\t2": "null",
        "NaN": "null",
    }
    features = FeatureTable(warehouse, "ml.t", DeriveSpec.parse(["~n"]), ["d"])
    rows = [(f"d={i}", text) for i, text in enumerate(expected_json)]
    features.refresh(spark.createDataFrame(rows, "prt_path string, n string"))
    actual = {
        path.parent.name: path.read_text() for path in list_data_files(features.folder)
    }
    assert actual == {path: '{"n":%s}\n' % expected_json[text] for path, text in rows}
    integers_df = unpack_numbers(features.read()).filter("size(integer_fields) > 0")
    assert to_multiset(integers_df.select("n")) == to_multiset(
        [(2.0,), (2.0,), (-2147483648.0,)]
    )


def test_assignments_evaluate_numbers_as_doubles(spark, warehouse):
    spec = DeriveSpec.parse(
        ["~kept", "~changed", "~_hidden"], [("changed", "changed * kept + hidden")]
    )
    features = FeatureTable(warehouse, "ml.t", spec, ["d"])
    features.refresh(
        spark.createDataFrame(
            [("d=1", "2", "3", "1")], ["prt_path", "kept", "changed", "hidden"]
        )
    )
    assert [path.read_text() for path in list_data_files(features.folder)] == [
        '{"kept":2,"changed":7.0}\n'
    ]


def test_invalid_load_configs_are_rejected():
    with pytest.raises(ValueError, match="leniently"):
        MergeLoad("ods.t", [0], file_format="text", lenient=True)
    with pytest.raises(ValueError, match="one key field"):
        TextRefresh(
            SALES, MergeLoad("ods.t", [1], columns=["code", "kind"], file_format="text")
        )
