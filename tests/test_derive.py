from __future__ import annotations

import json

import pytest

from tallyhouse.operators.derive import DeriveSpec, Field, UserFunction, derive_columns
from tallyhouse.plans.derive import (
    BadValues,
    FeatureTable,
    derive_table,
    load_and_derive,
)
from tallyhouse.plans.loads import PartitionLoad
from tallyhouse.plans.payloads import parse_payload
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, list_data_files, write_files

DOUBLING_SPEC = DeriveSpec.parse(["'prt_path", "'_day", "n"], [("twice", "n * 2")])


def test_field_prefixes_mark_string_and_scratch_fields():
    parsed = [Field.parse(spec) for spec in ("a", "'a", "_a_b", "'_a")]
    assert parsed == [
        Field("a"),
        Field("a", "string"),
        Field("a_b", scratch=True),
        Field("a", "string", True),
    ]


def test_assignments_can_reference_earlier_results_and_udfs(spark):
    tag_udf = UserFunction("tagged", lambda name, size: f"{name}:{size}", "string")
    assignments = [
        ("_old", "n"),
        ("n", "n + 1"),
        ("label", "tagged(name, n + old)"),
        ("size", "length(label)"),
    ]
    source_df = spark.createDataFrame(
        [("a", "1"), (None, "x")], "name string, n string"
    )
    derived_df = derive_columns(
        source_df, DeriveSpec.parse(["'_name", "n"], assignments, [tag_udf])
    )
    assert derived_df.columns == ["n", "label", "size"]
    assert to_multiset(derived_df) == to_multiset(
        [(2.0, "a:3.0", 5), (None, "None:None", 9)]
    )


def test_derive_table_writes_null_fields_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    files = {
        "model.db/a/f": "d=1\x011\x012\nd=2\x012\x013\n",
        "model.db/b/f": "d=2\x012\x01\n",
    }
    warehouse = Warehouse(spark, write_files(tmp_path, files))
    for source in ("model.a", "model.b", "model.b"):
        derive_table(warehouse, source, "ml.shop.t", DOUBLING_SPEC, ["d"])
    written = {
        path.parent.name: json.loads(path.read_text())
        for path in list_data_files(tmp_path / "ml.db/shop/t")
    }
    assert written == {
        "d=1": {"prt_path": "d=1", "n": 2, "twice": 4},
        "d=2": {"prt_path": "d=2", "n": None, "twice": None},
    }


def test_strict_mode_publishes_nothing_on_invalid_scratch_value(spark, tmp_path):
    files = {
        "model.db/bad/f": "d=1\x011\nd=2\x01N/A\n",
        "model.db/good/f": "d=1\x011\nd=2\x01\n",
    }
    warehouse = Warehouse(spark, write_files(tmp_path, files))
    spec = DeriveSpec.parse(["'prt_path", "_n"])
    with pytest.raises(BadValues) as exc_info:
        derive_table(warehouse, "model.bad", "ml.t", spec, ["d"], strict=True)
    assert to_multiset(exc_info.value.errors) == to_multiset([("d=2", "n", "N/A", 1)])
    assert not (tmp_path / "ml.db").exists()
    assert (
        derive_table(warehouse, "model.good", "ml.t", spec, ["d"], strict=True)
        .read()
        .count()
        == 2
    )


def test_features_are_refreshed_only_for_loaded_partitions(warehouse, tmp_path):
    load_spec = PartitionLoad("ods.t", {"d": 0})
    features = FeatureTable(warehouse, "ml.t", DOUBLING_SPEC, ["d"])
    load_and_derive(
        load_spec, write_files(tmp_path, {"load_1/a": "day,n\n1,1\n2,2"}), features
    )
    first_day_files = list_data_files(f"{features.folder}/d=1")
    load_and_derive(
        load_spec, write_files(tmp_path, {"load_2/a": "day,n\n2,5"}), features
    )
    assert to_multiset(features.read().select("d", "twice")) == to_multiset(
        [("1", 2.0), ("2", 10.0)]
    )
    assert first_day_files and first_day_files == list_data_files(
        f"{features.folder}/d=1"
    )


def test_parse_payload_rejects_invalid_payloads():
    def make_payload(**items):
        source = {
            kind: [{"data_item": name, "data_type": data_type}]
            for kind, (name, data_type) in items.items()
        }
        return json.dumps({"data_sources": {"t": source}})

    with pytest.raises(ValueError, match="unsupported type"):
        parse_payload(make_payload(column_items=("a", "blob")))
    with pytest.raises(ValueError, match="no columns"):
        parse_payload(
            make_payload(column_items=("a", "int"), target_items=("b", "int"))
        )


def test_integer_fields_are_written_as_integers(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_files(tmp_path, {"model.db/a/d=1/f": "d=1\x012\x013\n"})
    )
    spec = DeriveSpec.parse(
        ["'_prt_path", "#quantity", "#_packs"], [("units", "quantity * packs")]
    )
    derive_table(warehouse, "model.a", "ml.t", spec, ["d"])
    assert [path.read_text() for path in list_data_files(tmp_path / "ml.db")] == [
        '{"quantity":2,"units":6}\n'
    ]
