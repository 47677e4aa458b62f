from __future__ import annotations

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tallyhouse.queries import dimensions, loads, staging
from tallyhouse.session import run_concurrently
from tallyhouse.sources import staged
from tallyhouse.sources.landing import read_file_headers, land_files, list_files
from tests.support import to_multiset, get_final_plan, write_dataset, write_files


def test_record_order_is_preserved_across_file_splits(spark, tmp_path, as_if_large):
    lines = ["k,v" if i % 50 == 7 else f"{i},é" for i in range(2000)]
    delivery = staged.validate_delivery(
        spark, write_files(tmp_path, {"big.csv": "\r\n".join(["k,v", *lines])})
    )
    records = delivery.records.orderBy("position").collect()
    assert (delivery.header, delivery.n_files, delivery.count_records()) == (
        "k,v",
        1,
        2000,
    )
    assert [record.line for record in records] == lines
    assert len({record.position.split for record in records}) > 5


def test_validated_delivery_is_read_with_one_scan_and_no_shuffle(spark, tmp_path):
    files = {
        "a.csv": "k\n1\n",
        "b/c.csv.gz": gzip.compress(b"k\n2"),
        "_SUCCESS": "",
        "d.csv": "k\r\nk\n3",
    }
    records = staged.validate_delivery(spark, write_files(tmp_path, files)).records
    expected = [("a.csv", "1"), ("b/c.csv.gz", "2"), ("d.csv", "k"), ("d.csv", "3")]
    assert to_multiset(records.select("path", "line")) == to_multiset(expected)
    assert (
        "Exchange" not in get_final_plan(records)
        and get_final_plan(records).count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "other", ["K,v\n1", "k,v \n1", "v,k", "\nk,v\n", "", "\ufeffk,v\n1", "k,v\r"]
)
def test_any_header_mismatch_fails_validation(spark, tmp_path, other):
    delivery = staged.validate_delivery(
        spark, write_files(tmp_path, {"a.csv": "k,v\n1,2\n", "b/b.csv": other})
    )
    assert "headers differ" in delivery.problem
    assert delivery.n_files == 2


def test_empty_or_missing_delivery_fails_validation(spark, tmp_path):
    assert (
        staged.validate_delivery(spark, str(tmp_path)).problem == "there are no files"
    )
    assert (
        staged.validate_delivery(spark, str(tmp_path / "absent")).problem
        == "there are no files"
    )


def test_lines_with_malformed_quotes_are_returned_separately(spark, tmp_path):
    records = staged.read_records(
        spark, write_files(tmp_path, {"a.csv": 'a,b\n"1,5",x\n"open,y\n'})
    )
    valid_df, malformed_df = staged.split_quoted_records(records, ["a", "b"])
    assert to_multiset(valid_df) == to_multiset([("1,5", "x")])
    assert to_multiset(malformed_df.select("line")) == to_multiset([('"open,y',)])


def test_large_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    files = {
        f"{a}/{b}/{c}.csv": "x" * c
        for a in range(3)
        for b in range(4)
        for c in range(3)
    }
    listing_df = list_files(
        spark, write_files(tmp_path, files | {"_hidden/a.csv": "x"}), entries_per_task=2
    )
    assert to_multiset(listing_df.select("path", "size_bytes")) == to_multiset(
        (path, len(body)) for path, body in files.items()
    )


def test_land_files_never_writes_outside_staging_directory(spark, tmp_path):
    schema = "path string, landed_at timestamp_ntz, content string"
    land_files(
        spark.createDataFrame([("../up.csv", datetime(2016, 1, 1), "x")], schema),
        str(tmp_path / "in"),
    )
    absolute_path_df = spark.createDataFrame(
        [(str(tmp_path / "out.csv"), datetime(2016, 1, 1), "x")], schema
    )
    with pytest.raises(PythonException, match="outside the staging folder"):
        land_files(absolute_path_df, str(tmp_path / "in"))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_header_parsing_is_consistent_with_loads(spark, tmp_path):
    long_header = "é" * 20_000
    files = {
        "a": "k\r\n1",
        "b.gz": gzip.compress(b"k\n2"),
        "c": "\ufeffk",
        "d": "",
        "e": "\nk",
        "f": f"{long_header}\n1",
    }
    expected = {
        "a": "k",
        "b.gz": "k",
        "c": "\ufeffk",
        "d": "",
        "e": "",
        "f": long_header,
    }
    assert (
        dict(
            read_file_headers(spark, write_files(tmp_path, files))
            .drop("ends_in_cr")
            .collect()
        )
        == expected
    )


def test_carriage_return_is_stripped_only_before_line_feed(spark, tmp_path):
    files = {
        "a": "k\r\n1\r\n2\n3\r",
        "b": "k\n4\r\r\n",
        "c.gz": gzip.compress(b"k\n\r"),
    }
    records = staged.validate_delivery(
        spark, write_files(tmp_path, files)
    ).records.orderBy("path", "position")
    assert [record.line for record in records.collect()] == [
        "1",
        "2",
        "3\r",
        "4\r",
        "\r",
    ]


def test_partially_copied_file_fails_validation(spark, tmp_path):
    delivery = staged.validate_delivery(
        spark, write_files(tmp_path, {"a.csv": "k\n1", "b.csv._COPYING_": "k\n2"})
    )
    assert "still being copied" in delivery.problem


def test_validation_previews_and_loads_are_consistent_on_edge_case_files(
    spark, tmp_path
):
    files = [
        (f"{feed}/{name}", feed, load_no, datetime(2016, 3, 1), body)
        for feed in ("orders", "product_category")
        for name, load_no, body in [
            ("a.csv.gz", 1, "k\nzipped"),
            ("b.csv._COPYING_", 1, "k\nn\0l\nlast\r"),
            ("c.csv", 2, "k\nrefused"),
            ("d.csv", 2, "\ufeffk\nrefused"),
        ]
    ]
    data_dir = write_dataset(tmp_path, staged_files=files)
    expected_keys = [("zipped",), ("n\0l",), ("last\r",)]
    cases = [
        (staging.check_staged_headers, "load_ok", [(True,), (False,), (False,)] * 2),
        (loads.partition_load_preview, "substring(prt_path, 8)", expected_keys),
        (loads.load_partitioned_orders, "pay_date", expected_keys),
        (dimensions.merge_change_preview, "barcode", expected_keys),
        (loads.load_merged_products, "barcode", expected_keys),
    ]
    actual = run_concurrently(
        spark,
        lambda case: to_multiset(case[0](spark, data_dir).selectExpr(case[1])),
        cases,
    )
    assert actual == [to_multiset(expected) for *_, expected in cases]
