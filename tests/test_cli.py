from __future__ import annotations

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.models.flags import FlagModel
from tallyhouse.plans.derive import FeatureTable
from tallyhouse.queries.derive import ORDER_FLAGS
from tallyhouse.queries.feeds import INVENTORY_PAYLOAD
from tallyhouse.queries.scheduled import COUPON_MODEL_PAYLOAD
from tallyhouse.queries.scheduled_sql import DAILY_SALES
from tallyhouse.sources.dataset import read_table
from tests.brute_force import apply_book_requests
from tests.support import assert_matches_sql, to_multiset, list_data_files, write_files


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        ["--warehouse", warehouse.root, "--prefix", warehouse.prefix, *map(str, args)]
    )


def test_load_then_query(run, warehouse, tmp_path, capsys):
    folder = write_files(tmp_path, {"a.csv": "day,n\n01,5\n01,6\n02,7"})
    assert run("load", "ods.t", folder, "--partition-by", "p=0") == 0
    statement = f"SELECT n FROM {warehouse.catalog_name('ods.t')} WHERE p = :day"
    assert (
        run(
            "--output",
            "out.t",
            "sql",
            statement,
            "--parameters",
            "day=01",
            "--tables",
            "ods.t",
        )
        == 0
    )
    assert to_multiset(warehouse.read("out.t")) == to_multiset([("5",), ("6",)])

    assert run("load", "ods.m", folder, "--keys", 0) == 1
    assert "refused: 1 keys are repeated" in capsys.readouterr().err
    assert run("files", folder) == 0
    assert "a.csv" in capsys.readouterr().out


def test_refresh(run, warehouse, tmp_path):
    feeds = {
        "shows": {"table": "ods.shows", "keys": [0], "on_duplicate": "latest"},
        "events": {"table": "ods.events"},
    }
    write_files(
        tmp_path,
        {"feeds.json": json.dumps(feeds), "stg/shows/load_1/a.csv": "k\nb\na\nb"},
    )
    assert run("refresh", tmp_path / "feeds.json", tmp_path / "stg") == 0
    assert to_multiset(warehouse.read("ods.shows")) == to_multiset(
        [("", 1, "a"), ("", 2, "b")]
    )


def test_derive(spark, tmp_path):
    spec = {"fields": ["'prt_path", "_n"], "assignments": [["is_zero", "n = 0"]]}
    write_files(
        tmp_path,
        {
            "spec.json": json.dumps(spec),
            "model.db/t/f": "p_date=1\x010.0\np_date=1\x01x\n",
        },
    )
    args = [
        "--warehouse",
        str(tmp_path),
        "derive",
        "model.t",
        "ml.t",
        str(tmp_path / "spec.json"),
    ]
    assert main([*args, "--strict"]) == 1
    assert main(args) == 0
    (output_file,) = list_data_files(tmp_path / "ml.db")
    assert {
        json.loads(line)["is_zero"] for line in output_file.read_text().splitlines()
    } == {True, None}


def test_derive_from_loaded_table(run, warehouse, tmp_path):
    spec = {"fields": ["'prt_path", "'_day", "n"], "assignments": [["twice", "2 * n"]]}
    write_files(
        tmp_path, {"spec.json": json.dumps(spec), "in/a.csv": 'day,amount\n01,"5"'}
    )
    assert (
        run("load", "ods.t", tmp_path / "in", "--partition-by", "p_date=0", "--quoted")
        == 0
    )
    assert run("derive", "ods.t", "ml.t", tmp_path / "spec.json") == 0
    (output_file,) = list_data_files(warehouse.folder("ml.t"))
    assert json.loads(output_file.read_text()) == {
        "prt_path": "p_date=01",
        "n": 5,
        "twice": 10,
    }


def test_describe(run, spark, warehouse, capsys):
    assert run("describe", "db.t") == 1
    warehouse.table("db.t").publish(spark.range(1))
    assert run("describe", "db.t") == 0
    assert "bigint" in capsys.readouterr().out


def test_jobs(run, warehouse, tmp_path):
    write_files(tmp_path, {"graph.csv": "node,p-a,success\nlink,p-a,p-b\n"})
    assert run("--output", "out.starts", "jobs", "starts", tmp_path / "graph.csv") == 0
    assert to_multiset(warehouse.read("out.starts")) == to_multiset([("p", "p-a")])


def test_scheduled_job_commands(run, warehouse, datasets, tmp_path):
    stock_csv = "snapshot_date,warehouse_id,barcode,stock\n2016-03-01,1,B,4\n2016-03-01,2,B,6\n2016-03-03,1,B,2"
    assert (
        run(
            "load",
            "model.inventory",
            write_files(tmp_path / "in", {"a.csv": stock_csv}),
        )
        == 0
    )
    assert run("summarize", INVENTORY_PAYLOAD, "out.stock") == 0
    assert to_multiset(
        warehouse.read("out.stock").select("barcode", "stock_max", "stock_trend")
    ) == to_multiset([("B", 10, -4.0)])

    data_dir = datasets["sample"]
    assert run("dashboard", "ods.orders", "out.sales") == 1
    orders_df = warehouse.table("ods.orders").publish(
        read_table(warehouse.spark, data_dir, "order_lines")
    )
    assert run("dashboard", "ods.orders", "out.sales") == 0
    assert_matches_sql(warehouse.read("out.sales"), DAILY_SALES, data_dir)

    FeatureTable(warehouse, "features.retail.orders", ORDER_FLAGS).refresh(orders_df)
    assert (
        run("train", COUPON_MODEL_PAYLOAD, "out.calibration", tmp_path / "model") == 0
    )
    assert (
        0.1
        < sum(bucket.n_rows for bucket in warehouse.read("out.calibration").collect())
        / orders_df.count()
        <= 0.2
    )
    assert FlagModel.load(warehouse.spark, str(tmp_path / "model")).key == "barcode"


def test_edit(run, warehouse, datasets):
    data_dir = datasets["awkward"]
    for name in ("authors", "books"):
        assert (
            run(
                "--output",
                f"records.{name}",
                "sql",
                f"FROM parquet.`{data_dir}/{name}.parquet`",
            )
            == 0
        )
    assert run("edit", f"{data_dir}/edit_requests.parquet") == 0
    assert to_multiset(warehouse.read("records.books")) == to_multiset(
        apply_book_requests(data_dir)[1]
    )


def test_query(run, warehouse, datasets):
    assert (
        run(
            "--output",
            "out.categories",
            "query",
            "list_categories",
            datasets["awkward"],
        )
        == 0
    )
    assert to_multiset(warehouse.read("out.categories")) == to_multiset(
        [("score",), ("Score",), ("score ",)]
    )
