from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from tallyhouse.plans.deliveries import load_deliveries, load_folder
from tallyhouse.plans.loads import FullLoad, LoadRefused, PartitionLoad
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.refresh import AUDIT_TABLE, refresh_warehouse
from tallyhouse.queries import loads
from tallyhouse.queries.feeds import FEEDS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    stopping_before_note,
    write_dataset,
    write_files,
)


def test_a_partition_load_touches_only_the_partitions_that_arrive(warehouse, tmp_path):
    spec = PartitionLoad("ods.dau", {"p_date": 1})
    load_folder(
        warehouse,
        spec,
        write_files(
            tmp_path / "1", {"a.csv": "id,day,,users\n1,09-01,a,10\n2,09-02,b,20\n"}
        ),
    )
    first_day = list_data_files(warehouse.folder("ods.dau") + "/p_date_key=09-01")
    second = write_files(
        tmp_path / "2", {"a.csv": "id,day,,users\n3,09-02,c,25\n4,09-03,d,30\n"}
    )
    load_folder(warehouse, spec, second)
    load_folder(warehouse, spec, second)

    table = warehouse.read("ods.dau")
    assert table.columns == [
        "prt_path",
        "id",
        "day",
        "X_3",
        "users",
        "p_date",
        "p_date_key",
    ]
    expected = [("p_date=09-01", "1"), ("p_date=09-02", "3"), ("p_date=09-03", "4")]
    assert to_multiset(table.select("prt_path", "id")) == to_multiset(expected)
    assert first_day and first_day == list_data_files(
        warehouse.folder("ods.dau") + "/p_date_key=09-01"
    )


def test_values_that_cannot_name_a_folder_still_get_their_own_partition(
    warehouse, tmp_path
):
    days = [
        "x" * 300,
        "x" * 301,
        "/" * 100,
        "é" * 125,
        "__HIVE_DEFAULT_PARTITION__",
        "y" * 249,
        "a\0b",
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(["day", *days])})
    load_folder(warehouse, PartitionLoad("ods.t", {"p": 0}), folder)
    partitions = dict(warehouse.read("ods.t").select("day", "p_key").collect())
    assert sorted(partitions) == sorted(days)
    assert len(set(partitions.values()) - {None}) == len(days)
    assert partitions["y" * 249] == "y" * 249
    assert to_multiset(
        PartitionLoad("ods.t", {"p": 0}).read(warehouse).select("p")
    ) == to_multiset((day,) for day in days)
    assert to_multiset(
        warehouse.spark.sql(f"SELECT p FROM {warehouse.catalog_name('ods.t')}")
    ) == to_multiset((day,) for day in days)


@pytest.mark.parametrize(
    "spec",
    [FullLoad("ods.t"), PartitionLoad("ods.t", {"p": 1}), MergeLoad("ods.t", [0, 1])],
)
def test_header_names_are_taken_literally(warehouse, tmp_path, spec):
    names = ["a.b", "c `d`", "path", "line", "position", "条码", "x:y"]
    load_folder(
        warehouse,
        spec,
        write_files(tmp_path / "1", {"a.csv": ",".join(names) + "\n1,2,old"}),
    )
    load_folder(
        warehouse,
        spec,
        write_files(tmp_path / "2", {"a.csv": "renamed\n1,2,3,4,5,6,7"}),
    )
    (row,) = warehouse.read("ods.t").collect()
    assert [row[name] for name in names] == list("1234567")


@pytest.mark.parametrize(
    "files, reason",
    [
        ({}, "no files"),
        ({"a": "k,v\n1", "b": "v,k\n2"}, "headers differ"),
        ({"a": "k,K\n1"}, "repeats a column name"),
    ],
)
def test_a_refused_load_creates_nothing(warehouse, tmp_path, files, reason):
    with pytest.raises(LoadRefused, match=reason):
        load_folder(warehouse, FullLoad("ods.t"), write_files(tmp_path, files))
    assert not warehouse.has_table("ods.t")
    assert not list_data_files(warehouse.root)


def test_a_merge_keeps_ids_and_numbers_new_keys_after_the_numeric_maximum(
    spark, warehouse, tmp_path
):
    stored = [("", 8, "B0", "tools"), ("", 9, "B1", "toys"), ("", 10, "B2", "food")]
    warehouse.table("ods.p").publish(
        spark.createDataFrame(stored, "prt_path string, dw_id long, k string, v string")
    )
    folder = write_files(
        tmp_path, {"a.csv": "k,v\nB4,games\nB0,\nB2,snacks\nB3,books\n"}
    )
    expected = [
        (8, "B0", None),
        (9, "B1", "toys"),
        (10, "B2", "snacks"),
        (11, "B3", "books"),
        (12, "B4", "games"),
    ]
    for _ in range(2):
        load_folder(warehouse, MergeLoad("ods.p", [0]), folder)
        assert to_multiset(warehouse.read("ods.p").drop("prt_path")) == to_multiset(
            expected
        )


def test_repeated_keys_are_refused_and_listed(warehouse, tmp_path):
    spec = MergeLoad("ods.t", [0])
    write_files(
        tmp_path,
        {"load_1/a": "k\n1", "load_2/a": "k\n2\n2\n,\n,\n,\n3", "load_3/a": "k\n4"},
    )
    outcomes = load_deliveries(warehouse, spec, str(tmp_path))
    assert [outcome.status for outcome in outcomes] == ["loaded", "refused", "loaded"]
    assert to_multiset(warehouse.read(spec.repeated_keys_table)) == to_multiset(
        [(2, ["2"], 2), (2, [None], 3)]
    )
    assert to_multiset(warehouse.read("ods.t")) == to_multiset(
        [("", 1, "1"), ("", 2, "4")]
    )


def test_the_last_record_wins_across_splits(warehouse, tmp_path, as_if_large):
    body = "k,v\n" + "".join(
        f"{'hot' if number % 3 else number},{number}\n" for number in range(1500)
    )
    load_folder(
        warehouse,
        MergeLoad("ods.t", [0], "latest"),
        write_files(tmp_path, {"a.csv": body}),
    )
    latest = sorted(dict(line.split(",") for line in body.split()[1:]).items())
    assert to_multiset(warehouse.read("ods.t")) == to_multiset(
        ("", number, *row) for number, row in enumerate(latest, 1)
    )


@pytest.mark.parametrize(
    "note",
    ["v000002/_version.json", "shows/_deliveries/load_2", "dau/_deliveries/load_1"],
)
def test_a_refresh_stopped_at_any_point_is_completed_by_a_restart(
    warehouse, tmp_path, note
):
    feeds = {
        "shows": MergeLoad("ods.shows", [0], "keep"),
        "dau": PartitionLoad("ods.dau", {"p": 0}),
    }
    files = {"shows/load_1/a": "k\n1", "shows/load_2/a": "k\n1\n1\n2"}
    files |= {"dau/load_1/a": "d\n1\n2", "dau/load_2/a": "d\n2\n2"}
    staging = write_files(tmp_path, files)
    with stopping_before_note(note), pytest.raises(Stopped):
        refresh_warehouse(warehouse, feeds, staging)
    assert not warehouse.has_table(AUDIT_TABLE)

    restarted = replace(warehouse, prefix=f"restarted_{warehouse.prefix}")
    account = refresh_warehouse(restarted, feeds, staging).select(
        "feed", "load_no", "table_rows"
    )
    assert to_multiset(account) == to_multiset(
        [("shows", 1, 1), ("shows", 2, 3), ("dau", 1, 2), ("dau", 2, 3)]
    )
    assert to_multiset(restarted.read("ods.shows")) == to_multiset(
        [("", 1, "1"), ("", 1, "1"), ("", 2, "2")]
    )
    assert to_multiset(restarted.read("ods.dau").select("p")) == to_multiset(
        [("1",), ("2",), ("2",)]
    )


def test_quoting_can_be_switched_on_and_the_table_name_finds_the_staging_folder(
    spark, tmp_path
):
    files = {
        "stg.db/shows/a.csv": '"id","a,b"\n1,"x, ""y"""\n',
        "bad/a.csv": 'id,name\n1,"open\n',
    }
    warehouse = Warehouse(spark, write_files(tmp_path, files), "quoting_")
    spec = FullLoad("ods.shows", quoted=True)
    load_folder(warehouse, spec)
    with pytest.raises(LoadRefused, match="badly quoted"):
        load_folder(warehouse, spec, str(tmp_path / "bad"))
    assert warehouse.read("ods.shows").first().asDict() == {
        "prt_path": "",
        "id": "1",
        "a,b": 'x, "y"',
    }


def test_partitions_added_to_an_existing_table_keep_their_exact_values(
    warehouse, tmp_path
):
    days = ["it's", "a\\b", " 01 ", ":name", "${x}", "a/b=%41", "NULL", "日", None]
    write_files(
        tmp_path,
        {
            "load_1/a": "day\nfirst",
            "load_2/a": "day\n" + "".join(f"{day or ''},\n" for day in days),
        },
    )
    load_deliveries(warehouse, PartitionLoad("ods.t", {"p": 0}), str(tmp_path))
    assert to_multiset(warehouse.read("ods.t").select("day", "p")) == to_multiset(
        (day, day) for day in ["first", *days]
    )


@pytest.mark.parametrize("policy", ["error", "latest"])
def test_waiting_deliveries_are_merged_in_one_write_as_if_in_turn(
    warehouse, tmp_path, policy
):
    chance = random.Random(3)
    keys = ["", *map(str, range(14))]
    bodies = [
        ["k,v", *(f"{key},{chance.random():.2f}" for key in chance.sample(keys, 6))]
        for _ in range(5)
    ]
    bodies[0] += ["20,repeated", "20,again"]
    files = [
        {f"load_{load_no}/a.csv": "\n".join(body)}
        for load_no, body in enumerate(bodies, 8)
    ]
    files[2]["load_10/b.csv"] = "another,header"
    in_turn = MergeLoad("ods.in_turn", [0], policy)
    at_once = MergeLoad("ods.at_once", [0], policy)
    for delivery in files:
        expected = load_deliveries(
            warehouse, in_turn, write_files(tmp_path, delivery), count_rows=True
        )

    with stopping_before_note("at_once/_deliveries/load_9"), pytest.raises(Stopped):
        load_deliveries(warehouse, at_once, str(tmp_path), count_rows=True)
    outcomes = load_deliveries(warehouse, at_once, str(tmp_path), count_rows=True)
    assert [replace(found, reason=None) for found in outcomes] == [
        replace(found, reason=None) for found in expected
    ]
    assert to_multiset(warehouse.read("ods.at_once")) == to_multiset(
        warehouse.read("ods.in_turn")
    )
    assert len(list(warehouse.table("ods.at_once").versions())) == 1


def test_a_merge_that_stops_twice_never_lets_an_older_delivery_win(warehouse, tmp_path):
    spec = MergeLoad("ods.t", [0], "latest")
    for load_no, value in enumerate(["older", "newer"], 1):
        with stopping_before_note("_deliveries/load_1"), pytest.raises(Stopped):
            load_deliveries(
                warehouse,
                spec,
                write_files(tmp_path, {f"load_{load_no}/a.csv": f"k,v\na,{value}"}),
            )
    assert [
        outcome.status for outcome in load_deliveries(warehouse, spec, str(tmp_path))
    ] == ["loaded", "loaded"]
    assert to_multiset(warehouse.read("ods.t")) == to_multiset([("", 1, "a", "newer")])


def test_random_files_load_as_their_sql_says(spark, tmp_path):
    # The records are made-up noise: separators, quotes, spaces and control characters in any order.
    chance, files = random.Random(0), []
    pieces = [
        ",",
        ",",
        ",",
        "a",
        "b",
        "A",
        " ",
        '"',
        "é",
        "\U0001f600",
        "\t",
        "\\",
        "/",
        "=",
        "%",
        "\rx",
    ]
    for feed, load_no, name in product(
        ["dau", "inventory", "shows", "product_category"], [1, 2, 10], "ab"
    ):
        header = ",".join(FEEDS[feed].columns)
        lines = [
            header,
            *("".join(chance.choices(pieces, k=chance.randrange(6))) for _ in range(8)),
            header,
        ]
        body = "".join(
            line + chance.choice(["\n", "\r\n"]) for line in lines
        ) + chance.choice(["", "a,b"])
        files.append(
            (f"{name}/{feed}{load_no}.csv", feed, load_no, datetime(2016, 3, 1), body)
        )
    data_dir = write_dataset(
        tmp_path, staged_files=files, product_dim=[(5, "", "a", "stored", None, None)]
    )

    def check(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    run_concurrently(
        spark,
        check,
        [query for query in SQL_BY_QUERY if query.__module__ == loads.__name__],
        at_once=5,
    )


def test_a_merge_takes_over_a_dimension_of_ctrl_a_text_and_keeps_its_ids(
    spark, tmp_path
):
    files = {
        "ods.db/p/000000_0": "\x019\x01B1\x01toys\n\x0110\x01B2\x01food\n",
        "in/a.csv": 'k,v\nB2,\nB3," a\\"',
    }
    warehouse = Warehouse(spark, write_files(tmp_path, files), "text_merge_")
    assert (
        load_folder(
            warehouse, MergeLoad("ods.p", [0], file_format="text"), str(tmp_path / "in")
        ).n_records
        == 2
    )
    expected = [(9, "B1", "toys"), (10, "B2", None), (11, "B3", '" a\\"')]
    assert to_multiset(warehouse.read("ods.p").drop("prt_path")) == to_multiset(
        expected
    )
    lines = {
        line
        for path in list_data_files(tmp_path / "ods.db/p")
        for line in path.read_text().splitlines()
    }
    assert lines == {
        "\x019\x01B1\x01toys",
        "\x0110\x01B2\x01",
        '\x0111\x01B3\x01" a\\"',
    }


def test_a_partition_load_into_ctrl_a_text_refuses_what_the_format_cannot_hold(
    warehouse, tmp_path
):
    bodies = ["01,a\n02,b", "02,", "03,a\x01b", "x" * 300]
    folder = write_files(
        tmp_path, {f"load_{at}/a": f"day,v\n{body}" for at, body in enumerate(bodies)}
    )
    outcomes = load_deliveries(
        warehouse, PartitionLoad("ods.t", {"p": 0}, file_format="text"), folder
    )
    assert [outcome.status for outcome in outcomes] == [
        "loaded",
        "loaded",
        "refused",
        "refused",
    ]
    assert to_multiset(warehouse.read("ods.t")) == to_multiset(
        [("p=01", "01", "a", "01"), ("p=02", "02", None, "02")]
    )
    assert [
        path.read_text()
        for path in list_data_files(warehouse.folder("ods.t") + "/p=01")
    ] == ["p=01\x0101\x01a\n"]
