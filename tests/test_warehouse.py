from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.queries.warehouse import (
    PRODUCT_COMMENTS,
    preview_orders,
    scan_catalog_table,
)
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.partitions import build_partition_filter
from tallyhouse.sources.text_tables import read_delimited, write_delimited
from tallyhouse.sources.warehouse import run_sql
from tests.support import to_multiset, list_data_files, get_final_plan, table_rows


def test_qualified_table_names_resolve_to_directories(warehouse):
    assert warehouse.folder("a.b.c") == f"{warehouse.root}/a.db/b/c"
    for name in ("orders", "a..b", "a./etc", "a.b`c"):
        with pytest.raises(ValueError, match="not a table name"):
            warehouse.folder(name)


def test_failed_overwrite_preserves_existing_rows_and_can_be_retried(spark, warehouse):
    table = warehouse.table("db.t")
    original_df = table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            table.read().filter(F.assert_true(F.col("id") < 2, "stopped").isNull())
        )
    assert (
        to_multiset(warehouse.read("db.t"))
        == to_multiset(table.read())
        == to_multiset([(0,), (1,), (2,)])
    )

    table.publish(warehouse.read("db.t").filter("id > 1"))
    assert to_multiset(warehouse.read("db.t")) == to_multiset([(2,)])
    assert original_df.count() == 3


def test_schema_and_partitioning_changes_are_rejected(spark, warehouse):
    warehouse.table("db.t").publish(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        warehouse.table("db.t").publish(spark.range(1).toDF("other"))
    df = spark.sql("SELECT 1 AS v, 'x' AS a, 'y' AS b")
    warehouse.partitioned_table("db.p", ["a"]).replace_partitions(df)
    with pytest.raises(ValueError, match="is partitioned by"):
        warehouse.partitioned_table("db.p", ["b"]).replace_partitions(df)


def test_new_catalog_can_attach_existing_tables(spark, warehouse):
    df = spark.sql("VALUES (1, '01'), (2, '1'), (3, NULL) AS (v, p)")
    warehouse.partitioned_table("db.parted", ["p"]).replace_partitions(df)
    warehouse.table("db.whole").publish(df)
    new_warehouse = replace(warehouse, prefix=f"later_{warehouse.prefix}")
    for name in ("db.parted", "db.whole"):
        assert not new_warehouse.has_table(name)
        new_warehouse.attach(name)
        new_warehouse.attach(name)
        assert to_multiset(new_warehouse.read(name).select("v", "p")) == to_multiset(df)

    filtered_df = new_warehouse.read("db.parted").filter(
        build_partition_filter(["p_key"], [("01",), (None,)])
    )
    assert to_multiset(filtered_df.select("v")) == to_multiset([(1,), (3,)])
    assert "DataFilters: []" in get_final_plan(filtered_df)


def test_write_delimited_writes_unquoted_text_and_returns_unwritable_rows(
    spark, tmp_path
):
    rows = [
        ("d=1", ' "é\\', None, ""),
        ("d=1", "a\x01b", "", ""),
        ("d=2", "a\nb", "", ""),
        ("d=2", "", "", "\r"),
    ]
    df = spark.createDataFrame(rows, "prt_path string, a string, b string, c string")
    assert to_multiset(write_delimited(df, str(tmp_path), ["d"])) == to_multiset(
        rows[1:]
    )
    actual = [
        (path.parent.name, path.read_text(encoding="utf-8"))
        for path in list_data_files(tmp_path)
    ]
    assert actual == [("d=1", 'd=1\x01 "é\\\x01\x01\n')]
    assert to_multiset(read_delimited(spark, str(tmp_path), df.columns)) == to_multiset(
        [("d=1", ' "é\\', None, None)]
    )


def test_catalog_preserves_column_comments(spark, warehouse, datasets):
    df = scan_catalog_table(spark, datasets["awkward"])
    assert {
        field.name: field.metadata["comment"] for field in df.schema
    } == PRODUCT_COMMENTS
    warehouse.table("db.t").publish(
        spark.range(1).withMetadata("id", {"comment": "it's :the key"})
    )
    assert to_multiset(warehouse.describe("db.t")) == to_multiset(
        [(1, "id", "bigint", "it's :the key")]
    )


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1 {rows} :name"
    df = spark.createDataFrame([("x",), (payload,)], "name string")
    result = run_sql(
        spark, "SELECT * FROM {rows} WHERE name = :name", {"name": payload}, rows=df
    )
    assert to_multiset(result) == to_multiset([(payload,)])


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_preview_returns_up_to_100_complete_rows(spark, datasets, dataset):
    preview_rows = to_multiset(preview_orders(spark, datasets[dataset]))
    all_rows = to_multiset(table_rows(datasets[dataset], "order_lines"))
    assert preview_rows <= all_rows
    assert preview_rows.total() == min(100, all_rows.total())


def test_intermediate_results_use_shared_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    fake_yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="every executor can reach"):
        new_scratch_path(fake_yarn_session, "rows")
