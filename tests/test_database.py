"""These tests use an in-memory database embedded in the Spark process; no server is required."""

from __future__ import annotations

import uuid
from unittest import mock

import pytest
from tallyhouse.sources.database import Database, KeyedTable
from tests.support import Stopped, to_multiset, get_final_plan


@pytest.fixture
def table(spark) -> KeyedTable:
    return KeyedTable(
        Database.from_session(spark),
        f"t_{uuid.uuid4().hex}",
        {"k": 4, "v": 8},
        ["k"],
        batch_size=2,
    )


def make_key_value_df(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "k string, v string").coalesce(1)


def test_keys_match_as_exact_strings(spark, table):
    table.upsert(
        make_key_value_df(spark, {"a": "old", "a ": "spaced", "A": None, "": ""})
    )
    table.upsert(make_key_value_df(spark, {"a": None, "'": "试 "}))
    assert dict(table.read(spark).collect()) == {
        "a": None,
        "a ": "spaced",
        "A": None,
        "": "",
        "'": "试 ",
    }
    assert to_multiset(table.read(spark, k="'")) == to_multiset([("'", "试 ")])
    assert to_multiset(table.read(spark, k="a ")) == to_multiset([("a ", "spaced")])
    assert "GreaterThanOrEqual(K,a)" in get_final_plan(table.read(spark, k="a"))


def test_interrupted_upsert_loses_no_rows_and_rerun_adds_no_duplicates(spark, table):
    table.upsert(make_key_value_df(spark, dict.fromkeys("abcde", "old")))
    updates_df = make_key_value_df(spark, dict.fromkeys("abcde", "new"))
    replace_batch = KeyedTable._replace_batch

    def crash_on_second_batch(self, connection, staging_table, batch_no):
        if batch_no > 0:
            raise Stopped
        return replace_batch(self, connection, staging_table, batch_no)

    with mock.patch.object(
        KeyedTable, "_replace_batch", crash_on_second_batch
    ), pytest.raises(Stopped):
        table.upsert(updates_df)
    assert to_multiset(table.read(spark).select("v")) == {("new",): 2, ("old",): 3}
    table.upsert(updates_df)
    assert to_multiset(table.read(spark)) == to_multiset(updates_df)


def test_upsert_deduplicates_rows_when_task_commits_twice(spark, table):
    insert = KeyedTable._insert
    source_df = make_key_value_df(spark, {"a": "1", "b": None, "c": "3"})
    with mock.patch.object(
        KeyedTable,
        "_insert",
        lambda self, df, staging: insert(self, df.union(df), staging),
    ):
        table.upsert(source_df)
    assert to_multiset(table.read(spark)) == to_multiset(source_df)


def test_upsert_merges_many_batches_over_multiple_connections(spark, table):
    expected = {}
    for value, keys in (
        ("old", range(10)),
        ("new", range(5, 300)),
        ("last", range(150, 450)),
    ):
        expected |= dict.fromkeys(map(str, keys), value)
        table.upsert(make_key_value_df(spark, dict.fromkeys(map(str, keys), value)))
    assert to_multiset(table.read(spark)) == to_multiset(expected.items())


def test_upsert_retries_batch_after_transient_database_error(spark, table):
    df = make_key_value_df(spark, dict.fromkeys("abcde", "new"))
    replace_batch = KeyedTable._replace_batch
    failed = []

    def fail_second_batch_once(self, connection, staging_table, batch_no):
        if batch_no > 0 and not failed:
            failed.append(batch_no)
            staging_table = "no_such_table"
        replace_batch(self, connection, staging_table, batch_no)

    with mock.patch.object(KeyedTable, "_replace_batch", fail_second_batch_once):
        table.upsert(df)
    assert failed and to_multiset(table.read(spark)) == to_multiset(df)


def test_oversized_string_raises_instead_of_truncating(spark, table):
    with pytest.raises(Exception, match="truncation"):
        table.upsert(make_key_value_df(spark, {"a": "123456789"}))
    assert table.read(spark).isEmpty()


def test_identifiers_are_validated_and_repr_hides_password():
    # Dummy credentials.
    database = Database("jdbc:example://host/db", "someone", "not-a-real-password")
    assert "not-a-real-password" not in repr(database)
    with pytest.raises(ValueError, match="not a plain SQL name"):
        KeyedTable(database, "t; DROP TABLE u", {"k": 1}, ["k"])


def test_new_table_has_only_declared_columns(spark, table):
    table.upsert(make_key_value_df(spark, {"a": "1"}))
    assert spark.read.jdbc(table.database.url, table.name).columns == ["K", "V"]
