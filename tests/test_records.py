from __future__ import annotations

import os
import random
from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from tallyhouse.operators import unique_names
from tallyhouse.operators.records import get_page
from tallyhouse.plans.edits import RecordStore
from tallyhouse.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.dataset import read_table
from tests.brute_force import apply_book_requests, apply_author_requests
from tests.support import Stopped, to_multiset, stopping_before_note, write_dataset


def make_record_store(warehouse, data_dir) -> RecordStore:
    spark = warehouse.spark
    tables = (
        warehouse.table(f"db.{name}", read_table(spark, data_dir, name))
        for name in ("authors", "books")
    )
    return RecordStore(*tables, rejected=warehouse.table("db.rejected"))


@pytest.fixture
def store(warehouse, datasets) -> RecordStore:
    return make_record_store(warehouse, datasets["awkward"])


@pytest.fixture
def edits(spark, datasets):
    return read_table(spark, datasets["awkward"], "edit_requests")


@pytest.mark.parametrize(
    "offset, size, shown",
    [(0, None, 10), (5, 250, 100), (119_990, 50, 10), (120_000, 1, 0)],
)
def test_get_page_caps_size_and_numbers_rows_at_any_offset(spark, offset, size, shown):
    page_df = get_page(spark.range(120_000, 0, -1), ["id"], offset, size)
    assert to_multiset(page_df) == to_multiset(
        (i, i, 120_000) for i in range(offset + 1, offset + shown + 1)
    )


def test_create_inserts_valid_rows_and_reports_rejected_rows(store, edits):
    store.create_authors(edits)
    assert to_multiset(store.authors.read().filter("author_id > 229")) == to_multiset(
        [(230, "ann")]
    )
    rejected = [
        (0, ["unique"]),
        (14, ["unique"]),
        (21, ["nullable"]),
        (28, ["nullable"]),
    ]
    assert to_multiset(store.rejected.read()) == to_multiset(rejected)
    store.create_books(edits)
    assert to_multiset(store.books.read().filter("book_id > 15")) == to_multiset(
        [(16, 1, None, "New")]
    )
    assert to_multiset(store.rejected.read()) == to_multiset(
        [(112, ["author", "title"]), (119, ["author"])]
    )
    assert (store.authors.read().count(), store.books.read().count()) == (134, 7)


def test_update_rejects_unknown_ids_and_blank_titles(store, edits):
    store.update_books(edits)
    assert to_multiset(store.rejected.read()) == to_multiset(
        [(140, ["invalid"]), (154, ["not_found"]), (161, ["not_found"])]
    )


def test_rerun_of_interrupted_delete_leaves_no_orphaned_books(store, edits):
    with stopping_before_note("authors/v000001/_version.json"), pytest.raises(Stopped):
        store.delete(edits)
    assert to_multiset(store.rejected.read().select("request_id")) == to_multiset(
        [(84,), (91,), (175,)]
    )
    store.delete(edits)
    assert store.authors.read().filter("author_id = 2").isEmpty()
    assert {book.book_id for book in store.books.read().collect()} == {10, 12, 13, 15}


@pytest.mark.parametrize("seed", range(4))
def test_author_log_with_name_conflicts_matches_sequential_replay(
    spark, warehouse, tmp_path, seed
):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(24)]
    authors = list(enumerate(names[:12]))
    edit_log = [
        (
            i * i - 50,
            rng.choices(["create", "update", "delete"], [1, 12, 1])[0],
            rng.randrange(13),
            name,
        )
        for i, name in enumerate(rng.choices([*names, *["hot"] * 8, "", None], k=60))
    ]
    requests = [
        (i, datetime(2016, 10, 1), "author", op, author_id, None, name)
        for i, op, author_id, name in edit_log
    ]
    data_dir = write_dataset(
        tmp_path, authors=authors, edit_requests=requests + requests[::5]
    )
    store = make_record_store(warehouse, data_dir)

    outcomes, names_in_use = apply_author_requests(authors, edit_log)
    assert to_multiset(
        store.replay_author_log(read_table(spark, data_dir, "edit_requests"))
    ) == to_multiset(outcomes)
    names_by_id = dict(store.authors.read().collect())
    assert sorted(names_by_id.values()) == sorted(names_in_use)


def test_books_after_mixed_log_match_sequential_replay(spark, warehouse, tmp_path):
    rng = random.Random(0)
    operations = [
        ("author", "delete"),
        *[("book", op) for op in ("create", "update", "update", "delete")] * 4,
    ]
    author_ids = [None, *range(10)]
    book_ids = [None, *range(35)]
    titles = [None, "", *"abcdefgh"]
    requests = [
        (
            i - 20,
            datetime(2016, 10, 1),
            *rng.choice(operations),
            *map(rng.choice, (author_ids, book_ids, titles)),
        )
        for i in range(100)
    ]
    data_dir = write_dataset(
        tmp_path,
        authors=[(i, f"n{i}") for i in range(9)],
        books=[(i, i % 10, i, "old") for i in range(30)],
        edit_requests=requests + requests[::4],
    )
    store, (outcomes, expected_books) = make_record_store(
        warehouse, data_dir
    ), apply_book_requests(data_dir)
    result_df = store.replay_log(read_table(spark, data_dir, "edit_requests"))
    assert to_multiset(
        result_df.filter("resource = 'book'").drop("resource")
    ) == to_multiset(outcomes)
    assert len({status for *_, status in outcomes}) == 6
    assert to_multiset(store.books.read()) == to_multiset(expected_books)


def test_retry_with_same_run_id_is_idempotent(store, edits, datasets):
    store_with_run_id = replace(store, run_id="monday")
    with stopping_before_note("authors/v000001/_version.json"), pytest.raises(Stopped):
        store_with_run_id.replay_log(edits)
    store_with_run_id.replay_log(edits)
    assert to_multiset(store.books.read()) == to_multiset(
        apply_book_requests(datasets["awkward"])[1]
    )

    replace(store, run_id="tuesday").create_books(edits)
    assert store.books.read().filter("title = 'New'").count() == 2


def test_later_iterations_process_only_cascading_rename_failures_and_clean_up_scratch_files(
    spark,
):
    authors_df = spark.range(5000).selectExpr("id AS author_id", "'n' || id AS name")
    name_expr = "if(id <= 4, 'n' || (id - 1), 'new' || id % 4000) AS name"
    requests_df = spark.range(1, 5000).selectExpr(
        "id AS request_id", "'update' AS verb", "id AS author_id", name_expr
    )
    original_judge = unique_names._judge
    row_counts = []

    def judge_spy(claims_df, *args, **kwargs):
        row_counts.append(claims_df.count())
        return original_judge(claims_df, *args, **kwargs)

    with scratch_scope(spark), mock.patch.object(unique_names, "_judge", judge_spy):
        result_df = unique_names.serve_in_order(authors_df, requests_df, "author_id")
        assert to_multiset(result_df.groupBy("status").count()) == to_multiset(
            [("unique", 4 + 995), ("updated", 4000)]
        )
        assert len(os.listdir(os.path.dirname(new_scratch_path(spark, "probe")))) == 1
    assert (
        row_counts[0] > 4999
        and row_counts[1:] == sorted(row_counts[1:], reverse=True)
        and row_counts[2] <= 8
    )
